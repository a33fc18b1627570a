-- Rejected orders with a tolerably written time whose key is not in the merged table.
WITH candidates AS (
    SELECT order_num, order_id, user_id, total_amount, _source_file, batch_no, regexp_extract(
        trim(order_timestamp_str, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](2[0-3]|[01]?\d):([0-5]?\d)'
            || '(?::([0-5]?\d)(?:\.(\d+))?(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?)?)?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
    ) AS t
    FROM checked_orders ANTI JOIN merged_orders USING (order_id)
    WHERE failed_rules = 'invalid:order_timestamp'
)
SELECT order_num, order_id, user_id, total_amount,
    try_strptime(concat_ws('-', t.y, coalesce(nullif(t.mo, ''), '1'), coalesce(nullif(t.d, ''), '1')), '%Y-%m-%d')
        + to_seconds(('0' || t.h)::INT * 3600 + ('0' || t.mi)::INT * 60 + ('0' || t.s)::INT)
        + to_microseconds(rpad(t.fraction, 6, '0')::INT)
        - to_minutes((t.sign || '1')::INT * (('0' || t.zone_h)::INT * 60 + ('0' || t.zone_mi)::INT))
        AS order_timestamp,
    order_timestamp::DATE AS order_date, _source_file
FROM candidates
WHERE order_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY batch_no DESC, order_timestamp DESC, order_num, user_id, total_amount, _source_file
) = 1
