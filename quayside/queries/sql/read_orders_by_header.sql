-- The sound data lines of order files, by header name.
WITH layouts AS (
    SELECT source_file, list_transform(
        fields, lambda f: translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS found
    FROM header_lines
)
SELECT fields[list_position(found, 'order_num')] AS order_num,
    fields[list_position(found, 'order_id')] AS order_id,
    fields[list_position(found, 'user_id')] AS user_id,
    fields[list_position(found, 'order_timestamp')] AS order_timestamp,
    fields[list_position(found, 'total_amount')] AS total_amount,
    fields[list_position(found, 'date')] AS date_str,
    fields[list_position(found, 'channel')] AS channel,
    source_file AS _source_file
FROM data_lines JOIN layouts USING (source_file)
WHERE dataset = 'orders' AND fields IS NOT NULL AND list_contains(found, 'order_id')
