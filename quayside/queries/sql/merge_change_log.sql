-- Each kept order against the stored one.
WITH compared AS (
    SELECT order_id, s.order_id IS NULL AS is_new, concat_ws(
        ',',
        CASE WHEN s.order_num IS DISTINCT FROM k.order_num THEN 'order_num' END,
        CASE WHEN s.user_id IS DISTINCT FROM k.user_id THEN 'user_id' END,
        CASE WHEN s.total_amount IS DISTINCT FROM k.total_amount THEN 'total_amount' END,
        CASE WHEN s.order_timestamp IS DISTINCT FROM k.order_timestamp THEN 'order_timestamp' END,
        CASE WHEN s.order_date IS DISTINCT FROM k.order_date THEN 'order_date' END
    ) AS differing,
    s.total_amount AS old_amount, k.total_amount AS new_amount, s.order_date AS old_date, k.order_date AS new_date,
    k._source_file
    FROM kept_orders AS k LEFT JOIN stored_orders AS s USING (order_id)
)
SELECT order_id, CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'same' END AS change_type,
    if(is_new, '', differing) AS changed_columns, old_amount, new_amount, old_date, new_date, _source_file
FROM compared
