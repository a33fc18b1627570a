-- The rejected order rows.
SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date, order_timestamp_str, _source_file,
    batch_no, 'Null key or invalid timestamp' AS rejection_reason, failed_rules
FROM checked_orders
WHERE failed_rules <> ''
