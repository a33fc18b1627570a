-- Delivered values that convert to null.
SELECT 'orders' AS dataset, source_file, order_id AS record_key, 'total_amount' AS column_name,
    'decimal' AS expected_type, raw_amount AS raw_value
FROM checked_orders WHERE raw_amount IS NOT NULL AND total_amount IS NULL
UNION ALL
SELECT 'orders', source_file, order_id, 'order_timestamp_str', 'timestamp', order_timestamp_str
FROM checked_orders WHERE order_timestamp_str IS NOT NULL AND order_timestamp IS NULL
UNION ALL
SELECT 'order_items', source_file, order_item_id, 'add_to_cart_order', 'int', raw_position
FROM checked_items WHERE raw_position IS NOT NULL AND add_to_cart_order IS NULL
UNION ALL
SELECT 'order_items', source_file, order_item_id, 'reordered', 'boolean', raw_flag
FROM checked_items WHERE raw_flag IS NOT NULL AND reordered IS NULL
UNION ALL
SELECT 'order_items', source_file, order_item_id, 'order_timestamp', 'timestamp', raw_time
FROM checked_items WHERE raw_time IS NOT NULL AND order_timestamp IS NULL
