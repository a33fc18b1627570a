-- The rejected item rows as they were delivered.
SELECT order_item_id, order_id, user_id, product_id, raw_position AS add_to_cart_order, raw_flag AS reordered,
    raw_time AS order_timestamp, days_since_prior_order, _source_file, batch_no,
    'Null key or invalid timestamp' AS rejection_reason, failed_rules
FROM checked_items
WHERE failed_rules <> ''
