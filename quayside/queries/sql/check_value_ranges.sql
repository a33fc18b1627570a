-- Values of valid rows that lie outside their bounds.
WITH measured (dataset, source_file, record_key, column_name, raw_value, measure, low, high, failed_rules) AS (
    SELECT 'orders', source_file, order_id, 'total_amount', raw_amount, total_amount, 0.01, 2000, failed_rules
    FROM checked_orders
    UNION ALL
    SELECT 'orders', source_file, order_id, 'order_timestamp', order_timestamp_str, year(order_timestamp), 2020, 2029,
        failed_rules
    FROM checked_orders
    UNION ALL
    SELECT 'order_items', source_file, order_item_id, 'add_to_cart_order', raw_position, add_to_cart_order, 1, 200,
        failed_rules
    FROM checked_items
    UNION ALL
    SELECT 'order_items', source_file, order_item_id, 'days_since_prior_order', days_since_prior_order,
        try_cast(days_since_prior_order AS DECIMAL(10, 2)), 0, 365, failed_rules
    FROM checked_items
    WHERE regexp_full_match(days_since_prior_order, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    UNION ALL
    SELECT 'order_items', source_file, order_item_id, 'order_timestamp', raw_time, year(order_timestamp), 2020, 2029,
        failed_rules
    FROM checked_items
)
SELECT dataset, source_file, record_key, column_name, if(measure < low, 'low', 'high') AS side, raw_value
FROM measured
WHERE failed_rules = '' AND measure NOT BETWEEN low AND high
