-- The winning valid delivery of each key of the three datasets.
SELECT dataset, record_key, order_num, order_id, user_id, total_amount, order_timestamp, order_date, product_id,
    add_to_cart_order, reordered, days_since_prior_order, department_id, department, product_name, _source_file
FROM (
    SELECT 'orders' AS dataset, order_id AS record_key, * FROM kept_orders
    UNION ALL BY NAME SELECT 'order_items' AS dataset, order_item_id AS record_key, * FROM kept_items
    UNION ALL BY NAME SELECT 'products' AS dataset, product_id AS record_key, * FROM kept_products
)
