-- Merged items whose order or product is in no merged table.
SELECT * FROM (
    SELECT order_item_id, order_id, product_id, order_date,
        CASE WHEN order_id IN (SELECT order_id FROM merged_orders) THEN 'found'
            WHEN order_id IN (SELECT order_id FROM checked_orders) THEN 'rejected' ELSE 'unknown' END AS order_status,
        CASE WHEN product_id IS NULL THEN 'missing'
            WHEN product_id IN (SELECT product_id FROM merged_products) THEN 'found'
            ELSE 'unknown' END AS product_status
    FROM merged_items
)
WHERE order_status <> 'found' OR product_status <> 'found'
