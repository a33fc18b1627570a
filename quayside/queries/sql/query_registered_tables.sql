-- February's items by their order's day and their department, after all merges.
SELECT o.order_date, department, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT o.user_id) AS user_count
FROM merged_orders AS o JOIN merged_items USING (order_id) LEFT JOIN merged_products USING (product_id)
WHERE o.order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL
