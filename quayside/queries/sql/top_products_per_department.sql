-- The ten products of each department with the most orders.
SELECT department,
    (row_number() OVER (PARTITION BY department ORDER BY count(DISTINCT order_id) DESC, product_id))::INT AS place,
    product_id, product_name, count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM lake_order_items JOIN lake_products USING (product_id)
GROUP BY department, product_id, product_name
QUALIFY place <= 10
