-- Distinct valid items per day and department.
SELECT order_date, department, count(DISTINCT order_item_id) AS item_count
FROM ranked_items LEFT JOIN lake_products USING (product_id)
GROUP BY ALL
