-- The cube of weeks and departments.
SELECT ['week_department', 'week', 'department', 'total'][grouping(week_start, department) + 1] AS grain,
    week_start, department, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    avg(reordered::INT) AS reorder_rate
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM lake_order_items)
LEFT JOIN lake_products USING (product_id)
GROUP BY CUBE (week_start, department)
HAVING item_count > 0
