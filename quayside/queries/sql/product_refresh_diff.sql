-- The stored catalogue against the newest delivered one.
SELECT product_id,
    CASE WHEN s.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    s.department AS old_department, n.department AS new_department, s.product_name AS old_name,
    n.product_name AS new_name, coalesce(uses, 0) AS stored_items
FROM lake_products AS s
FULL JOIN newest_products AS n USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS uses FROM lake_order_items GROUP BY ALL) USING (product_id)
WHERE [s.product_id, s.department_id, s.department, s.product_name]
    IS DISTINCT FROM [n.product_id, n.department_id, n.department, n.product_name]
