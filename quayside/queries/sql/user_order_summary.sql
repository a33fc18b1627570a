-- Each user's orders and the items of those orders.
WITH bought AS (
    SELECT o.user_id, product_id, department, count(department) OVER (PARTITION BY o.user_id, department) AS weight
    FROM lake_orders AS o JOIN lake_order_items USING (order_id) LEFT JOIN lake_products USING (product_id)
),
tastes AS (
    SELECT user_id, count(*) AS items, count(DISTINCT product_id) AS products,
        first(department ORDER BY weight DESC, department) AS top_department
    FROM bought
    GROUP BY ALL
)
SELECT user_id, count(*) AS order_count, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS total_spent,
    min(order_date) AS first_date, max(order_date) AS last_date, (DATE '2024-02-05' - last_date)::INT AS recency_days,
    coalesce(items, 0) AS item_count, coalesce(products, 0) AS product_count, top_department
FROM lake_orders LEFT JOIN tastes USING (user_id)
GROUP BY user_id, items, products, top_department
