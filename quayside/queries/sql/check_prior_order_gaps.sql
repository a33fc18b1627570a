-- Stated gaps that differ from the days since the user's previous order.
WITH gaps AS (
    SELECT order_id, user_id, lag(order_id) OVER timeline AS prior_order_id,
        (order_date - lag(order_date) OVER timeline)::INT AS actual_days
    FROM lake_orders
    WINDOW timeline AS (PARTITION BY user_id ORDER BY order_timestamp, order_id)
)
SELECT order_id, days_since_prior_order AS stated_days, gaps.user_id, prior_order_id, actual_days,
    count(*) AS item_count
FROM gaps JOIN lake_order_items USING (order_id)
WHERE days_since_prior_order NOT IN (actual_days::VARCHAR, actual_days::VARCHAR || '.0')
GROUP BY ALL
