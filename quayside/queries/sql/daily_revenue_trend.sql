-- Daily figures with a trailing week.
SELECT order_date, count(*) AS order_count, count(DISTINCT user_id) AS user_count,
    count(*) - count(total_amount) AS unpriced_orders, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS revenue,
    avg(total_amount) AS average_amount,
    (sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20, 2) AS revenue_7d
FROM lake_orders
GROUP BY order_date
