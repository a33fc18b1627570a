-- The kept orders by hour.
SELECT date_trunc('hour', order_timestamp) AS hour_start, count(*) AS order_count,
    sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS revenue
FROM kept_orders
GROUP BY ALL
