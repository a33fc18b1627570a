-- Each order joins its new day and leaves its old one; running sums give the state.
WITH movements AS (
    SELECT batch_no, order_date, 1 AS orders, coalesce(total_amount, 0) AS amount FROM order_steps
    UNION ALL
    SELECT batch_no, old_date, -1, -coalesce(old_amount, 0) FROM order_steps WHERE old_date IS NOT NULL
)
SELECT batch_no, order_date, (sum(sum(orders)) OVER so_far)::BIGINT AS order_count,
    (sum(sum(amount)) OVER so_far)::DECIMAL(20, 2) AS revenue,
    sum(orders)::BIGINT AS count_change, sum(amount)::DECIMAL(20, 2) AS revenue_change
FROM movements
GROUP BY batch_no, order_date
WINDOW so_far AS (PARTITION BY order_date ORDER BY batch_no NULLS FIRST)
QUALIFY batch_no IS NOT NULL AND (count_change <> 0 OR revenue_change <> 0)
