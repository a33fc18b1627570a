-- Active users per first week and weeks since.
WITH weekly AS (
    SELECT *, date_trunc('week', order_date)::DATE AS order_week,
        min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM lake_orders
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY ALL)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active_users,
    cohort_size, active_users / cohort_size AS retention, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS revenue
FROM weekly JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, order_week, cohort_size
