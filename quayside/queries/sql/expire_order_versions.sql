-- Daily figures of the orders table after each of the last three runs, the start counting as run 0.
WITH runs AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INT AS run_no
    FROM (SELECT DISTINCT batch_no FROM raw_orders)
),
versions (version_no) AS (SELECT run_no FROM runs UNION ALL SELECT 0 ORDER BY 1 DESC LIMIT 3),
held AS (
    FROM order_steps LEFT JOIN runs USING (batch_no) JOIN versions ON coalesce(run_no, 0) <= version_no
    QUALIFY 1 = row_number() OVER (PARTITION BY version_no, order_id ORDER BY run_no DESC NULLS LAST)
)
SELECT version_no, order_date, count(*) AS order_count, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS revenue,
    count(DISTINCT _source_file) AS source_files
FROM held
GROUP BY ALL
