-- The days to be forecast with their actual demand, and the guess that a forecast must beat: the mean of eight weeks.
WITH demand AS (
    SELECT department, order_date, count(*) AS items
    FROM lake_order_items JOIN lake_products USING (product_id)
    WHERE department IS NOT NULL
    GROUP BY ALL
),
guesses AS (
    SELECT department, DATE '2024-01-29' + unnest(range(7))::INT AS order_date, sum(items) / 56 AS mean
    FROM demand
    WHERE demand.order_date BETWEEN DATE '2023-12-04' AND DATE '2024-01-28'
    GROUP BY department
)
SELECT department, order_date, coalesce(items, 0) AS actual, mean
FROM guesses LEFT JOIN demand USING (department, order_date)
