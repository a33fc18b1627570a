-- The sorted delays of each order day, read at the wanted ranks.
WITH landings AS (SELECT source_file, min(event_time)::DATE AS landed_on FROM created_objects GROUP BY ALL),
order_days AS (
    SELECT order_date, count(*) AS row_count, count(landed_on) AS n, count(DISTINCT batch_no) AS batches,
        list_sort(list((landed_on - order_date)::INT) FILTER (landed_on IS NOT NULL)) AS delays
    FROM ranked_orders LEFT JOIN landings USING (source_file)
    GROUP BY ALL
)
SELECT order_date, row_count, row_count - n AS unknown_rows, batches, delays[(n + 1) // 2] AS median_delay,
    delays[(95 * n + 99) // 100] AS p95_delay, delays[n] AS max_delay
FROM order_days
