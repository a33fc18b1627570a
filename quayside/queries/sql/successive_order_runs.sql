-- What each batch does to the orders table, and the totals that it leaves.
WITH batches AS (
    SELECT batch_no, count(*) AS rows_read, count(*) FILTER (failed_rules <> '') AS rows_rejected
    FROM checked_orders
    GROUP BY ALL
)
SELECT b.batch_no, rows_read, rows_rejected,
    rows_read - rows_rejected - count(*) FILTER (s.batch_no = b.batch_no) AS duplicates_removed,
    count(*) FILTER (s.batch_no = b.batch_no AND old_date IS NULL) AS rows_inserted,
    count(*) FILTER (s.batch_no = b.batch_no AND old_date IS NOT NULL) AS rows_updated,
    count(*) FILTER (s.batch_no = b.batch_no AND old_date <> order_date) AS rows_moved,
    count(DISTINCT order_id) AS table_rows,
    sum(coalesce(total_amount, 0) - coalesce(old_amount, 0))::DECIMAL(20, 2) AS table_amount
FROM batches AS b
LEFT JOIN order_steps AS s ON coalesce(s.batch_no, b.batch_no) <= b.batch_no
GROUP BY b.batch_no, rows_read, rows_rejected
