-- Order rows and their money per file and fate.
WITH fates AS (
    SELECT source_file, total_amount, 'rejected' AS fate FROM checked_orders WHERE failed_rules <> ''
    UNION ALL
    SELECT source_file, total_amount, if(precedence = 1, 'stored', 'superseded') FROM ranked_orders
)
SELECT source_file, count(*) AS rows_read,
    count(*) FILTER (fate = 'rejected') AS rows_rejected,
    count(*) FILTER (fate = 'superseded') AS rows_superseded,
    count(*) FILTER (fate = 'stored') AS rows_stored,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount_read,
    coalesce(sum(total_amount) FILTER (fate = 'rejected'), 0)::DECIMAL(20, 2) AS amount_rejected,
    coalesce(sum(total_amount) FILTER (fate = 'superseded'), 0)::DECIMAL(20, 2) AS amount_superseded,
    coalesce(sum(total_amount) FILTER (fate = 'stored'), 0)::DECIMAL(20, 2) AS amount_stored
FROM fates
GROUP BY ALL
