-- Rows per file after the early batches, after all batches, and among the rejects.
WITH early AS (
    FROM ranked_items WHERE batch_no <= 3 QUALIFY precedence = min(precedence) OVER (PARTITION BY order_item_id)
),
sightings (source_file, seen) AS (
    SELECT _source_file, 'stopped' FROM early
    UNION ALL SELECT _source_file, 'stopped' FROM stored_items ANTI JOIN early USING (order_item_id)
    UNION ALL SELECT _source_file, 'restarted' FROM merged_items
    UNION ALL SELECT _source_file, if(failed_rules <> '', 'rejected', 'known') FROM checked_items
    UNION ALL SELECT _source_file, 'known' FROM stored_items
)
SELECT source_file, count(*) FILTER (seen = 'stopped') AS rows_while_stopped,
    count(*) FILTER (seen = 'restarted') AS rows_after_restart, count(*) FILTER (seen = 'rejected') AS rejected_rows
FROM sightings
GROUP BY ALL
