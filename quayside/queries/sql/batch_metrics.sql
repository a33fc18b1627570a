-- The counters of every dataset and batch.
SELECT dataset, batch_no, count(DISTINCT source_file) AS file_count, count(*) AS rows_read,
    count(*) FILTER (failed_rules <> '') AS rows_rejected, count(*) FILTER (failed_rules = '') AS rows_valid,
    count(DISTINCT key) FILTER (failed_rules = '') AS rows_kept, rows_valid - rows_kept AS duplicates_removed,
    rows_rejected / rows_read AS reject_rate
FROM checked_rows
GROUP BY dataset, batch_no
