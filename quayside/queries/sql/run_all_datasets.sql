-- The counters of each dataset's merge.
SELECT step, dataset, 'succeeded' AS status, count(failed_rules) AS rows_read,
    count(*) FILTER (failed_rules <> '') AS rows_rejected,
    count(*) FILTER (failed_rules = '') AS rows_valid,
    count(DISTINCT key) FILTER (failed_rules = '') AS rows_kept,
    rows_valid - rows_kept AS duplicates_removed,
    (SELECT count(*) FROM merged_keys AS m WHERE m.dataset = dataset_steps.dataset) AS table_rows
FROM dataset_steps LEFT JOIN checked_rows USING (dataset)
GROUP BY step, dataset
