-- Rejects by cause, with their keys that are in no merged table.
SELECT c.dataset, failed_rules, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT c.key) AS key_count, count(DISTINCT c.key) FILTER (m.key IS NULL) AS missing_keys
FROM checked_rows AS c LEFT JOIN merged_keys AS m ON m.dataset = c.dataset AND m.key = c.key
WHERE failed_rules <> ''
GROUP BY ALL
