-- The announced files, and their rows that win among them.
WITH winners AS (
    SELECT dataset, key, arg_min(source_file, precedence) AS source_file
    FROM ranked_rows SEMI JOIN triggering_objects USING (source_file)
    GROUP BY dataset, key
)
SELECT dataset, source_file, rows_read, rows_rejected, count(key) AS rows_stored
FROM delivered_files LEFT JOIN winners USING (dataset, source_file)
WHERE source_file IN (SELECT source_file FROM triggering_objects)
GROUP BY ALL
