-- Each file's verdict, and its rows that win among the files let through.
WITH verdicts AS (SELECT *, rows_rejected * 5 > rows_read AS held FROM delivered_files WHERE dataset <> 'products'),
winners AS (
    SELECT dataset, key, arg_min(source_file, precedence) AS source_file
    FROM ranked_rows JOIN verdicts USING (dataset, source_file)
    WHERE NOT held
    GROUP BY dataset, key
)
SELECT dataset, source_file, rows_read, rows_rejected, held, count(key) AS rows_stored
FROM verdicts LEFT JOIN winners USING (dataset, source_file)
GROUP BY ALL
