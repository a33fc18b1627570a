-- Each landed file's rows by fate, with all files of a dataset as one batch.
WITH fates AS (
    SELECT source_file, is_valid, is_valid AND 1 = CASE dataset
        WHEN 'orders' THEN row_number() OVER (by_key ORDER BY instant DESC, f[1], f[3], amount, source_file)
        WHEN 'products' THEN row_number() OVER (by_key ORDER BY f[2], f[3], f[4], source_file)
        ELSE row_number() OVER (
            by_key ORDER BY instant DESC, f[2], f[3], f[4], cart_position, flag, written_day, f[8], source_file
        )
    END AS is_stored
    FROM typed_lines
    WINDOW by_key AS (PARTITION BY dataset, key, is_valid)
)
SELECT source_file, dataset, count(is_valid) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(*) FILTER (is_stored) AS rows_stored,
    if(dataset IS NULL, source_file, regexp_replace(source_file, '(?s)^(.*)/raw/', '\1/archive/')) AS final_path
FROM header_lines LEFT JOIN fates USING (source_file)
GROUP BY source_file, dataset
