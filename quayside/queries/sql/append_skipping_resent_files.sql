-- The stored items, and each item's winner within each run among the files that are the first with their content.
WITH taken AS (
    SELECT source_file, coalesce(batch_no, 0) AS batch_no, list(line_text ORDER BY line_no) AS all_lines
    FROM placed_lines LEFT JOIN landed_files USING (source_file)
    WHERE dataset = 'order_items'
    GROUP BY ALL
),
loaded AS (FROM taken QUALIFY 1 = row_number() OVER (PARTITION BY all_lines ORDER BY batch_no, source_file))
SELECT *, NULL::INT AS batch_no FROM stored_items
UNION ALL
SELECT key, f[2], f[3], f[4], cart_position, flag, instant, written_day::DATE, f[8], source_file, batch_no
FROM typed_lines JOIN (SELECT source_file, batch_no FROM loaded) USING (source_file)
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY key, batch_no
    ORDER BY instant DESC, f[2], f[3], f[4], cart_position, flag, written_day, f[8], source_file
)
