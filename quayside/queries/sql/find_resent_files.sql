-- Files grouped by their whole sequence of lines.
SELECT source_file, min(source_file) OVER equal_files AS first_file, count(*) OVER equal_files AS copies,
    first_file <> source_file AS is_resend, len(all_lines) AS line_count
FROM (SELECT source_file, list(line_text ORDER BY line_no) AS all_lines FROM landed_lines GROUP BY ALL)
WINDOW equal_files AS (PARTITION BY all_lines)
