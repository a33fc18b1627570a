-- Order and item lines with their first problem.
SELECT source_file, d.line_no,
    CASE WHEN d.line_text = h.line_text THEN 'repeated_header'
        WHEN d.fields IS NULL THEN 'broken_quotes'
        WHEN len(d.fields) < if(d.dataset = 'orders', 6, 8) THEN 'too_few_fields'
        WHEN len(d.fields) > if(d.dataset = 'orders', 6, 8) THEN 'too_many_fields'
    END AS problem,
    len(d.fields)::INT AS field_count, d.line_text
FROM data_lines AS d JOIN header_lines AS h USING (source_file)
WHERE d.dataset IN ('orders', 'order_items') AND problem IS NOT NULL
