-- The typed fields of files that hold values which convert to null.
WITH readings AS (
    SELECT source_file, dataset, column_no, column_name, declared_type, effect, f[column_no] AS v, CASE declared_type
        WHEN 'decimal' THEN amount IS NULL
        WHEN 'int' THEN cart_position IS NULL
        WHEN 'boolean' THEN flag IS NULL
        ELSE instant IS NULL OR (dataset = 'orders' AND v <> strftime(instant, '%Y-%m-%dT%H:%M:%S'))
    END AS is_unreadable
    FROM typed_lines
    JOIN (
        VALUES
            ('orders', 4, 'order_timestamp', 'timestamp', 'rejected'),
            ('orders', 5, 'total_amount', 'decimal', 'lost'),
            ('order_items', 5, 'add_to_cart_order', 'int', 'lost'),
            ('order_items', 6, 'reordered', 'boolean', 'lost'),
            ('order_items', 7, 'order_timestamp', 'timestamp', 'rejected')
    ) AS declared (dataset, column_no, column_name, declared_type, effect) USING (dataset)
)
SELECT * EXCLUDE (v, is_unreadable), count(v) AS value_count, count(v) FILTER (is_unreadable) AS unreadable_count
FROM readings
GROUP BY ALL
HAVING unreadable_count > 0
