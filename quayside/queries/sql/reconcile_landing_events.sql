-- Announced paths against delivered paths.
WITH announced AS (
    SELECT source_file, count(*) AS notices, min(event_time) AS first_announced FROM created_objects GROUP BY ALL
),
delivered AS (
    SELECT source_file, count(*) AS row_count
    FROM (SELECT source_file FROM checked_rows UNION ALL SELECT source_file FROM landed_lines)
    GROUP BY ALL
)
SELECT source_file,
    CASE WHEN row_count IS NULL THEN 'announced_only' WHEN notices IS NULL THEN 'delivered_only' ELSE 'matched' END
        AS status,
    coalesce(notices, 0) AS notices, coalesce(row_count, 0) AS row_count, first_announced
FROM announced FULL JOIN delivered USING (source_file)
WHERE regexp_full_match(source_file, 's3://example-shop-lake/raw/(orders|order_items|products)/[^/]*\.csv')
