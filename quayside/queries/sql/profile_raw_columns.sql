-- Statistics of every delivered field.
WITH cells AS (
    SELECT 'orders' AS dataset, column_name, v
    FROM raw_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (source_file, batch_no))))
    UNION ALL
    SELECT 'order_items', column_name, v
    FROM raw_order_items UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (source_file, batch_no))))
    UNION ALL
    SELECT 'products', column_name, v
    FROM raw_products UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (source_file, batch_no))))
),
weighed AS (
    SELECT dataset, column_name, nullif(v, '') AS present,
        count(nullif(v, '')) OVER (PARTITION BY dataset, column_name, v) AS frequency
    FROM cells
)
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(present) AS missing_count,
    count(*) FILTER (present LIKE ' %' OR present LIKE '% ') AS padded_count, count(DISTINCT present) AS distinct_count,
    min(length(present))::INT AS min_length, max(length(present))::INT AS max_length,
    first(present ORDER BY frequency DESC, present) AS top_value, max(frequency) AS top_count
FROM weighed
GROUP BY ALL
