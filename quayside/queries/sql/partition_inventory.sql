-- Rows, sources and runs per published day.
SELECT dataset, order_date, count(*) AS row_count, count(DISTINCT _source_file) AS source_files,
    count(DISTINCT _ingestion_timestamp_utc) AS load_runs,
    make_timestamp(epoch_us(min(_ingestion_timestamp_utc))) AS first_loaded,
    make_timestamp(epoch_us(max(_ingestion_timestamp_utc))) AS last_loaded
FROM (
    SELECT 'orders' AS dataset, * FROM lake_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS dataset, * FROM lake_order_items
)
GROUP BY ALL
