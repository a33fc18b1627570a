-- Steps that the statements in this folder share: conversion, validation, deduplication, merging and line parsing.
-- They are written for DuckDB and use none of the library's code. Times are UTC.
WITH
order_text AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, batch_no, is_v2)), ''), source_file, batch_no, is_v2
    FROM (SELECT *, false AS is_v2 FROM raw_orders UNION ALL BY NAME SELECT *, true AS is_v2 FROM raw_orders_v2)
),
order_exports AS (
    SELECT
        * EXCLUDE (total_amount, shipping_fee),
        source_file AS _source_file,
        t.total_amount AS raw_amount,
        CASE WHEN regexp_full_match(t.total_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(t.total_amount AS DECIMAL(10, 2)) END AS total_amount,
        CASE WHEN regexp_full_match(t.shipping_fee, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(t.shipping_fee AS DECIMAL(10, 2)) END AS shipping_fee,
        CASE WHEN regexp_full_match(order_timestamp_str, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(order_timestamp_str, '%Y-%m-%dT%H:%M:%S') END AS order_timestamp,
        order_timestamp::DATE AS order_date,
        concat_ws(
            ';',
            CASE WHEN order_id IS NULL THEN 'null:order_id' END,
            CASE WHEN user_id IS NULL THEN 'null:user_id' END,
            CASE WHEN order_timestamp IS NULL THEN 'invalid:order_timestamp' END
        ) AS failed_rules
    FROM order_text AS t
),
checked_orders AS (SELECT * FROM order_exports WHERE NOT is_v2),
ranked_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_no DESC, order_timestamp DESC, order_num, user_id, total_amount, source_file
    ) AS precedence
    FROM checked_orders
    WHERE failed_rules = ''
),
kept_orders AS (
    SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date, _source_file
    FROM ranked_orders
    WHERE precedence = 1
),
stored_orders AS (
    SELECT order_num, order_id, user_id, total_amount, make_timestamp(epoch_us(order_timestamp)) AS order_timestamp,
        order_date, _source_file
    FROM lake_orders
),
merged_orders AS (FROM kept_orders UNION ALL FROM stored_orders ANTI JOIN kept_orders USING (order_id)),
-- Each order's winning row within each batch, beside the row that it replaces.
order_steps AS (
    SELECT *, lag(order_date) OVER by_batch AS old_date, lag(total_amount) OVER by_batch AS old_amount
    FROM (
        SELECT *, NULL::INT AS batch_no FROM stored_orders
        UNION ALL BY NAME
        (FROM ranked_orders QUALIFY precedence = min(precedence) OVER (PARTITION BY order_id, batch_no))
    )
    WINDOW by_batch AS (PARTITION BY order_id ORDER BY batch_no NULLS FIRST)
),
item_text AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, batch_no)), ''), source_file, batch_no, regexp_extract(
        trim(order_timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](2[0-3]|[01]?\d):([0-5]?\d)'
            || '(?::([0-5]?\d)(?:\.(\d+))?(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?)?)?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
    ) AS t
    FROM raw_order_items
),
converted_items AS (
    SELECT
        id AS order_item_id, order_id, user_id, product_id,
        CASE WHEN regexp_full_match(i.add_to_cart_order, '[+-]?[0-9]+')
            THEN try_cast(i.add_to_cart_order AS INT) END AS add_to_cart_order,
        CASE WHEN regexp_full_match(i.reordered, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\s\v]*') THEN
            CASE try_cast(regexp_replace(i.reordered, '(?s)[\s\v]*([+-]?)([0-9]*).*', '\10\2') AS INT)
                WHEN 1 THEN true WHEN 0 THEN false END
        END AS reordered,
        try_strptime(concat_ws('-', t.y, coalesce(nullif(t.mo, ''), '1'), coalesce(nullif(t.d, ''), '1')), '%Y-%m-%d')
            AS written_day,
        written_day
            + to_seconds(('0' || t.h)::INT * 3600 + ('0' || t.mi)::INT * 60 + ('0' || t.s)::INT)
            + to_microseconds(rpad(t.fraction, 6, '0')::INT)
            - to_minutes((t.sign || '1')::INT * (('0' || t.zone_h)::INT * 60 + ('0' || t.zone_mi)::INT))
            AS order_timestamp,
        written_day::DATE AS order_date,
        days_since_prior_order, source_file, source_file AS _source_file, batch_no,
        i.add_to_cart_order AS raw_position, i.reordered AS raw_flag, i.order_timestamp AS raw_time
    FROM item_text AS i
),
checked_items AS (
    SELECT *, concat_ws(
        ';',
        CASE WHEN order_item_id IS NULL THEN 'null:order_item_id' END,
        CASE WHEN order_id IS NULL THEN 'null:order_id' END,
        CASE WHEN order_timestamp IS NULL THEN 'invalid:order_timestamp' END
    ) AS failed_rules
    FROM converted_items
),
ranked_items AS (
    SELECT order_item_id, order_id, user_id, product_id, add_to_cart_order, reordered, order_timestamp, order_date,
        days_since_prior_order, _source_file, batch_no, row_number() OVER (
            PARTITION BY order_item_id
            ORDER BY batch_no DESC, order_timestamp DESC, order_id, user_id, product_id, add_to_cart_order, reordered,
                order_date, days_since_prior_order, source_file
        ) AS precedence
    FROM checked_items
    WHERE failed_rules = ''
),
kept_items AS (SELECT * EXCLUDE (batch_no, precedence) FROM ranked_items WHERE precedence = 1),
stored_items AS (
    SELECT order_item_id, order_id, user_id, product_id, add_to_cart_order, reordered,
        make_timestamp(epoch_us(order_timestamp)) AS order_timestamp, order_date, days_since_prior_order, _source_file
    FROM lake_order_items
),
merged_items AS (FROM kept_items UNION ALL FROM stored_items ANTI JOIN kept_items USING (order_item_id)),
checked_products AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file, batch_no)), ''), source_file AS _source_file, batch_no
    FROM raw_products
),
ranked_products AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY batch_no DESC, department_id, department, product_name, _source_file
    ) AS precedence
    FROM checked_products
    WHERE product_id IS NOT NULL
),
kept_products AS (SELECT * EXCLUDE (batch_no, precedence) FROM ranked_products WHERE precedence = 1),
newest_products AS (
    SELECT * EXCLUDE (batch_no, precedence)
    FROM ranked_products
    WHERE precedence = 1 AND batch_no = (SELECT max(batch_no) FROM raw_products)
),
merged_products AS (
    FROM kept_products
    UNION ALL
    SELECT product_id, department_id, department, product_name, _source_file
    FROM lake_products ANTI JOIN kept_products USING (product_id)
),
-- The three datasets side by side.
dataset_steps (step, dataset) AS (VALUES (1, 'orders'), (2, 'order_items'), (3, 'products')),
checked_rows AS (
    SELECT 'orders' AS dataset, order_id AS key, source_file, batch_no, failed_rules FROM checked_orders
    UNION ALL
    SELECT 'order_items', order_item_id, source_file, batch_no, failed_rules FROM checked_items
    UNION ALL
    SELECT 'products', product_id, _source_file, batch_no, if(product_id IS NULL, 'null:product_id', '')
    FROM checked_products
),
ranked_rows AS (
    SELECT 'orders' AS dataset, order_id AS key, source_file, precedence FROM ranked_orders
    UNION ALL SELECT 'order_items', order_item_id, _source_file, precedence FROM ranked_items
    UNION ALL SELECT 'products', product_id, _source_file, precedence FROM ranked_products
),
stored_keys AS (
    SELECT 'orders' AS dataset, order_id AS key FROM lake_orders
    UNION ALL SELECT 'order_items', order_item_id FROM lake_order_items
    UNION ALL SELECT 'products', product_id FROM lake_products
),
merged_keys AS (FROM stored_keys UNION SELECT dataset, key FROM ranked_rows),
delivered_files AS (
    SELECT dataset, source_file, count(*) AS rows_read, count(*) FILTER (failed_rules <> '') AS rows_rejected
    FROM checked_rows
    GROUP BY ALL
),
created_objects AS (
    SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time)) AS event_time, detail.bucket.name AS bucket,
        detail.object.key AS key, detail.object.size AS size, 's3://' || bucket || '/' || key AS source_file
    FROM landing_events
    WHERE event_source = 'aws.s3' AND detail_type = 'Object Created'
),
triggering_objects AS (FROM created_objects WHERE bucket = 'example-shop-lake' AND starts_with(key, 'raw/')),
placed_lines AS (
    SELECT *,
        nullif(regexp_extract(source_file, '/raw/(orders|order_items|products)/[^/]*\.csv$', 1), '') AS dataset,
        line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
        if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS unmarked
    FROM landed_lines
),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(unmarked || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(unmarked || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) END AS fields
    FROM placed_lines
),
header_lines AS (FROM split_lines WHERE is_header),
data_lines AS (FROM split_lines WHERE NOT is_header AND trim(line_text, ' ') <> ''),
bound_lines AS (
    SELECT source_file, dataset, fields AS f, regexp_extract(
        trim(f[if(dataset = 'orders', 4, 7)], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](2[0-3]|[01]?\d):([0-5]?\d)'
            || '(?::([0-5]?\d)(?:\.(\d+))?(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?)?)?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
    ) AS t
    FROM data_lines
    WHERE dataset IS NOT NULL
),
typed_lines AS (
    SELECT *, f[if(dataset = 'orders', 2, 1)] AS key,
        try_strptime(concat_ws('-', t.y, coalesce(nullif(t.mo, ''), '1'), coalesce(nullif(t.d, ''), '1')), '%Y-%m-%d')
            AS written_day,
        written_day
            + to_seconds(('0' || t.h)::INT * 3600 + ('0' || t.mi)::INT * 60 + ('0' || t.s)::INT)
            + to_microseconds(rpad(t.fraction, 6, '0')::INT)
            - to_minutes((t.sign || '1')::INT * (('0' || t.zone_h)::INT * 60 + ('0' || t.zone_mi)::INT)) AS instant,
        CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(f[5] AS DECIMAL(10, 2)) END
            AS amount,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INT) END AS cart_position,
        CASE WHEN regexp_full_match(f[6], '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\s\v]*') THEN
            CASE try_cast(regexp_replace(f[6], '(?s)[\s\v]*([+-]?)([0-9]*).*', '\10\2') AS INT)
                WHEN 1 THEN true WHEN 0 THEN false END
        END AS flag,
        key IS NOT NULL AND CASE dataset
            WHEN 'orders' THEN f[3] IS NOT NULL AND instant IS NOT NULL
                AND f[4] = strftime(instant, '%Y-%m-%dT%H:%M:%S')
            WHEN 'order_items' THEN f[2] IS NOT NULL AND instant IS NOT NULL
            ELSE true
        END AS is_valid
    FROM bound_lines
),
header_fields AS (
    SELECT source_file, dataset, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM header_lines
),
field_values AS (
    SELECT source_file, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS v FROM data_lines
),
inferred_columns AS (
    SELECT source_file, dataset, column_no, column_name,
        CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND try_cast(v AS DATE) IS NOT NULL) THEN 'date'
            WHEN bool_and(
                regexp_full_match(v, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND try_cast(v AS TIMESTAMP) IS NOT NULL
            ) THEN 'timestamp'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type,
        count(v) AS value_count
    FROM header_fields LEFT JOIN (FROM field_values WHERE v IS NOT NULL) USING (source_file, column_no)
    GROUP BY source_file, dataset, column_no, column_name
),
baskets AS (SELECT DISTINCT order_id, product_id FROM lake_order_items WHERE product_id IS NOT NULL),
basket_counts AS (SELECT product_id, count(*) AS baskets FROM baskets GROUP BY ALL),
shared_baskets AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_count,
        of_a.baskets AS a_count, of_b.baskets AS b_count
    FROM baskets AS a
    JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN basket_counts AS of_a ON of_a.product_id = a.product_id
    JOIN basket_counts AS of_b ON of_b.product_id = b.product_id
    GROUP BY ALL
    HAVING both_count >= 3
)
