-- One column of failures per check, turned into rows.
WITH failures AS (
    SELECT 'orders' AS dataset, count(*) AS rows_checked,
        count(*) FILTER (order_id IS NULL) AS "null:order_id",
        count(*) FILTER (user_id IS NULL) AS "null:user_id",
        count(*) FILTER (order_timestamp IS NULL) AS "invalid:order_timestamp",
        count(*) FILTER (order_id <> trim(order_id, ' ')) AS "padded:order_id",
        count(*) FILTER (order_date IS DISTINCT FROM order_timestamp::DATE) AS "misfiled:order_date",
        count(order_id) - count(DISTINCT order_id) AS "repeated:order_id"
    FROM stored_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS dataset, count(*) AS rows_checked,
        count(*) FILTER (order_item_id IS NULL) AS "null:order_item_id",
        count(*) FILTER (order_id IS NULL) AS "null:order_id",
        count(*) FILTER (order_timestamp IS NULL) AS "invalid:order_timestamp",
        count(*) FILTER (order_item_id <> trim(order_item_id, ' ')) AS "padded:order_item_id",
        count(*) FILTER (order_date IS DISTINCT FROM order_timestamp::DATE) AS "misfiled:order_date",
        count(order_item_id) - count(DISTINCT order_item_id) AS "repeated:order_item_id"
    FROM stored_items
    UNION ALL BY NAME
    SELECT 'products' AS dataset, count(*) AS rows_checked,
        count(*) FILTER (product_id IS NULL) AS "null:product_id",
        count(*) FILTER (product_id <> trim(product_id, ' ')) AS "padded:product_id",
        count(product_id) - count(DISTINCT product_id) AS "repeated:product_id"
    FROM lake_products
)
SELECT dataset, check_name, rows_checked, rows_failed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (dataset, rows_checked)) INTO NAME check_name VALUE rows_failed)
