-- Item keys with several valid rows in one batch. Wrapping a value in a list makes null count as a value.
SELECT batch_no, order_item_id, count(*) AS copies,
    count(DISTINCT (
        order_id, user_id, product_id, add_to_cart_order, reordered, order_timestamp, order_date, days_since_prior_order
    )) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [order_id]) > 1 THEN 'order_id' END,
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [add_to_cart_order]) > 1 THEN 'add_to_cart_order' END,
        CASE WHEN count(DISTINCT [reordered]) > 1 THEN 'reordered' END,
        CASE WHEN count(DISTINCT [order_timestamp]) > 1 THEN 'order_timestamp' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [days_since_prior_order]) > 1 THEN 'days_since_prior_order' END
    ) AS differing_columns,
    count(DISTINCT _source_file) AS file_count
FROM ranked_items
GROUP BY batch_no, order_item_id
HAVING copies > 1
