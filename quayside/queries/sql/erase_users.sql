-- Per store and file, the rows of the users whose last order is before 2024-02-05, and the others.
WITH listed AS (SELECT user_id FROM merged_orders GROUP BY ALL HAVING max(order_date) < DATE '2024-02-05'),
their_orders AS (SELECT order_id FROM merged_orders SEMI JOIN listed USING (user_id)),
stored (store, source_file, user_id, order_of_item) AS (
    SELECT 'orders', _source_file, user_id, NULL FROM merged_orders
    UNION ALL SELECT 'order_items', _source_file, user_id, order_id FROM merged_items
    UNION ALL SELECT 'rejected_orders', source_file, user_id, NULL FROM checked_orders WHERE failed_rules <> ''
    UNION ALL SELECT 'rejected_order_items', source_file, user_id, order_id FROM checked_items WHERE failed_rules <> ''
)
SELECT store, source_file, count(*) FILTER (is_erased) AS rows_erased, count(*) - rows_erased AS rows_left
FROM (SELECT *, user_id IN (FROM listed) OR order_of_item IN (FROM their_orders) AS is_erased FROM stored)
GROUP BY store, source_file
