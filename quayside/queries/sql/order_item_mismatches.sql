-- Published orders whose items do not fit them.
SELECT order_id, count(order_item_id) AS item_count, count(*) FILTER (i.user_id <> o.user_id) AS other_user_items,
    count(*) FILTER (i.order_timestamp <> o.order_timestamp) AS other_time_items,
    list_sort(list(coalesce(add_to_cart_order, 0))) = range(1, item_count + 1) AS cart_complete
FROM lake_orders AS o LEFT JOIN lake_order_items AS i USING (order_id)
GROUP BY order_id
HAVING NOT cart_complete OR other_user_items > 0 OR other_time_items > 0
