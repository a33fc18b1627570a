-- Buyers, reorders and cart position per product.
SELECT product_id, count(*) AS item_count, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (user_orders > 1) AS repeat_buyers, avg(reordered::INT) AS reorder_rate,
    list_sort(list(add_to_cart_order) FILTER (add_to_cart_order >= 1))
        [(count(*) FILTER (add_to_cart_order >= 1) + 1) // 2]
        AS median_position
FROM (SELECT *, count(DISTINCT order_id) OVER (PARTITION BY product_id, user_id) AS user_orders FROM lake_order_items)
WHERE product_id IS NOT NULL
GROUP BY product_id
