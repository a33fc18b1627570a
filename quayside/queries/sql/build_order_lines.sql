-- Every item with its order and product.
SELECT order_item_id, i.order_id, if(o.order_id IS NULL, i.user_id, o.user_id) AS user_id,
    if(o.order_id IS NULL, i.order_date, o.order_date) AS order_date, i.product_id, department, product_name,
    add_to_cart_order, reordered, total_amount AS order_amount, count(*) OVER (PARTITION BY i.order_id) AS basket_size,
    o.order_id IS NOT NULL AS has_order, p.product_id IS NOT NULL AS has_product
FROM lake_order_items AS i
LEFT JOIN lake_orders AS o ON o.order_id = i.order_id
LEFT JOIN lake_products AS p ON p.product_id = i.product_id
