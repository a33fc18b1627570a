-- Distinct pairs of a valid item row and a valid row of its order within an hour.
SELECT DISTINCT order_item_id, order_id, product_id, i.order_timestamp AS item_timestamp, o.user_id, o.order_timestamp
FROM ranked_items AS i JOIN ranked_orders AS o USING (order_id)
WHERE abs(epoch_us(i.order_timestamp) - epoch_us(o.order_timestamp)) <= 3600000000
