-- The stored orders, widened and overlaid by the newer export.
WITH kept AS (
    SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date, _source_file,
        channel, coupon_code, shipping_fee
    FROM order_exports
    WHERE is_v2 AND failed_rules = ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_no DESC, order_timestamp DESC, order_num, user_id, total_amount, source_file,
            channel, coupon_code, shipping_fee
    ) = 1
)
FROM kept UNION ALL BY NAME FROM stored_orders ANTI JOIN kept USING (order_id)
