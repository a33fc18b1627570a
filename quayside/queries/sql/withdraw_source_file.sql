-- The merged orders, had the file with the most rejected rows never been delivered.
WITH worst AS (
    SELECT source_file FROM delivered_files WHERE dataset = 'orders' ORDER BY rows_rejected DESC, source_file LIMIT 1
),
winners AS (
    SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date, _source_file
    FROM ranked_orders ANTI JOIN worst USING (source_file)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY order_id)
)
FROM winners UNION ALL FROM stored_orders ANTI JOIN winners USING (order_id)
