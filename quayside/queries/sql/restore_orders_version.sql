-- Each order as it was after batch 3.
SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date, _source_file
FROM order_steps
WHERE batch_no IS NULL OR batch_no <= 3
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC NULLS LAST) = 1
