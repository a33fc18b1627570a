-- The amounts among which the approximate quantiles are sought.
SELECT batch_no, total_amount FROM ranked_orders WHERE total_amount IS NOT NULL
