-- The stored items, and each item's winner within each batch.
SELECT *, NULL::INT AS batch_no FROM stored_items
UNION ALL
SELECT * EXCLUDE (precedence)
FROM ranked_items
QUALIFY precedence = min(precedence) OVER (PARTITION BY order_item_id, batch_no)
