-- The stored orders, overlaid by the kept ones of the range.
WITH taken AS (FROM kept_orders WHERE order_date BETWEEN DATE '2024-01-29' AND DATE '2024-02-11')
FROM taken UNION ALL FROM stored_orders ANTI JOIN taken USING (order_id)
