-- However a stream is cut, it ends like a single merge.
SELECT * FROM merged_orders
