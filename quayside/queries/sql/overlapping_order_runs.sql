-- Whichever run commits first, they end like a single merge.
SELECT * FROM merged_orders
