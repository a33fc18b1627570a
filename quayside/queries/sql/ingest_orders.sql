-- The winning valid delivery of each order.
SELECT * FROM kept_orders
