-- The newest catalogue and nothing else.
SELECT * FROM newest_products
