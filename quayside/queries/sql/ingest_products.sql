-- The winning valid delivery of each product.
SELECT * FROM kept_products
