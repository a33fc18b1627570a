-- The winning valid delivery of each item.
SELECT * FROM kept_items
