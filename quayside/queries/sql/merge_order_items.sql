-- Delivered items, and the stored ones that were not delivered.
SELECT * FROM merged_items
