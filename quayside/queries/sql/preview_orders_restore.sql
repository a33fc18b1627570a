-- The rows by which the merged table and the one before the merge differ.
SELECT 'removed' AS change, * FROM (FROM merged_orders EXCEPT ALL FROM stored_orders)
UNION ALL
SELECT 'added', * FROM (FROM stored_orders EXCEPT ALL FROM merged_orders)
