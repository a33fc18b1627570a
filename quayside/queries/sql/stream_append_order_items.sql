-- Every distinct valid item row.
SELECT DISTINCT * EXCLUDE (_source_file, batch_no, precedence) FROM ranked_items
