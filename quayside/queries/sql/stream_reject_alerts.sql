-- Failures of each mandatory rule per item file.
SELECT source_file, rule_name, count(*) AS rows_read,
    count(*) FILTER (list_contains(string_split(failed_rules, ';'), rule_name)) AS rows_failed,
    rows_failed * 20 > rows_read AS alert
FROM checked_items, (VALUES ('null:order_item_id'), ('null:order_id'), ('invalid:order_timestamp')) AS rules (rule_name)
GROUP BY source_file, rule_name
