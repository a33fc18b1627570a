-- A dataset is merged and has its rejects exactly when its step has succeeded.
SELECT attempt, dataset, status,
    if(
        status = 'succeeded',
        (SELECT count(*) FROM merged_keys AS m WHERE m.dataset = a.dataset),
        (SELECT count(*) FROM stored_keys AS s WHERE s.dataset = a.dataset)
    ) AS table_rows,
    (SELECT count(*) FROM checked_rows AS c WHERE c.dataset = a.dataset AND failed_rules <> '' AND status = 'succeeded')
        AS rejected_rows
FROM (
    VALUES (1, 'orders', 'succeeded'), (1, 'order_items', 'failed'), (1, 'products', 'not_run'),
        (2, 'orders', 'succeeded'), (2, 'order_items', 'succeeded'), (2, 'products', 'succeeded')
) AS a (attempt, dataset, status)
