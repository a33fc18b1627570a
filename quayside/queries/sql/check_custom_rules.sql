-- Three-valued outcomes of the extra order rules per batch.
WITH tested AS (
    SELECT batch_no, user_id IS NULL AS no_user, total_amount <= 0 AS not_positive,
        order_id LIKE ' %' OR order_id LIKE '% ' AS padded, date_str <> strftime(order_date, '%Y-%m-%d') AS differs
    FROM checked_orders
),
outcomes AS (
    SELECT batch_no, unnest(['no_user', 'amount_not_positive', 'padded_key', 'date_differs', 'any']) AS rule_name,
        unnest([no_user, not_positive, padded, differs, no_user OR not_positive OR padded OR differs]) AS fails
    FROM tested
)
SELECT batch_no, rule_name, count(*) FILTER (fails) AS rows_failed, count(*) FILTER (fails IS NULL) AS rows_unknown,
    count(*) FILTER (NOT fails) AS rows_passed
FROM outcomes
GROUP BY ALL
