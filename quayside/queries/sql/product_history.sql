-- A version starts wherever a product's values differ from those of its batch before.
WITH states AS (
    SELECT *, [department_id, department, product_name] AS state
    FROM ranked_products
    QUALIFY precedence = min(precedence) OVER (PARTITION BY product_id, batch_no)
),
starts AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY batch_no))
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, department_id, department, product_name,
    batch_no AS from_batch, lead(batch_no) OVER in_time AS to_batch, to_batch IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY product_id ORDER BY batch_no)
