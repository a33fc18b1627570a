-- Each file's header names against the declared ones.
WITH compared AS (
    SELECT source_file, dataset,
        list_transform(
            string_split(replace(unmarked, '"', ''), ','),
            lambda f: translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS found,
        string_split(CASE dataset
            WHEN 'orders' THEN 'order_num,order_id,user_id,order_timestamp,total_amount,date'
            WHEN 'products' THEN 'product_id,department_id,department,product_name'
            ELSE 'id,order_id,user_id,product_id,add_to_cart_order,reordered,order_timestamp,days_since_prior_order'
        END, ',') AS expected
    FROM header_lines
    WHERE dataset IS NOT NULL
)
SELECT source_file, dataset,
    CASE WHEN found = expected THEN 'same'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'changed' END
        AS status,
    coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(found, n)), ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(found, lambda n: NOT list_contains(expected, n)), ','), '') AS extra_columns,
    (SELECT count(*) - 1 FROM landed_lines AS l WHERE l.source_file = compared.source_file) AS line_count
FROM compared
