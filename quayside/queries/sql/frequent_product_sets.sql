-- Sets grow by one larger product at a time for as long as they stay frequent.
WITH RECURSIVE total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
occurrences AS (
    SELECT order_id, [product_id] AS product_ids, n
    FROM baskets, total
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(10, n / 1000)
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id), n
    FROM occurrences JOIN baskets USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(10, n / 1000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count, count(*) / n AS support
FROM occurrences
GROUP BY product_ids, n
