-- The smallest product that each product can reach over links.
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM shared_baskets
    WHERE both_count * 10 >= greatest(a_count, b_count)
),
reached AS (
    SELECT product_id, product_id AS origin FROM basket_counts
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
