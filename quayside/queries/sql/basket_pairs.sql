-- Pairs that share three baskets, by brute force.
SELECT *, both_count / a_count AS confidence,
    both_count * (SELECT count(DISTINCT order_id) FROM baskets) / (a_count * b_count) AS lift
FROM shared_baskets
