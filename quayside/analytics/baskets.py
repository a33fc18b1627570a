"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lit, size, try_divide

from quayside.functions.aggregates import count_sum
from quayside.operators import cooccurrence, graphs
from quayside.operators.joins import skew_join
from quayside.operators.sequences import with_previous
from quayside.storage.scratch import materialize


def _build_baskets(items: DataFrame) -> DataFrame:
    return materialize(
        items.select("order_id", "product_id")
        .toDF("group", "member")
        .dropna()
        .distinct()
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("group").distinct().count()


def _get_pairs_with_counts(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs with each product's basket count as ``a_count`` and ``b_count``."""
    counts = baskets.groupBy("member").count()
    frequent_items = skew_join(
        baskets, counts.filter(col("count") < min_baskets), "member", "left_anti"
    )
    pairs = cooccurrence.find_frequent_pairs(materialize(frequent_items), min_baskets)
    for side in ("a", "b"):
        pairs = skew_join(pairs, counts.toDF(side, f"{side}_count"), side)
    return pairs


def find_frequent_product_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their confidence and lift."""
    baskets = _build_baskets(items)
    pair_count = col("shared").cast("double")
    a_count = col("a_count").cast("double")
    return _get_pairs_with_counts(baskets, min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("both_count"),
        "a_count",
        "b_count",
        (pair_count / a_count).alias("confidence"),
        (pair_count * _count_baskets(baskets) / (a_count * col("b_count"))).alias(
            "lift"
        ),
    )


def find_frequent_product_sets(
    items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return frequent itemsets of any size that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    baskets = _build_baskets(items)
    total = _count_baskets(baskets)
    return cooccurrence.find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(total * min_support))
    ).select(
        col("members").alias("product_ids"),
        size("members").alias("set_size"),
        col("shared").alias("basket_count"),
        try_divide("shared", lit(total)).alias("support"),
    )


def find_affinity_groups(
    items: DataFrame, min_baskets: int, min_share: Fraction
) -> DataFrame:
    """Assign each product to its connected component, identified by the component's smallest product id.

    Two products have an edge if they share at least ``min_baskets`` baskets and ``min_share`` of each one's baskets.
    """
    baskets = _build_baskets(items)
    meets_min_share = (
        col("shared") * min_share.denominator
        >= greatest("a_count", "b_count") * min_share.numerator
    )
    components = graphs.connected_components(
        _get_pairs_with_counts(baskets, min_baskets).filter(meets_min_share)
    )
    groups = (
        baskets.select(col("member").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("group_id")
        )
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    groups_with_size = skew_join(groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return groups_with_size.select("product_id", "group_id", "group_size")


def compute_cart_pagerank(
    items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute product PageRank, with an edge from each product to the next one added to the same cart."""
    cart_items = items.filter(
        "product_id IS NOT NULL AND add_to_cart_order >= 1"
    ).select("order_id", "add_to_cart_order", "order_item_id", "product_id")
    edges = materialize(
        with_previous(
            cart_items,
            "order_id",
            ["add_to_cart_order", "order_item_id"],
            ["product_id"],
        )
        .groupBy(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    is_valid = col("source") != col("target")
    nodes = edges.groupBy(col("target").alias("node")).agg(
        count_sum("weight", where=is_valid).alias("in_weight")
    )
    ranked = graphs.page_rank(nodes, edges.filter(is_valid), iterations, damping)
    return ranked.select(col("node").alias("product_id"), "score", "in_weight")
