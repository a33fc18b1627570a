"""Dashboard and market basket analysis queries over the published tables."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics import baskets, customers, sales
from quayside.replay.sandbox import Sandbox
from quayside.sinks.writes import publish
from quayside.sources.tables import read_table, read_tables

# Reference date for recency: the day after the last published date.
AS_OF = date(2024, 2, 5)


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one wide table of items with their order and product, as ``order_linesdb.order_lines``.

    Every item appears exactly once; ``has_order`` and ``has_product`` say whether its lookups succeeded.
    """
    lines_df = sales.order_lines(
        *read_tables(
            spark, data_dir, "lake_order_items", "lake_orders", "lake_products"
        )
    )
    return publish(
        Sandbox(spark, data_dir).table(
            "order_lines", "order_date", name="order_linesdb.order_lines"
        ),
        lines_df,
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by day, with a rolling seven-day total.

    Returns one row per day with orders. Null amounts are excluded from revenue and from the average.
    """
    return sales.compute_revenue_trend(read_table(spark, data_dir, "lake_orders"))


def department_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, orders and reorder rate by week and department, with all subtotals.

    ``grain`` is the row's aggregation level, which distinguishes a subtotal from an unknown week or department.
    """
    return sales.compute_demand_rollup(
        *read_tables(spark, data_dir, "lake_order_items", "lake_products")
    )


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each department by order count.

    Ranks are unique: ties are broken by ascending ``product_id``.
    """
    return sales.get_top_products(
        *read_tables(spark, data_dir, "lake_order_items", "lake_products"), count=10
    )


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder rate, buyer and cart position metrics for each product.

    Returns one row per product sold. ``repeat_buyers`` counts users who bought it in at least two orders.
    """
    return sales.compute_reorder_rates(read_table(spark, data_dir, "lake_order_items"))


def user_order_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build one profile per user with recency, frequency, spend and favourite department.

    Items are attributed to the user who placed the order, regardless of the user on the item row.
    """
    orders_df, items_df, products_df = read_tables(
        spark, data_dir, "lake_orders", "lake_order_items", "lake_products"
    )
    return customers.build_user_summaries(orders_df, items_df, products_df, as_of)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new buyers.

    Returns one row per first-purchase week and week offset. Weeks start on Monday.
    """
    return customers.compute_cohort_retention(
        read_table(spark, data_dir, "lake_orders")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily cardinality sketches of buyers and use them to estimate 1-day, 7-day and 28-day active buyers.

    Returns one row per day. The order count is exact, and the estimates have a standard error of about 1%.
    """
    sketches_df = customers.build_daily_user_sketches(
        read_table(spark, data_dir, "lake_orders")
    )
    return customers.estimate_active_users(
        publish(Sandbox(spark, data_dir).table("buyer_sketches"), sketches_df),
        (1, 7, 28),
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift.

    ``confidence`` is the fraction of baskets containing ``product_a`` that also contain ``product_b``. A ``lift`` above
    1 means the pair co-occurs more often than expected by chance.
    """
    return baskets.find_frequent_product_pairs(
        read_table(spark, data_dir, "lake_order_items"), min_baskets=3
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that occur in at least ten baskets and at least 0.1% of all baskets.

    Returns one row per itemset of any size, with its sorted ``product_ids`` and ``support`` (fraction of all baskets).
    """
    items_df = read_table(spark, data_dir, "lake_order_items")
    return baskets.find_frequent_product_sets(
        items_df, min_baskets=10, min_support=Fraction(1, 1000)
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-purchased products into connected components.

    Returns one row per product sold. Each group is identified by its lowest product ID and may be a singleton.
    """
    items_df = read_table(spark, data_dir, "lake_order_items")
    return baskets.find_affinity_groups(
        items_df, min_baskets=3, min_share=Fraction(1, 10)
    )


def product_cart_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of add-to-cart transitions.

    Returns one row per product with its ``score`` and ``in_weight``, the number of times it followed another product.
    """
    return baskets.compute_cart_pagerank(
        read_table(spark, data_dir, "lake_order_items"), iterations=20, damping=0.85
    )
