"""Customer profiles, cohort retention and active user metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    when,
    xxhash64,
)

from quayside.analytics.sales import with_department
from quayside.functions.aggregates import money_sum, most_frequent
from quayside.functions.calendar import week_start
from quayside.operators.joins import skew_join
from quayside.operators.ranks import expand_trailing_window

# 2^14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def build_purchase_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each user's order count, total spend, first and last order dates, and recency in days."""
    return orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        money_sum("total_amount").alias("total_spent"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
    )


def build_user_summaries(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Extend ``build_purchase_profiles`` with each user's item count, distinct product count and top department."""
    user_items = skew_join(
        items.select("order_id", "product_id"),
        orders.select("order_id", "user_id"),
        "order_id",
    )
    item_stats = (
        with_department(user_items.groupBy("user_id", "product_id").count(), products)
        .groupBy("user_id", "department")
        .agg(F.sum("count").alias("items"), count("product_id").alias("products"))
        .groupBy("user_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("products").alias("product_count"),
            most_frequent(col("department"), col("items")).alias("top_department"),
        )
    )
    return (
        build_purchase_profiles(orders, as_of)
        .join(item_stats, "user_id", "left")
        .fillna(0, ["item_count", "product_count"])
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active users, retention and revenue for cohorts defined by week of first purchase.

    Orders are first aggregated to one row per user and week, so the number of weeks bounds both windows' partitions.
    """
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    activity = (
        orders.groupBy("user_id", week_start(col("order_date")).alias("week"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"), money_sum("spent").alias("revenue"))
        .withColumn("cohort_size", first("active_users").over(cohort_window))
    )
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return activity.select(
        "cohort_week",
        "weeks_since",
        "active_users",
        "cohort_size",
        retention,
        "revenue",
    )


def build_daily_user_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's ``order_count`` and a HyperLogLog ``sketch`` of its user ids."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION)
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"), sketch.alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day windows ending on each day, as ``users_<days>d`` columns."""

    def estimate_distinct_users(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("days_ago") < days, col("sketch")))
        )

    return (
        expand_trailing_window(sketches, "order_date", max(window_lengths))
        .groupBy("order_date")
        .agg(
            min_by("order_count", "days_ago").alias("order_count"),
            *[
                estimate_distinct_users(days).alias(f"users_{days}d")
                for days in window_lengths
            ],
        )
    )
