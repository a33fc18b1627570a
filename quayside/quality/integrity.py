"""Integrity and cross-table consistency checks for published tables. A load validates only its incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from quayside.datasets import Dataset
from quayside.functions.aggregates import count_sum
from quayside.functions.calendar import utc_day
from quayside.operators.joins import skew_join, union_all
from quayside.operators.sequences import with_previous
from quayside.operators.validation import build_mandatory_rules


def audit_table(stored_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the stored rows that violate each invariant that merges and readers of the table rely on.

    In addition to the mandatory rules, this checks for ``padded`` keys, which updates fail to match; ``repeated``
    keys, which duplicate rows in joins; and ``misfiled`` rows, whose partition date differs from their event date, so
    date filters miss them.
    """
    key = dataset.key
    rules = {**build_mandatory_rules(dataset), f"padded:{key}": col(key) != trim(key)}
    if partition_col := dataset.event_time and dataset.partition_by:
        rules[f"misfiled:{partition_col}"] = ~col(partition_col).eqNullSafe(
            utc_day(col(dataset.event_time))
        )
    failure_counts = {
        name: count_if(is_violation) for name, is_violation in rules.items()
    }
    failure_counts[f"repeated:{key}"] = greatest(F.count(key) - 1, lit(0))
    return (
        stored_df.groupBy(key)
        .agg(
            F.count("*").alias("rows_checked"),
            *[count.alias(name) for name, count in failure_counts.items()],
        )
        .agg(
            *[count_sum(name).alias(name) for name in ("rows_checked", *failure_counts)]
        )
        .unpivot("rows_checked", list(failure_counts), "check_name", "rows_failed")
        .select(
            lit(dataset.name).alias("dataset"),
            "check_name",
            "rows_checked",
            "rows_failed",
        )
    )


def find_orphan_items(
    items_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    rejected_orders_df: DataFrame,
) -> DataFrame:
    """Return the items with no matching order or product, flagging missing orders found in the reject store."""

    def flag_keys(df: DataFrame, join_key: str, flag_col: str) -> DataFrame:
        return df.select(join_key, lit(True).alias(flag_col))

    joined_df = skew_join(
        items_df,
        flag_keys(products_df, "product_id", "has_product"),
        "product_id",
        "left",
    )
    joined_df = skew_join(
        joined_df, flag_keys(orders_df, "order_id", "has_order"), "order_id", "left"
    )
    orphans_df = joined_df.filter("has_order IS NULL OR has_product IS NULL")
    order_status = when(col("has_order"), "found").when(col("was_rejected"), "rejected")
    product_status = when(col("has_product"), "found").when(
        isnull("product_id"), "missing"
    )
    rejected_keys_df = flag_keys(
        rejected_orders_df, "order_id", "was_rejected"
    ).distinct()
    return skew_join(orphans_df, rejected_keys_df, "order_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        order_status.otherwise("unknown").alias("order_status"),
        product_status.otherwise("unknown").alias("product_status"),
    )


def find_order_mismatches(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return orders whose cart is empty or not numbered 1 to n, or whose items have a different user or timestamp."""
    order_lookup_df = orders_df.select(
        "order_id",
        col("user_id").alias("buyer"),
        col("order_timestamp").alias("placed_at"),
    )
    item_checks_df = skew_join(items_df, order_lookup_df, "order_id").select(
        "order_id",
        lit(True).alias("is_item"),
        col("add_to_cart_order").alias("position"),
        (col("user_id") != col("buyer")).alias("other_user"),
        (col("order_timestamp") != col("placed_at")).alias("other_time"),
    )
    item_count = F.count("is_item")
    is_complete = (
        (count_distinct("position") == item_count)
        & (F.min("position") == 1)
        & (F.max("position") == item_count)
    )
    return (
        # Add a placeholder row per order so that orders without items stay in the result.
        union_all([item_checks_df, orders_df.select("order_id")])
        .groupBy("order_id")
        .agg(
            item_count.alias("item_count"),
            count_if("other_user").alias("other_user_items"),
            count_if("other_time").alias("other_time_items"),
            ((item_count > 0) & is_complete).alias("cart_complete"),
        )
        .filter("NOT cart_complete OR other_user_items > 0 OR other_time_items > 0")
    )


def find_order_gap_mismatches(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find ``days_since_prior_order`` values that differ from the days since the user's previous published order."""
    order_history_df = orders_df.select(
        "user_id", "order_timestamp", "order_id", "order_date"
    )
    actual_gaps_df = (
        with_previous(
            order_history_df,
            "user_id",
            ["order_timestamp", "order_id"],
            ["order_id", "order_date"],
        )
        .filter(isnotnull("previous"))
        .select(
            "order_id",
            "user_id",
            col("previous.order_id").alias("prior_order_id"),
            datediff("order_date", "previous.order_date").alias("actual_days"),
        )
    )
    stated_gaps_df = (
        items_df.dropna(subset="days_since_prior_order")
        .groupBy("order_id", col("days_since_prior_order").alias("stated_days"))
        .agg(F.count("*").alias("item_count"))
    )
    actual_days_str = col("actual_days").cast("string")
    return (
        skew_join(stated_gaps_df, actual_gaps_df, "order_id")
        .filter(
            ~col("stated_days").isin(
                actual_days_str, concat(actual_days_str, lit(".0"))
            )
        )
        .select(
            "order_id",
            "stated_days",
            "user_id",
            "prior_order_id",
            "actual_days",
            "item_count",
        )
    )
