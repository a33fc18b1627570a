"""Reconciliation of object store event notifications with delivered data."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, isnull, when

from quayside.datasets import BATCH, SHOP_NAMES, SOURCE_FILE
from quayside.functions.aggregates import count_sum
from quayside.functions.calendar import utc_day
from quayside.functions.conversions import is_full_match
from quayside.operators.joins import union_all
from quayside.operators.ranks import percentiles
from quayside.sources.notices import TriggerRule, get_created_objects
from quayside.storage.scratch import materialize


def reconcile_notices(
    notices_df: DataFrame, delivery_dfs: Sequence[DataFrame], rule: TriggerRule
) -> DataFrame:
    """Report whether each CSV file in the datasets' landing folders has a notification, delivered rows or both.

    Each DataFrame in ``delivery_dfs`` must have a ``source_file`` column.
    """
    notice_stats_df = (
        get_created_objects(notices_df)
        .groupBy("source_file")
        .agg(
            count_distinct("event_id").alias("notices"),
            F.min("event_time").alias("first_announced"),
        )
    )
    source_files_df = union_all(df.select("source_file") for df in delivery_dfs)
    row_counts_df = source_files_df.groupBy("source_file").agg(
        count("*").alias("row_count")
    )
    folder_pattern = "|".join(
        re.escape(f"s3://{rule.bucket}/{rule.prefix}{name}/") for name in SHOP_NAMES
    )
    status = (
        when(isnull("row_count"), "announced_only")
        .when(isnull("notices"), "delivered_only")
        .otherwise("matched")
    )
    return (
        notice_stats_df.join(row_counts_df, "source_file", "full")
        .filter(is_full_match(col("source_file"), rf"(?:{folder_pattern})[^/]*\.csv"))
        .select(
            "source_file",
            status.alias("status"),
            "notices",
            "row_count",
            "first_announced",
        )
        .fillna(0, ["notices", "row_count"])
    )


def compute_arrival_delays(
    valid_orders_df: DataFrame, notices_df: DataFrame
) -> DataFrame:
    """Compute the median, 95th percentile and maximum file arrival delay, in days, over each order date's rows."""
    arrivals_df = (
        get_created_objects(notices_df)
        .groupBy("source_file")
        .agg(utc_day(F.min("event_time")).alias("landed_on"))
    )
    delay_counts_df = materialize(
        valid_orders_df.groupBy(
            col(SOURCE_FILE).alias("source_file"), "order_date", BATCH
        )
        .count()
        .join(arrivals_df, "source_file", "left")
        .groupBy(
            "order_date", BATCH, datediff("landed_on", "order_date").alias("delay")
        )
        .agg(F.sum("count").alias("rows"))
    )
    daily_counts_df = delay_counts_df.groupBy("order_date").agg(
        F.sum("rows").alias("row_count"),
        count_sum("rows", where=isnull("delay")).alias("unknown_rows"),
        count_distinct(BATCH).alias("batches"),
    )
    percentile_levels = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    percentiles_df = percentiles(
        delay_counts_df.dropna(subset="delay"),
        "order_date",
        "delay",
        "rows",
        percentile_levels,
    )
    return daily_counts_df.join(percentiles_df, "order_date", "left")
