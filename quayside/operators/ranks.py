"""Exact percentiles from frequency tables, and trailing date windows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

from quayside.operators.sequences import with_running_totals


def percentiles(
    frequencies: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute each named percentile in ``percents`` per group: the value at ascending rank ``ceil(n * percent / 100)``.

    ``frequencies`` holds the count of each integer value per group, so the underlying rows are never sorted.
    """
    cumulative_df = with_running_totals(
        frequencies, group_col, value_col, {"values": col(count_col)}
    )
    rank = col("values_before") + col(count_col)
    percentile_exprs = [
        F.min(when(rank * 100 >= col("values_total") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return cumulative_df.groupBy(group_col).agg(*percentile_exprs)


def expand_trailing_window(
    daily_df: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """For each date in ``daily_df``, return its row and those of the prior ``window_days - 1`` days, with ``days_ago``."""
    return (
        daily_df.withColumn("days_ago", explode(sequence(lit(0), lit(window_days - 1))))
        .withColumn(date_col, date_add(date_col, "days_ago"))
        .withColumn("_nearest", F.min("days_ago").over(Window.partitionBy(date_col)))
        .filter("_nearest = 0")
        .drop("_nearest")
    )
