"""Running totals and lag values per group, computed without sending a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    max_by,
    spark_partition_id,
    struct,
)

from quayside.operators.joins import skew_join
from quayside.storage.scratch import materialize

# Maximum number of rows from one group in a single window partition.
CHUNK_LENGTH = 65_536


def find_large_groups(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the groups with more than ``limit`` rows, with the row count in ``size``."""
    return materialize(
        df.groupBy(group_col).agg(count("*").alias("size")).filter(col("size") > limit)
    )


def _sum_before(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(col_name)


def with_running_totals(
    df: DataFrame,
    group_col: str,
    position_col: str,
    amounts: Mapping[str, Column],
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Add ``<name>_before`` (sum of the group's preceding rows) and ``<name>_total`` (group total) for each amount.

    ``position_col`` must be an integer column with few duplicates per group, and amounts must be non-null. Positions
    are bucketed into chunks; a row's running total is its running total within the chunk plus the totals of all
    preceding chunks.
    """
    chunked_df = df.withColumns(
        {"_chunk": floor(col(position_col) / chunk_length), **amounts}
    )
    group_window = Window.partitionBy(group_col)
    chunk_offsets_df = (
        chunked_df.groupBy(group_col, "_chunk")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .withColumns(
            {
                f"{name}_before": _sum_before(name, group_window.orderBy("_chunk"))
                for name in amounts
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in amounts}
        )
        .drop(*amounts)
    )
    chunk_window = Window.partitionBy(group_col, "_chunk").orderBy(position_col)
    running_totals = {
        f"{name}_before": col(f"{name}_before") + _sum_before(name, chunk_window)
        for name in amounts
    }
    return (
        chunked_df.join(chunk_offsets_df, [group_col, "_chunk"])
        .withColumns(running_totals)
        .drop("_chunk", *amounts)
    )


def with_previous(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Add a ``previous`` struct with the ``lag_cols`` of the group's preceding row, or null for its first row.

    ``group_col`` must be non-null and ``order_cols`` must be unique within a group. Groups of up to ``chunk_length``
    rows use a regular window; larger groups are range-partitioned across tasks.
    """
    values = struct(*lag_cols)
    previous = lag(values).over(Window.partitionBy(group_col).orderBy(*order_cols))
    large_groups_df = find_large_groups(df, group_col, chunk_length)
    if large_groups_df.isEmpty():
        return df.withColumn("previous", previous)
    small_df, large_df = (
        skew_join(df, large_groups_df, group_col, how)
        for how in ("left_anti", "left_semi")
    )
    return small_df.withColumn("previous", previous).unionByName(
        _lag_by_range_partition(large_df, group_col, order_cols, values)
    )


def _lag_by_range_partition(
    df: DataFrame, group_col: str, order_cols: Sequence[str], values: Column
) -> DataFrame:
    """Compute the lag over evenly sized range partitions, carrying each partition's last row into the next.

    Spark resamples the range boundaries on every evaluation, so the partitions are materialized before being reused.
    """
    ranged_df = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    boundary_df = (
        ranged_df.groupBy(group_col, "_range")
        .agg(max_by(values, struct(*order_cols)).alias("_last"))
        .withColumn(
            "_last", lag("_last").over(Window.partitionBy(group_col).orderBy("_range"))
        )
    )
    lag_in_range = lag(values).over(
        Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    )
    return (
        ranged_df.join(boundary_df, [group_col, "_range"])
        .withColumn("previous", coalesce(lag_in_range, "_last"))
        .drop("_range", "_last")
    )
