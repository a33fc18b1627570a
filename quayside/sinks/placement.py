"""Identifies rows that are already clustered enough to produce well-sized files without a shuffle by date.

A row is about five times larger in a shuffle than in its file. Source files usually span few dates, but this is not
assumed: row counts are measured, and fragmented data is repartitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, spark_partition_id

from quayside.datasets import SOURCE_FILE
from quayside.functions.aggregates import count_sum

# Minimum number of rows per task and date to justify a separate output file.
MIN_FILE_ROWS = 100_000

# Small files allowed per (source file, date) group: one at each boundary, and one for its deduplicated keys.
MAX_SMALL_FILES = 3


def may_fill_a_file(day: str | None, n_rows: int) -> bool:
    """Return whether the ``in_place`` check is worth running on ``n_rows`` rows for a table partitioned by ``day``."""
    return bool(day) and n_rows >= MIN_FILE_ROWS


def in_place(rows: DataFrame, day: str | None, n_rows: int) -> Column | None:
    """Return a predicate for the rows that should be written without a shuffle, or None if there are none.

    ``n_rows`` is the approximate row count. Rows are selected per (source file, date) group, and one hash per selected
    group is collected to the driver. The predicate depends only on row values and is never null, so a later change in
    partitioning can affect file sizes but cannot drop or duplicate rows.
    """
    if not may_fill_a_file(day, n_rows) or SOURCE_FILE not in rows.columns:
        return None
    group_hash_sql = f"xxhash64(`{SOURCE_FILE}`, `{day}`)"
    tagged_df = rows.select(
        spark_partition_id().alias("task"),
        col(day).alias("day"),
        expr(group_hash_sql).alias("run"),
    )
    fills_file = F.sum("count").over(Window.partitionBy("task", "day")) >= MIN_FILE_ROWS
    task_counts_df = (
        tagged_df.groupBy("task", "day", "run")
        .count()
        .withColumn("is_small", ~fills_file)
    )
    group_stats_df = task_counts_df.groupBy("run").agg(
        count_sum("count").alias("n_rows"),
        count_sum("count", where=col("is_small")).alias("n_stray"),
        count_if("is_small").alias("small_files"),
    )
    has_enough_rows = col("n_rows") >= greatest(
        2 * col("n_stray"), lit(MIN_FILE_ROWS // 20)
    )
    selected_groups = (
        group_stats_df.filter(has_enough_rows & (col("small_files") <= MAX_SMALL_FILES))
        .select("run")
        .collect()
    )
    hash_literals = ", ".join(f"{row.run}L" for row in selected_groups)
    return expr(f"{group_hash_sql} IN ({hash_literals})") if selected_groups else None
