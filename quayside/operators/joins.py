"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat_ws, octet_length, xxhash64

from quayside.functions.aggregates import count_sum

# Per-executor memory limit for the broadcast side of a join. The side is measured before being checked against it.
MAX_BROADCAST_BYTES = 64 * 2**20


def estimate_broadcast_bytes(
    keys: Sequence[str], where: Column | None = None
) -> Column:
    """Return an aggregate estimating the size of ``keys`` in a hash table, which stores them twice with padding."""
    return count_sum(
        2 * octet_length(concat_ws("", *keys)) + 32 * (len(keys) + 1), where
    )


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` (see ``estimate_broadcast_bytes``) is within the broadcast limit."""
    return size <= MAX_BROADCAST_BYTES


def create_lookup_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a lookup DataFrame from a table of file metadata, with a broadcast hint if it is small enough."""
    df = spark.createDataFrame(table)
    return (
        broadcast(df) if fits_broadcast(2 * table.nbytes + 64 * table.num_rows) else df
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split the hot keys of ``left``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles and nothing
    downstream relies on their partitioning. Grouping by the same key just before or after the join silently disables
    this. Adding one bit of the key hash as an extra join key gives the join its own partitioning; a full hash would
    not compress in the shuffle. A right side within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (
        df.withColumn("_key_hash", xxhash64(*keys).bitwiseAND(1))
        for df in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_counts(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Combine count columns by key, filling missing counts with 0. Acts as a full outer join in a single shuffle."""
    union_df = union_all(dfs)
    return union_df.groupBy(*keys).agg(
        *[count_sum(name).alias(name) for name in union_df.columns if name not in keys]
    )
