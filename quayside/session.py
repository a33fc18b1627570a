"""Spark session settings tuned for the jobs, and helpers for running work in a session."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Settings that can be changed at runtime. They affect only performance, not results (but see ``keeping_order``).
RUNTIME_SETTINGS = {
    # Splitting a skewed partition is worth an extra shuffle, even in a plan that will be cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # For batches of up to about ten million keys, prune a large table's keys with a Bloom filter before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
    # Partitions are sized in compressed bytes. During a sort or aggregation, rows take about 20x their file size and
    # 8x their shuffle size, so Spark's default partition sizes cause spills.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # A task that writes a few date partitions keeps a writer open for each, avoiding a sort by date that could spill.
    _OPEN_FILES: "16",
    # A load reads its cached batch only a few times, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Settings for local mode, where inputs are small and launch overhead exceeds the runtime of most tasks.
LOCAL_SETTINGS = {
    # Parsing and writing many date partitions cost far more per byte than a scan, so small inputs should use all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a directory on the driver is faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Keep streaming state that never expires on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a stream-stream join opens and commits one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Each micro-batch of a stateful stream is fully materialized before it is loaded.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings that must be in place before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Every sort, hash table and small broadcast allocates at least one full page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Successive loads and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings and scale shuffle partitions to the core count, keeping any explicitly set values."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return _apply_default_settings(
            spark,
            {**RUNTIME_SETTINGS, **LOCAL_SETTINGS, _SHUFFLE_PARTITIONS: str(2 * cores)},
        )
    # A cluster may still be scaling up, so never use fewer partitions than Spark's default.
    return _apply_default_settings(
        spark, {**RUNTIME_SETTINGS, _SHUFFLE_PARTITIONS: str(max(4 * cores, 200))}
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for streams that aggregate, join or deduplicate.

    Spark opens and commits a state store per shuffle partition in every micro-batch, and the checkpoint permanently
    fixes the partition count. Local mode uses at most one partition per core. A cluster uses the same count as its
    batch jobs, regardless of its initial size.
    """
    session = spark.newSession()
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    session.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return _apply_default_settings(tune_session(session), STATE_SETTINGS)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def keeping_order(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` for a partitioned write that must preserve row order within each file.

    A task that hits the concurrent writer limit sorts its remaining rows by the partition columns only. The write uses
    a separate session that opens one file at a time, because changing that setting would break in-flight writes.
    """
    spark = rows.sparkSession
    view_name = f"ordered_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, _OPEN_FILES: "0"}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so losing an executor only costs recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
