"""Helpers for processing a stream in micro-batches that are safe to replay.

The jobs in this package return a ``DataStreamWriter``. Pass it to ``drain`` to process all available data and stop, or
set your own trigger and start it. Either way it resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from quayside.operators.dedup import keep_first_per_key
from quayside.operators.joins import union_all
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId, Version
from quayside.storage.scratch import materialize, temporary_steps


def for_each_micro_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, LoadId], object],
    spark: SparkSession | None = None,
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and a load ID that is stable across replays.

    The load ID includes the query ID, so a stream restarted with a new checkpoint is not mistaken for a replay.
    If ``spark`` is given, each micro-batch is materialized and read back in that session. Stateful streams need this:
    they must be fully evaluated even on replay, and their own session has adaptive query execution disabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )
        with temporary_steps():
            handler(materialize(batch_df, spark) if spark else batch_df, load_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``columns`` with no watermark, keeping the first row. Comparison is null-safe.

    Spark's state store keeps a 128-bit hash per key, so a micro-batch costs one lookup per row and scans no history.
    """
    # Hash functions skip nulls, so add null flags to distinguish the same value in different columns.
    hash_inputs = [part for name in columns for part in (isnull(name), col(name))]
    hash_columns = {
        "_high": xxhash64(*hash_inputs),
        "_low": xxhash64(lit(1), *hash_inputs),
    }
    return (
        stream.withColumns(hash_columns)
        .dropDuplicates(list(hash_columns))
        .drop(*hash_columns)
    )


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], table: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table. Each micro-batch emits only the groups that changed."""
    writes.create_if_missing(table, aggregates.schema)

    def upsert_batch(updates: DataFrame, load_id: LoadId) -> None:
        def merge_updates(base: Version) -> DataFrame:
            combined = union_all(
                [updates.withColumn("_is_new", lit(True)), table.read(base)]
            )
            return keep_first_per_key(combined, keys, [desc("_is_new")]).drop("_is_new")

        if table.commit(writes.rewrite(table, merge_updates), load_id) is None:
            # Spark only saves the aggregation state when the micro-batch is evaluated, so force that even on replay.
            updates.write.format("noop").mode("append").save()

    return for_each_micro_batch(aggregates, checkpoint, upsert_batch).outputMode(
        "update"
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
