"""Streaming loads of delivery rows. Late-arriving rows are never dropped."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import BATCH, SOURCE_FILE
from quayside.operators.validation import DELIVERED, validate_deliveries, is_valid
from quayside.plans.load import WriteMode, LoadTarget, create_table, load
from quayside.plans.summaries import IncrementalAggregate
from quayside.sinks.versions import LoadId
from quayside.streaming.increments import deduplicate_stream, for_each_micro_batch

# Write modes whose results do not depend on input order or micro-batch boundaries.
STREAM_MODES = (WriteMode.MERGE_LATEST, WriteMode.APPEND_DISTINCT)


def to_stream_mode(mode: WriteMode) -> WriteMode:
    """Return the equivalent of ``mode`` in ``STREAM_MODES``. ``MERGE`` maps to ``MERGE_LATEST``."""
    mode = WriteMode.MERGE_LATEST if mode == WriteMode.MERGE else WriteMode(mode)
    if mode not in STREAM_MODES:
        raise ValueError(
            f"a stream cannot {mode}: the result would depend on how it is cut into increments"
        )
    return mode


def load_stream(
    deliveries: DataFrame,
    target: LoadTarget,
    checkpoint: str,
    summaries: Sequence[IncrementalAggregate] = (),
) -> DataStreamWriter:
    """Load each micro-batch of deliveries, then refresh the summaries derived from the table.

    With ``WriteMode.APPEND_DISTINCT``, rows are deduplicated using streaming state, so the table is never read back.
    Such a stream is best read in a session from ``create_stateful_session``, and must be the table's only row source.
    """
    target = replace(
        target,
        mode=to_stream_mode(target.mode),
        rows_are_new=target.mode == WriteMode.APPEND_DISTINCT,
    )

    def refresh_summaries() -> None:
        for summary in summaries:
            summary.refresh()

    def load_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        latest = target.table.latest()
        if (
            target.rows_are_new
            and latest.folders
            and load_id.feed not in latest.progress
        ):
            raise ValueError(
                f"{target.table.path} has rows of which the checkpoint {checkpoint} knows nothing"
            )
        load(batch_df, target, load_id)
        refresh_summaries()

    create_table(target)
    refresh_summaries()
    if target.rows_are_new:
        return for_each_micro_batch(
            _deduplicate_valid_rows(deliveries, target),
            checkpoint,
            load_batch,
            target.table.spark,
        )
    return for_each_micro_batch(deliveries, checkpoint, load_batch)


def _deduplicate_valid_rows(deliveries: DataFrame, target: LoadTarget) -> DataFrame:
    """Deduplicate valid rows, and pass all invalid rows through to be rejected downstream."""
    validated = validate_deliveries(deliveries, target.dataset, target.rules)
    deduplicated = deduplicate_stream(
        validated.filter(is_valid()), target.dataset.column_names
    )
    combined = deduplicated.unionByName(validated.filter(~is_valid()))
    return combined.select(
        f"{DELIVERED}.*", col(SOURCE_FILE).alias("source_file"), BATCH
    )
