"""The load pipeline: convert, validate, separate rejects, deduplicate, add audit columns and commit.

Shared by batch and streaming jobs. The deliveries are scanned only once.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from enum import StrEnum
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from quayside.datasets import BATCH, INGESTED_AT, SOURCE_FILE, Dataset
from quayside.functions.aggregates import count_sum
from quayside.operators.dedup import COPIES, cached_condensed, expand_duplicates
from quayside.operators.joins import estimate_broadcast_bytes
from quayside.operators.validation import Rules, validate_deliveries, is_valid
from quayside.session import run_concurrently
from quayside.sinks import placement, upsert, writes
from quayside.sinks.rejects import RejectStore
from quayside.sinks.table import RegistrationError, Table
from quayside.sinks.versions import TableChange, LoadId, WritePlan, Version

logger = logging.getLogger(__name__)


class WriteMode(StrEnum):
    """How a load writes its valid, deduplicated rows to the table."""

    MERGE = "merge"
    """Upsert by key: replace matching rows and insert the rest."""

    MERGE_LATEST = "merge_latest"
    """Upsert unless the existing row takes precedence, so the result is independent of load order."""

    APPEND = "append"
    """Append the rows without checking existing data."""

    APPEND_DISTINCT = "append_distinct"
    """Append distinct rows that are not already in the table. A correction adds another row for the same key."""

    INSERT_MISSING = "insert_missing"
    """Insert only the rows whose key is not already in the table."""

    OVERWRITE = "overwrite"
    """Overwrite the whole table with the latest batch, which supersedes all earlier batches."""


@dataclass(frozen=True)
class LoadTarget:
    """Destination and options for loading a dataset.

    Attributes:
        rejects: the store for rejected rows; None only if they have already been written.
        rules: validation rules in addition to the mandatory ones.
        refine: a final transformation of the rows to write, such as a filter or additional columns.
        rejects_may_fail: whether a failure to write rejects is reported as a warning instead of failing the load.
        rows_are_new: whether all valid rows are known to be new, so the lookup of existing rows can be skipped.
        before_commit: hooks that run while the data files are written, before any reject or row becomes visible.
        on_scan: a callback that receives all validated rows, including rejects and duplicates, before any write.
    """

    dataset: Dataset
    table: Table
    rejects: RejectStore | None
    mode: WriteMode = WriteMode.MERGE
    rules: Rules = field(default_factory=dict)
    refine: Callable[[DataFrame], DataFrame] | None = None
    rejects_may_fail: bool = False
    rows_are_new: bool = False
    before_commit: Sequence[Callable[[], object]] = ()
    on_scan: Callable[[DataFrame], object] | None = None


@dataclass(frozen=True)
class LoadReport:
    """The result of a load.

    Attributes:
        version: the committed table version, or None if the load was already committed.
        warnings: messages for non-fatal failures.
    """

    version: Version | None
    warnings: list[str] = field(default_factory=list)

    @property
    def counts(self) -> Mapping[str, int]:
        """The load's counters, which are also recorded in the table history."""
        return self.version.counts if self.version else {}


class _LoadStats(NamedTuple):
    """The predicate for rows to write, the load's counters and, for a merge, the estimated key broadcast size."""

    is_kept: Column
    counts: dict[str, int]
    key_bytes: int | None


@contextmanager
def tolerated(step: str, warnings: list[str]) -> Iterator[None]:
    """Record an exception from a non-critical step as a warning instead of raising it."""
    try:
        yield
    except Exception as error:
        _record_warning(step, error, warnings)


def _record_warning(step: str, error: Exception, warnings: list[str]) -> None:
    logger.warning("%s failed", step, exc_info=error)
    warnings.append(f"{step} failed: {summarize_error(error)}")


def summarize_error(error: BaseException) -> str:
    """Return the error's type and first line, omitting the stack trace that Spark includes in its messages."""
    first_line = str(error).partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def load(
    deliveries: DataFrame, target: LoadTarget, load_id: LoadId | None = None
) -> LoadReport:
    """Load ``deliveries`` into the target table, creating it if necessary.

    Rejects are written before the table is committed. With a ``load_id`` the load is idempotent: it can be retried
    after a failure at any point without duplicating rejects or rows.
    """
    if target.table.latest().holds(load_id):
        return LoadReport(None)
    validated_df = validate_deliveries(deliveries, target.dataset, target.rules)
    cached_batch = cached_condensed(
        validated_df,
        target.dataset,
        _get_dedup_columns(target),
        partial(_compute_load_stats, target),
        target.on_scan,
    )
    with cached_batch as (condensed, stats):
        report = _write_and_commit(condensed, stats, target, load_id)
    logger.info(
        "loaded %s into %s: %s", target.dataset.name, target.table.path, report.counts
    )
    return report


def _write_and_commit(
    condensed: DataFrame, stats: _LoadStats, target: LoadTarget, load_id: LoadId | None
) -> LoadReport:
    """Write the rejects and the table's data files concurrently, then commit once both finish."""
    counts, warnings = stats.counts, []
    output_df = prepare_rows_for_write(condensed.filter(stats.is_kept), target)
    write_plan = _build_write_plan(
        target, output_df, counts["rows_kept"], stats.key_bytes
    )

    @cache
    def prepare_commit() -> None:
        for hook in target.before_commit:
            hook()
        if target.rejects and counts["rows_rejected"]:
            with (
                tolerated("writing rejects", warnings)
                if target.rejects_may_fail
                else nullcontext()
            ):
                target.rejects.add(
                    expand_duplicates(condensed.filter(~is_valid())), load_id
                )

    def stage_change(base: Version) -> TableChange:
        change, _ = run_concurrently(
            target.table.spark, partial(write_plan, base), prepare_commit
        )
        return replace(
            change, operation=target.mode.value, counts={**counts, **change.counts}
        )

    try:
        return LoadReport(target.table.commit(stage_change, load_id), warnings)
    except RegistrationError as error:
        _record_warning("registration", error, warnings)
        return LoadReport(error.version, warnings)


def create_table(target: LoadTarget) -> None:
    """Create an empty target table if it does not exist."""
    empty_df = target.table.spark.createDataFrame([], target.dataset.delivery_schema)
    writes.create_if_missing(
        target.table,
        prepare_rows_for_write(
            validate_deliveries(empty_df, target.dataset), target
        ).schema,
    )


def _get_dedup_columns(target: LoadTarget) -> list[str]:
    return (
        target.dataset.column_names
        if target.mode is WriteMode.APPEND_DISTINCT
        else [target.dataset.key]
    )


def _compute_load_stats(target: LoadTarget, condensed: DataFrame) -> _LoadStats:
    is_kept = is_valid()
    if target.mode is WriteMode.OVERWRITE:
        is_kept &= col(BATCH) == condensed.agg(F.max(BATCH)).first()[0]
    # ``refine`` may drop rows or change keys, so when it is set the merge must estimate the key size itself.
    can_estimate_keys = (
        target.mode in (WriteMode.MERGE, WriteMode.MERGE_LATEST) and not target.refine
    )
    size_aggs = (
        [estimate_broadcast_bytes([target.dataset.key], is_kept).alias("key_bytes")]
        if can_estimate_keys
        else []
    )
    counts = _collect_counters(condensed, is_kept, *size_aggs)
    key_bytes = counts.pop("key_bytes", None)
    return _LoadStats(is_kept, counts, key_bytes)


def _collect_counters(
    condensed: DataFrame, is_kept: Column, *extra_aggs: Column
) -> dict[str, int]:
    valid_count = count_sum(COPIES, where=is_valid())
    kept_count = count_if(is_kept)
    totals_df = condensed.agg(
        count_sum(COPIES).alias("rows_read"),
        count_sum(COPIES, where=~is_valid()).alias("rows_rejected"),
        valid_count.alias("rows_valid"),
        kept_count.alias("rows_kept"),
        (valid_count - kept_count).alias("duplicates_removed"),
        *extra_aggs,
    )
    return totals_df.collect()[0].asDict()


def prepare_rows_for_write(df: DataFrame, target: LoadTarget) -> DataFrame:
    """Select the output columns, add a single ingestion timestamp for all rows and apply ``target.refine``.

    The batch column is retained in the write modes where later loads or readers need it.
    """
    dataset = target.dataset
    output_df = df.select(
        *[column.name for column in dataset.columns],
        lit(datetime.now(UTC)).alias(INGESTED_AT),
        SOURCE_FILE,
        *[column.name for column in dataset.added_columns],
        *(
            [col(BATCH).cast("bigint")]
            if target.mode in (WriteMode.APPEND, WriteMode.MERGE_LATEST)
            else []
        ),
    )
    return target.refine(output_df) if target.refine else output_df


def _build_write_plan(
    target: LoadTarget, df: DataFrame, row_count: int, key_bytes: int | None
) -> WritePlan:
    dataset, table = target.dataset, target.table
    in_place = partial(placement.in_place, df, table.partition_by, row_count)
    match target.mode:
        case WriteMode.MERGE:
            return upsert.merge(
                table, df, dataset.key, in_place=in_place(), key_bytes=key_bytes
            )
        case WriteMode.MERGE_LATEST:
            return upsert.merge(
                table, df, dataset.key, dataset.precedence(), key_bytes=key_bytes
            )
        case WriteMode.APPEND:
            return writes.append(table, df, in_place())
        case WriteMode.APPEND_DISTINCT if target.rows_are_new:
            return writes.append(table, df)
        case WriteMode.APPEND_DISTINCT | WriteMode.INSERT_MISSING:
            return writes.insert_missing(table, df, _get_dedup_columns(target))
        case WriteMode.OVERWRITE:
            return writes.overwrite(table, df, in_place())
