"""The ingestion job: load pending CSV files from a landing folder, then archive them."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.datasets import Dataset, get_dataset
from quayside.operators.validation import (
    Bounds,
    Rules,
    build_range_rules,
    build_type_rules,
)
from quayside.plans.gate import FileQualityGate
from quayside.plans.journal import IngestJournal, FileSelector
from quayside.plans.lineage import count_rows_by_file, with_lineage_columns
from quayside.plans.load import LoadReport, WriteMode, LoadTarget, load, tolerated
from quayside.session import cached
from quayside.sinks import writes
from quayside.sinks.archive import archive_files, default_archive_path
from quayside.sinks.rejects import RejectStore
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId
from quayside.sources.deliveries import Reader, read_as_arrived, read_exports
from quayside.storage import files
from quayside.storage.files import FileInfo
from quayside.storage.scratch import temporary_steps

logger = logging.getLogger(__name__)

Loader = Callable[[DataFrame, LoadTarget, LoadId], LoadReport]
"""Either ``load`` or a wrapper that filters the deliveries first, such as ``FileQualityGate.load``."""

_REQUIRED_PARAMETERS = (
    "job_name",
    "dataset_type",
    "source_path",
    "target_path",
    "rejected_path",
)


@dataclass(frozen=True)
class IngestJob:
    """Parameters for one run. Missing or unknown parameters raise on construction, before anything is written.

    Attributes:
        source_path: a folder, a file, or a glob pattern such as ``.../raw/orders/*.csv``.
        archive_path: destination for loaded files. Defaults to the source path with ``raw`` replaced by ``archive``;
            if there is no such path segment, the files stay in place and are tracked as loaded.
        check_types: whether to reject rows with values that type conversion would turn into null.
        bounds: allowed value ranges; rows outside them are rejected.
        rules: additional validation rules.
        lineage_columns: whether to add the source path, bucket, file name and ingestion time as regular columns.
        quarantine_path: if set, files whose rejection rate exceeds ``max_rejected_share`` are quarantined here in full.
        ledger_path: if set, the path of an audit table that records the number of rows read from each file.
        batch_per_file: whether later files also take precedence within a run. Otherwise each run is a single batch.
        selection: if set, selects the files to load; the rest stay pending.
        known_as: if set, maps the path a file was read from to the source path recorded on its rows.
    """

    job_name: str
    dataset_type: str
    source_path: str
    target_path: str
    rejected_path: str
    archive_path: str | None = None
    mode: WriteMode = WriteMode.MERGE
    reader: Reader = read_exports
    check_types: bool = False
    bounds: Sequence[Bounds] = ()
    rules: Rules = field(default_factory=dict)
    lineage_columns: bool = False
    quarantine_path: str | None = None
    max_rejected_share: Fraction = FileQualityGate.max_share
    ledger_path: str | None = None
    batch_per_file: bool = False
    selection: FileSelector | None = None
    known_as: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if missing := [
            name for name in _REQUIRED_PARAMETERS if not getattr(self, name)
        ]:
            raise ValueError(f"missing job parameters: {', '.join(missing)}")
        get_dataset(self.dataset_type)
        WriteMode(self.mode)

    @property
    def dataset(self) -> Dataset:
        """The dataset identified by ``dataset_type``."""
        return get_dataset(self.dataset_type)

    def target(self, spark: SparkSession) -> LoadTarget:
        """Build the load target for the job's table and reject store."""
        dataset = self.dataset
        table = open_table(spark, self.target_path, dataset)
        rejects = RejectStore(spark, self.rejected_path, dataset)
        transform = with_lineage_columns if self.lineage_columns else None
        rules = {
            **(build_type_rules(dataset) if self.check_types else {}),
            **build_range_rules(self.bounds),
            **self.rules,
        }
        return LoadTarget(
            dataset, table, rejects, WriteMode(self.mode), rules, transform
        )

    def loader(self, spark: SparkSession) -> Loader:
        """Build the job's loader, adding the quality gate, ledger and source path mapping if configured."""
        _validate_output_paths(
            spark, self.source_path, self.quarantine_path, self.ledger_path
        )
        loader = load
        if self.quarantine_path:
            loader = FileQualityGate(
                RejectStore(spark, self.quarantine_path, self.dataset),
                self.max_rejected_share,
            ).load
        if self.ledger_path:
            loader = partial(
                _load_with_file_counts, loader, Table(spark, self.ledger_path)
            )
        if not self.known_as:
            return loader
        return lambda df, *args: loader(
            df.withColumn("source_file", self.known_as(col("source_file"))), *args
        )


@dataclass(frozen=True)
class RunReport:
    """Counters summed across a run's loads, plus warnings for non-fatal failures."""

    counts: Counter[str] = field(default_factory=Counter)
    warnings: list[str] = field(default_factory=list)


def open_table(spark: SparkSession, path: str, dataset: Dataset) -> Table:
    """Open the dataset's table at ``path``. Every commit is published under the dataset's catalog name."""
    return Table(spark, path, dataset.partition_by, dataset.table_name)


def run_job(
    spark: SparkSession,
    job: IngestJob,
    before_commit: Sequence[Callable[[], object]] = (),
) -> RunReport:
    """Run the ingestion job. The ``before_commit`` hooks can block a load, or abort it by raising."""
    logger.info(
        "%s: loading %s from %s", job.job_name, job.dataset_type, job.source_path
    )
    # Rejects can be rebuilt from the archive, so a failure to write them should not block the table commit.
    target = replace(
        job.target(spark), rejects_may_fail=True, before_commit=before_commit
    )
    loader = job.loader(spark)
    return ingest(
        job.source_path,
        target,
        job.reader,
        job.archive_path,
        loader,
        job.batch_per_file,
        job.selection,
    )


def ingest(
    source_path: str,
    target: LoadTarget,
    reader: Reader = read_exports,
    archive_path: str | None = None,
    loader: Loader = load,
    batch_per_file: bool = False,
    selector: FileSelector | None = None,
) -> RunReport:
    """Load the files at ``source_path`` and archive them once the table is committed.

    Files are listed once; any that arrive later are picked up by the next run. If a previous run was interrupted, its
    load is completed first, using its original set of files.
    """
    spark, report = target.table.spark, RunReport()
    landing_dir = files.base_folder(spark, source_path)
    archive_dir = (
        files.qualify_path(spark, archive_path)
        if archive_path
        else default_archive_path(landing_dir)
    )
    _validate_output_paths(
        spark,
        source_path,
        target.table.path,
        target.rejects and target.rejects.path,
        archive_dir,
    )

    journal = IngestJournal(target.table, source_path)
    read = read_as_arrived if batch_per_file else _read_as_one_batch
    for load_id, batch in journal.assign_loads(selector).items():
        load_report = _load_files(
            partial(read, spark, batch, target.dataset, reader), loader, target, load_id
        )
        report.counts.update(load_report.counts)
        report.warnings.extend(load_report.warnings)
        if load_report.version is None:
            # The run that committed this load may have been interrupted before updating the catalog entry.
            with tolerated("registration", report.warnings):
                target.table.register()
        if archive_dir:
            with tolerated("archiving", report.warnings):
                archive_files(spark, batch, landing_dir, archive_dir)
                journal.forget(batch)
    return report


def _validate_output_paths(
    spark: SparkSession, source_path: str, *output_paths: str | None
) -> None:
    """Reject output paths under the source, where their files would be read as input or trigger another run."""
    source_prefix = files.fixed_prefix(files.qualify_path(spark, source_path))
    for output_path in filter(None, output_paths):
        if f"{files.qualify_path(spark, output_path)}/".startswith(f"{source_prefix}/"):
            raise ValueError(
                f"{output_path} must lie outside the source {source_prefix}"
            )


def _read_as_one_batch(
    spark: SparkSession, batch: Sequence[FileInfo], dataset: Dataset, reader: Reader
) -> DataFrame:
    """Read the files as a single batch, using the latest modification time as its arrival time."""
    return reader(
        spark,
        [files.literal(file.path) for file in batch],
        dataset,
        max(file.modified for file in batch),
    )


def _load_with_file_counts(
    loader: Loader,
    ledger: Table,
    deliveries: DataFrame,
    target: LoadTarget,
    load_id: LoadId,
) -> LoadReport:
    """Run the load and record per-file row counts in the ledger, reusing the load's scan.

    The ledger is committed first, because a committed load is never retried.
    """

    def record_file_counts(df: DataFrame) -> None:
        ledger.commit(
            writes.append(ledger, count_rows_by_file(df, "rows_read")), load_id
        )

    if loader is load:
        return load(deliveries, replace(target, on_scan=record_file_counts), load_id)
    # Rows filtered out by the loader never reach the load, but still count as read.
    with cached(deliveries):
        hooks = [partial(record_file_counts, deliveries), *target.before_commit]
        return loader(deliveries, replace(target, before_commit=hooks), load_id)


def _load_files(
    read: Callable[[], DataFrame], loader: Loader, target: LoadTarget, load_id: LoadId
) -> LoadReport:
    table = target.table
    if table.latest().holds(load_id):
        return LoadReport(None)
    try:
        with temporary_steps():
            return loader(read(), target, load_id)
    except Exception:
        # A concurrent run may have committed the same load and archived its files while this run was reading them.
        if table.latest().holds(load_id):
            return LoadReport(None)
        raise
