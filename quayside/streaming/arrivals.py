"""Ingestion runs triggered by file arrivals or by object store event notifications."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.operators.joins import union_all
from quayside.plans.ingest import IngestJob
from quayside.plans.run_all import RunFailed, raise_if_failed, run_all
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId
from quayside.sources.notices import FileLocator, TriggerRule
from quayside.storage import files
from quayside.storage.scratch import materialize, temporary_steps
from quayside.streaming.increments import for_each_micro_batch
from quayside.streaming.loads import to_stream_mode

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ArrivalRuns:
    """Runs the jobs in order whenever files land, archives the files, and records the outcome of each run.

    Each file is its own batch, so table contents do not depend on how files are grouped into runs. A failed run stops
    the stream; its commits are kept and the next run loads the rest. ``work_ahead`` is passed to ``run_all``.
    """

    def __init__(
        self,
        spark: SparkSession,
        jobs: Sequence[IngestJob],
        outcomes_path: str,
        work_ahead: bool = False,
    ):
        self._spark = spark
        self.outcomes_path = outcomes_path
        self._one_at_a_time = RLock()
        self._work_ahead = work_ahead
        self._jobs = [
            replace(job, mode=to_stream_mode(job.mode), batch_per_file=True)
            for job in jobs
        ]

    def on_files(self, checkpoint: str) -> DataStreamWriter:
        """Trigger a run for each micro-batch of new file paths in the jobs' landing folders."""
        reader = self._spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        paths = union_all(
            reader.load(job.source_path).select("path") for job in self._jobs
        )
        return for_each_micro_batch(paths, checkpoint, lambda *_: self._run())

    def catch_up(self) -> None:
        """Run the jobs if any files are waiting. This picks up files the stream misses, such as reused file names."""
        if any(not self._waiting(job).isEmpty() for job in self._jobs):
            self._run()

    def _waiting(self, job: IngestJob) -> DataFrame:
        return files.list_files_df(self._spark, job.source_path, missing_ok=True)

    def _run(self) -> None:
        self._run_jobs(self._jobs)

    def _run_jobs(self, jobs: Sequence[IngestJob]) -> None:
        with self._one_at_a_time:
            raise_if_failed(
                run_all(self._spark, jobs, self.outcomes_path, self._work_ahead)
            )


class NoticeRuns(ArrivalRuns):
    """Ingests only the files for which the object store has sent a notification.

    A notified path stays in the ``pending`` table until its file is loaded, so a file that becomes visible only after
    its notification is picked up by the next run or by ``catch_up``. A duplicate notification loads nothing.
    """

    def __init__(
        self,
        jobs: Sequence[IngestJob],
        outcomes_path: str,
        pending: Table,
        locate: FileLocator,
        work_ahead: bool = False,
    ):
        super().__init__(pending.spark, jobs, outcomes_path, work_ahead)
        self._pending, self._locate = pending, locate
        writes.create_if_missing(pending, StructType.fromDDL("source_file string"))

    def on_notices(
        self, notifications: DataFrame, rule: TriggerRule, checkpoint: str
    ) -> DataStreamWriter:
        """Trigger a run for each micro-batch with at least one notification that matches ``rule``."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            if not batch_df.isEmpty():
                self._pending.commit(
                    writes.append(self._pending, batch_df.distinct()), load_id
                )
                self._run()

        return for_each_micro_batch(
            rule.matches(notifications).select("source_file"), checkpoint, process_batch
        )

    @staticmethod
    def _with_notice(
        ready_files: DataFrame, job: IngestJob, listing: DataFrame
    ) -> DataFrame:
        job_files = ready_files.filter(col("dataset") == job.dataset_type).select(
            "source_file", "path"
        )
        return listing.join(broadcast(job_files), "path", "left").withColumn(
            "is_wanted", isnotnull("source_file")
        )

    def _waiting(self, job: IngestJob) -> DataFrame:
        return self._announced_and_here([job])

    def _run(self) -> None:
        with self._one_at_a_time, temporary_steps():
            ready_files = materialize(self._announced_and_here(self._jobs))
            source_files = ready_files.select("source_file")
            try:
                self._run_jobs(
                    [
                        replace(
                            job, selection=partial(self._with_notice, ready_files, job)
                        )
                        for job in self._jobs
                    ]
                )
            except RunFailed:
                self._settle(
                    source_files.subtract(
                        self._announced_and_here(self._jobs).select("source_file")
                    )
                )
                raise
            self._settle(source_files)

    def _announced_and_here(self, jobs: Sequence[IngestJob]) -> DataFrame:
        """Return the ``dataset``, ``path`` and ``source_file`` of each pending file found in a job's landing folder."""
        list_files = super()._waiting
        listing = union_all(
            list_files(job).select(lit(job.dataset_type).alias("dataset"), "path")
            for job in jobs
        )
        paths = {
            job.dataset_type: self._locate(col("source_file"), job.dataset)
            for job in jobs
        }
        pending_files = (
            self._pending.read()
            .withColumns(paths)
            .unpivot("source_file", list(paths), "dataset", "path")
        )
        # Broadcast the listing: it already comes from the driver, while pending paths that never land grow unbounded.
        return pending_files.join(broadcast(listing), ["dataset", "path"], "left_semi")

    def _settle(self, loaded: DataFrame) -> None:
        self._pending.commit(
            writes.rewrite(
                self._pending, lambda base: self._pending.read(base).subtract(loaded)
            )
        )
