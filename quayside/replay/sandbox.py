"""An isolated lake for replaying stored deliveries from a data directory through the production jobs."""

from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, md5

from quayside.datasets import BATCH, SHOP_NAMES, SOURCE_FILE, get_dataset
from quayside.operators.joins import combine_counts, union_all
from quayside.plans.ingest import IngestJob, RunReport, run_job
from quayside.plans.lineage import count_outcomes_by_file
from quayside.plans.load import LoadTarget, create_table
from quayside.plans.run_all import build_lake_job
from quayside.replay.outbox import GZIPPED_ENDING, Outbox, build_relay_writer
from quayside.session import run_concurrently
from quayside.sinks import layout, placement, writes
from quayside.sinks.rejects import RejectStore
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange
from quayside.sources.deliveries import read_relayed
from quayside.sources.tables import read_table
from quayside.storage import files, scratch


class Sandbox:
    """A lake with ``raw``, ``processed``, ``rejected`` and ``archive`` directories.

    It is deleted when the application exits, unless a new ``root`` directory is provided to persist it in.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.root = (
            files.qualify_path(spark, root)
            if root
            else scratch.new_folder(spark, "lake")
        )
        self._data_dir = data_dir

    def stored(self, table_name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self.spark, self._data_dir, table_name)

    def raw(self, dataset_type: str) -> DataFrame:
        """Read a dataset's stored deliveries."""
        return self.stored(f"raw_{dataset_type}")

    def job(self, dataset_type: str, **options: Any) -> IngestJob:
        """Build the job that ingests the files written by ``deliver``."""
        target_path = f"{self.root}/processed/{get_dataset(dataset_type).name}"
        defaults = {
            "ending": GZIPPED_ENDING,
            "target_path": target_path,
            "reader": read_relayed,
        }
        return build_lake_job(self.root, dataset_type, **{**defaults, **options})

    def run(self, dataset_type: str, **options: Any) -> RunReport:
        """Run the dataset's ingestion job."""
        return run_job(self.spark, self.job(dataset_type, **options))

    def target(self, dataset_type: str, **overrides: Any) -> LoadTarget:
        """Return the load target (table and reject store) of the dataset's job, without a catalog name."""
        dataset = get_dataset(dataset_type)
        reject_store = RejectStore(
            self.spark, self.job(dataset_type).rejected_path, dataset
        )
        return replace(
            LoadTarget(
                dataset, self.table(dataset.name, dataset.partition_by), reject_store
            ),
            **overrides,
        )

    def table(
        self, folder: str, partition_by: str | None = None, **options: Any
    ) -> Table:
        """Return the table at ``processed/<folder>``."""
        return Table(
            self.spark, f"{self.root}/processed/{folder}", partition_by, **options
        )

    def published(self, dataset_type: str, with_batch: bool = False) -> DataFrame:
        """Read the current version of the dataset's table, without the ingestion timestamp."""
        dataset = get_dataset(dataset_type)
        published_df = self.table(dataset.name).read()
        batch_col = (
            (col(BATCH) if BATCH in published_df.columns else lit(None))
            .cast("int")
            .alias(BATCH)
        )
        return published_df.select(
            *dataset.published_names, *([batch_col] if with_batch else [])
        )

    def table_sizes(self) -> DataFrame:
        """Return the current ``table_rows`` count for each ``dataset``."""
        return union_all(
            _count_rows(self.table(name).read(), name, "table_rows")
            for name in SHOP_NAMES
        )

    def reject_sizes(self) -> DataFrame:
        """Return the current ``rejected_rows`` count for each ``dataset``."""
        return union_all(
            _count_rows(self.target(name).rejects.read(), name, "rejected_rows")
            for name in SHOP_NAMES
        )

    def ledger(self, dataset_type: str) -> Table:
        """Return the audit table where a job can record the number of rows read from each of the dataset's files."""
        return self.table(f"files_of_{dataset_type}")

    def file_counts(self) -> DataFrame:
        """Return ``rows_read``, ``rows_rejected`` and ``rows_stored`` per ``dataset`` and ``source_file``."""
        count_dfs = [
            self.spark.createDataFrame(
                [], "dataset string, source_file string, rows_read bigint"
            ).limit(0)
        ]
        for name in SHOP_NAMES:
            target = self.target(name)
            ledger = self.ledger(name)
            create_table(target)
            dataset_counts = [
                count_outcomes_by_file(target),
                *([ledger.read()] if ledger.latest().number else []),
            ]
            count_dfs += [df.withColumn("dataset", lit(name)) for df in dataset_counts]
        return combine_counts(count_dfs, "dataset", "source_file")

    def seed(self, dataset_type: str, **options: Any) -> Table:
        """Initialize the dataset's table from the snapshot that earlier runs left in the data directory."""
        dataset = get_dataset(dataset_type)
        table = self.table(dataset.name, dataset.partition_by, **options)
        seed_df = self.stored(f"lake_{dataset.name}")
        in_place = placement.in_place(seed_df, table.partition_by, seed_df.count())
        table.commit(writes.overwrite(table, seed_df, in_place))
        return table

    def seed_by_source_file(self, dataset_type: str) -> Table:
        """Initialize a partitioned table like ``seed``, but as if each source file had been appended separately."""
        dataset = get_dataset(dataset_type)
        table = self.table(dataset.name, dataset.partition_by)
        seed_df = self.stored(f"lake_{dataset.name}")
        partition_cols = layout.partition_columns(dataset.partition_by)
        with_write_id = seed_df.withColumn(
            layout.WRITE_ID, concat(lit("w"), md5(SOURCE_FILE))
        )
        with_write_id.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(table.data_path)
        table.commit(
            lambda base: TableChange("append", seed_df.schema, table.written_folders())
        )
        return table

    def deliver(self, dataset_type: str) -> None:
        """Write the dataset's deliveries as CSV files to its landing directory."""
        build_relay_writer(self.raw(dataset_type)).save(
            f"{self.root}/raw/{dataset_type}"
        )

    def seed_and_deliver(self, *dataset_types: str) -> None:
        """Run ``seed`` and ``deliver`` concurrently for each dataset."""
        run_concurrently(
            self.spark,
            *[
                partial(step, name)
                for name in dataset_types
                for step in (self.seed, self.deliver)
            ],
        )

    def outbox(self, name: str) -> Outbox:
        """Return the outbox that stages files for ``raw/<name>``."""
        return Outbox(
            self.spark, f"{self.root}/outbox/{name}", f"{self.root}/raw/{name}"
        )

    def hold(self, dataset_type: str, part: Column | None = None) -> Outbox:
        """Stage the dataset's deliveries as CSV for incremental landing, partitioned by ``part`` (default: batch)."""
        outbox = self.outbox(dataset_type)
        outbox.fill(
            build_relay_writer(
                self.raw(dataset_type).withColumn(
                    "part", col(BATCH) if part is None else part
                )
            )
        )
        return outbox

    def seed_and_hold(
        self, dataset_type: str, part: Column | None = None
    ) -> tuple[Table, Outbox]:
        """Run ``seed`` and ``hold`` concurrently, and return the dataset's table and outbox."""
        return tuple(
            run_concurrently(
                self.spark,
                partial(self.seed, dataset_type),
                partial(self.hold, dataset_type, part),
            )
        )


def _count_rows(df: DataFrame, dataset_type: str, count_col: str) -> DataFrame:
    return df.agg(lit(dataset_type).alias("dataset"), count("*").alias(count_col))
