"""Recovery scenarios: failed, interrupted and concurrent runs, rollbacks, backfills and reprocessing of rejects."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from threading import Barrier, BrokenBarrierError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct, when

from quayside.datasets import BATCH, ORDER_ITEMS, ORDERS, SHOP_NAMES, Dataset
from quayside.operators.joins import combine_counts, union_all
from quayside.plans.batches import split_by_batch
from quayside.plans.changes import diff_versions
from quayside.plans.gate import FileQualityGate
from quayside.plans.ingest import ingest
from quayside.plans.lineage import count_rows_by_file
from quayside.plans.load import WriteMode, load
from quayside.plans.maintenance import restore
from quayside.plans.repair import backfill, recover_rejects, roll_back_source_file
from quayside.plans.run_all import read_step_outcomes, run_all
from quayside.replay.sandbox import Sandbox
from quayside.session import run_concurrently
from quayside.sinks.rejects import RejectStore

# In two-run scenarios, the first run processes batches up to and including this one.
LAST_EARLY_BATCH = 3
EARLY, LATE = 0, 1

BACKFILL_FIRST_DAY = date(2024, 1, 29)
BACKFILL_LAST_DAY = date(2024, 2, 11)


class InjectedFailure(Exception):
    """Raised to simulate a failure during a run."""


def _batch_phase() -> Column:
    return when(col(BATCH) <= LAST_EARLY_BATCH, EARLY).otherwise(LATE)


def run_all_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the items source unreachable, then retry, and report the state after each attempt.

    Returns one row per attempt and dataset. Shows that a failure preserves committed data and blocks downstream steps,
    and that the retry does not duplicate rows or rejects.
    """
    lake = Sandbox(spark, data_dir)
    lake.seed_and_deliver(*SHOP_NAMES)
    orders_job, items_job, products_job = (lake.job(name) for name in SHOP_NAMES)
    failing_items_job = replace(
        items_job, source_path=f"{lake.root}/not-mounted/order_items/*.csv"
    )
    outcomes_path = f"{lake.root}/outcomes"
    count_dfs = []
    for jobs in (
        [orders_job, failing_items_job, products_job],
        [orders_job, items_job, products_job],
    ):
        attempt = run_all(spark, jobs, outcomes_path)["attempt"]
        count_dfs += [
            df.withColumn("attempt", lit(attempt))
            for df in (lake.table_sizes(), lake.reject_sizes())
        ]
    steps_df = read_step_outcomes(spark, outcomes_path).select(
        "attempt", "dataset", "status"
    )
    return steps_df.join(
        combine_counts(count_dfs, "attempt", "dataset"), ["attempt", "dataset"]
    )


def restart_interrupted_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an item merge just before it commits, then restart it.

    Returns counts per source file: rows visible to readers while stopped, rows after the restart, and stored rejects.
    """

    def inject_failure(_: DataFrame) -> None:
        raise InjectedFailure

    lake = Sandbox(spark, data_dir)
    table, outbox = lake.seed_and_hold("order_items", _batch_phase())
    source_file_dfs = [
        count_rows_by_file(df, "rows").drop("rows")
        for df in (lake.raw("order_items"), table.read())
    ]
    outbox.land(EARLY)
    lake.run("order_items")

    outbox.land(LATE)
    job = lake.job("order_items")
    failing_target = lake.target(
        "order_items", table=lake.table("order_items", audit=inject_failure)
    )
    with suppress(InjectedFailure):
        ingest(job.source_path, failing_target, job.reader)
    stopped_counts_df = count_rows_by_file(table.read(), "rows_while_stopped")

    lake.run("order_items")
    restarted_counts_df = count_rows_by_file(table.read(), "rows_after_restart")
    reject_counts_df = count_rows_by_file(
        lake.target("order_items").rejects.read(), "rejected_rows"
    )
    return combine_counts(
        [*source_file_dfs, stopped_counts_df, restarted_counts_df, reject_counts_df],
        "source_file",
    )


def overlapping_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent merges against the same version of the orders table, and return the resulting table.

    Neither commits until both have written their files. The merge that hits the commit conflict retries on the new
    version. Each key keeps its highest-precedence row, so the result matches ``merge_orders`` in either commit order.
    """
    lake = Sandbox(spark, data_dir)
    _, outbox = lake.seed_and_hold("orders", _batch_phase())
    commit_barrier = Barrier(2)

    def wait_before_commit(_: DataFrame) -> None:
        with suppress(BrokenBarrierError):
            commit_barrier.wait()

    def run_merge(phase: int) -> None:
        try:
            if phase in outbox.parts():
                table = lake.table(
                    "orders", name=ORDERS.table_name, audit=wait_before_commit
                )
                target = lake.target("orders", table=table, mode=WriteMode.MERGE_LATEST)
                ingest(
                    outbox.path_of(phase),
                    target,
                    lake.job("orders").reader,
                    f"{lake.root}/archive/orders/{phase}",
                )
        finally:
            commit_barrier.abort()

    run_concurrently(spark, partial(run_merge, EARLY), partial(run_merge, LATE))
    return lake.published("orders")


def restore_orders_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders in two runs, roll back the second using the version history, and read the table by name.

    Returns the orders as of the first run. The restore does not need the source files.
    """
    lake = Sandbox(spark, data_dir)
    _, outbox = lake.seed_and_hold("orders", _batch_phase())
    table = lake.table("orders", name=ORDERS.table_name)
    outbox.land(EARLY)
    lake.run("orders")
    last_good_version = table.latest()
    outbox.land(LATE)
    lake.run("orders")
    restore(table, last_good_version.number)
    return spark.table(ORDERS.table_name).select(*ORDERS.published_names)


def preview_orders_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders, then diff the table versions to list the rows that a rollback would remove and add.

    An order that the merge updated appears twice: ``removed`` with its new values and ``added`` with its old ones.
    """
    lake = Sandbox(spark, data_dir)
    table = lake.seed("orders")
    pre_merge_version = table.latest()
    load(lake.raw("orders"), lake.target("orders"))
    return diff_versions(table, table.latest(), pre_merge_version)


def backfill_order_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Backfill a range of order dates from the raw data, leaving unaffected partitions untouched.

    An order is reloaded if its highest-precedence source row is in range, whichever partition currently holds it.
    Returns the table.
    """
    lake = Sandbox(spark, data_dir)
    lake.seed("orders")
    backfill(lake.raw("orders"), lake.target("orders"), first_day, last_day)
    return lake.published("orders")


def withdraw_source_file(
    spark: SparkSession, data_dir: str, source_file: str | None = None
) -> DataFrame:
    """Merge orders batch by batch, then roll back one source file, by default the one with the most rejected rows.

    Returns the table, which matches what ``merge_orders`` would produce without that file.
    """
    lake = Sandbox(spark, data_dir)
    base_version = lake.seed("orders").latest()
    target = lake.target("orders")
    for batch_df in split_by_batch(lake.raw("orders")).values():
        load(batch_df, target)
    if source_file is None:
        reject_counts_df = count_rows_by_file(target.rejects.read(), "rejected")
        file_counts_df = combine_counts(
            [lake.raw("orders").select("source_file"), reject_counts_df], "source_file"
        )
        (source_file,) = file_counts_df.agg(
            min_by("source_file", struct(-col("rejected"), "source_file"))
        ).first()
    if source_file is not None:
        roll_back_source_file(target, source_file, lake.raw("orders"), base_version)
    return lake.published("orders")


def reprocess_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders, reprocess those rejected only for their timestamp format, and return the inserted rows."""
    lake = Sandbox(spark, data_dir)
    lake.seed("orders")
    target = lake.target("orders")
    load(lake.raw("orders"), target)
    return recover_rejects(target).select(*ORDERS.published_names)


def hold_back_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and items, quarantining files with a reject rate above 20%, and report on every file.

    A corrupt export often has bad values even in rows that pass validation, so no rows from a ``held`` file are loaded.
    """
    lake = Sandbox(spark, data_dir)

    def load_with_quality_gate(dataset: Dataset) -> DataFrame:
        raw_df = lake.raw(dataset.name)
        target = lake.target(dataset.name)
        quality_gate = FileQualityGate(
            RejectStore(spark, f"{lake.root}/quarantine/{dataset.name}", dataset)
        )
        assessments_df = quality_gate.assess(raw_df, target)
        quality_gate.load(raw_df, target, verdicts=assessments_df)
        stored_counts_df = count_rows_by_file(target.table.read(), "rows_stored")
        report_df = assessments_df.join(stored_counts_df, "source_file", "left").fillna(
            {"rows_stored": 0}
        )
        return report_df.select(lit(dataset.name).alias("dataset"), "*")

    return union_all(
        run_concurrently(
            spark,
            partial(load_with_quality_gate, ORDERS),
            partial(load_with_quality_gate, ORDER_ITEMS),
        )
    )
