"""Tests for the ingestion job, which loads files from a landing directory into a table and archives them."""

from dataclasses import replace
from pathlib import Path

import pytest

from quayside.datasets import ORDER_ITEMS, PRODUCTS
from quayside.plans.ingest import ingest, run_job
from quayside.plans.load import WriteMode
from quayside.plans.maintenance import restore
from quayside.plans.run_all import (
    build_lake_job,
    build_lake_jobs,
    read_step_outcomes,
    run_all,
)
from quayside.sinks import catalog
from quayside.sinks.table import Table
from quayside.sources.deliveries import read_exports, read_strict_exports
from tests.support import (
    Stopped,
    collect_multiset,
    item,
    lookup,
    order,
    stop,
    create_target,
    write_export,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "raw" / "orders"


@pytest.fixture
def job(tmp_path):
    return build_lake_job(str(tmp_path), "orders")


def list_file_names(folder):
    return sorted(path.name for path in folder.iterdir())


def test_archives_only_loaded_files_and_preserves_content(
    spark, tmp_path, landing, job
):
    write_export(landing / "a [1]*.csv", order("a"), order(None))
    write_export(landing / "notes.txt", order("b"))
    content = (landing / "a [1]*.csv").read_bytes()

    def read_with_late_arriving_file(*args):
        write_export(landing / "late.csv", order("c"))
        return read_exports(*args)

    report = run_job(spark, replace(job, reader=read_with_late_arriving_file))
    assert (report.counts["rows_read"], report.warnings) == (2, [])
    assert lookup(spark.table("ordersdb.orders"), "order_id", "_source_file") == {
        "a": f"file:{landing}/a [1]*.csv"
    }
    assert list_file_names(landing) == ["late.csv", "notes.txt"]
    assert (tmp_path / "archive" / "orders" / "a [1]*.csv").read_bytes() == content


def test_reused_file_name_is_loaded_and_archived_with_suffix(
    spark, tmp_path, landing, job
):
    for amount in ("1", "22"):
        write_export(landing / "a.csv", order("a", amount=amount))
        run_job(spark, job)
    assert lookup(spark.table("ordersdb.orders"), "order_id", "total_amount") == {
        "a": 22
    }
    assert list_file_names(tmp_path / "archive" / "orders") == ["a.1.csv", "a.csv"]


def test_file_replaced_mid_run_is_loaded_by_next_run(spark, tmp_path, landing):
    write_export(landing / "a.csv", order("a"))
    ingest(
        str(landing),
        create_target(
            spark,
            tmp_path,
            audit=lambda _: write_export(landing / "a.csv", order("newer")),
        ),
    )
    target = create_target(spark, tmp_path)
    ingest(str(landing), target)
    assert collect_multiset(target.table.read(), "order_id") == {
        ("a",): 1,
        ("newer",): 1,
    }


def test_unarchived_file_is_reloaded_after_restore(spark, tmp_path, landing, job):
    write_export(landing / "first.csv", order("first"))
    run_job(spark, job)
    for name in ("good", "bad"):
        write_export(landing / f"{name}.csv", order(name))
    run_job(spark, job)
    restore(job.target(spark).table, 1)
    (tmp_path / "archive" / "orders" / "good.csv").rename(landing / "good.csv")
    assert run_job(spark, job).counts["rows_read"] == 1
    assert collect_multiset(spark.table("ordersdb.orders"), "order_id") == {
        ("first",): 1,
        ("good",): 1,
    }


def test_load_with_quality_gate_and_ledger_scans_once_and_cleans_up_checkpoints(
    spark, tmp_path, landing, job
):
    rows_scanned = spark.sparkContext.accumulator(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def read_and_count(*args):
        raw_df = read_strict_exports(*args)
        return raw_df.mapInArrow(count_rows, raw_df.schema)

    write_export(landing / "a.csv", order("a"), order("a"))
    write_export(landing / "b.csv", order(None))
    checkpoints_before = list_file_names(checkpoint_dir)
    outputs = {
        "quarantine_path": f"{tmp_path}/held",
        "ledger_path": f"{tmp_path}/ledger",
    }
    run_job(spark, replace(job, reader=read_and_count, **outputs))
    assert lookup(
        Table(spark, outputs["ledger_path"]).read(),
        "right(source_file, 5)",
        "rows_read",
    ) == {
        "a.csv": 2,
        "b.csv": 1,
    }
    assert (rows_scanned.value, list_file_names(checkpoint_dir)) == (
        3,
        checkpoints_before,
    )


def test_skips_already_loaded_files_without_archive(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    target = create_target(spark, tmp_path, mode=WriteMode.APPEND)
    for name in ("a", "b"):
        write_export(source_dir / f"{name}.csv", order(name))
        ingest(str(source_dir), target)
    assert not ingest(str(source_dir), target).counts
    assert collect_multiset(target.table.read(), "order_id") == {("a",): 1, ("b",): 1}


@pytest.mark.parametrize("pattern", ["", "/*.csv"])
def test_loads_top_level_files_and_ignores_subdirectories(spark, landing, job, pattern):
    write_export(landing / "a.csv", order("a"))
    write_export(landing / "day=1" / "b.csv", order("b"))
    run_job(spark, replace(job, source_path=f"{landing}{pattern}"))
    assert (
        collect_multiset(spark.table("ordersdb.orders"), "order_id"),
        list_file_names(landing),
    ) == ({("a",): 1}, ["day=1"])


def test_source_path_can_be_single_file(spark, tmp_path, landing, job):
    write_export(landing / "a.csv", order("a"))
    run_job(
        spark,
        replace(
            job, source_path=str(landing / "a.csv"), archive_path=str(tmp_path / "kept")
        ),
    )
    assert list_file_names(tmp_path / "kept") == ["a.csv"]


def test_interrupted_run_completes_before_newer_files_are_loaded(
    spark, tmp_path, landing
):
    write_export(landing / "old.csv", order("a", amount="1"), order(None))
    with pytest.raises(Stopped):
        ingest(str(landing), create_target(spark, tmp_path, audit=stop))
    assert list_file_names(landing) == ["old.csv"]

    write_export(landing / "new.csv", order("a", amount="2"))
    target = create_target(spark, tmp_path)
    ingest(str(landing), target)
    assert lookup(target.table.read(), "order_id", "total_amount") == {"a": 2}
    assert target.rejects.read().count() == 1
    assert list_file_names(landing) == []


def test_non_fatal_step_failures_are_reported_and_retried_on_next_run(
    spark, tmp_path, landing, job, monkeypatch
):
    write_export(landing / "a.csv", order("only here"), order(None))
    (tmp_path / "a file").touch()
    misconfigured_job = replace(
        job,
        rejected_path=f"{tmp_path}/a file/rejected",
        archive_path=f"{tmp_path}/a file/archive",
    )
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "point_name", stop)
        warnings = run_job(spark, misconfigured_job).warnings
    assert [warning.partition(" failed")[0] for warning in warnings] == [
        "writing rejects",
        "registration",
        "archiving",
    ]

    assert not run_job(spark, job).counts
    assert collect_multiset(spark.table("ordersdb.orders"), "order_id") == {
        ("only here",): 1
    }
    assert list_file_names(landing) == []


@pytest.mark.parametrize(
    "change",
    [
        {"dataset_type": "returns"},
        {"job_name": ""},
        {"target_path": None},
        {"mode": "delete"},
    ],
)
def test_invalid_job_parameters_raise(job, change):
    with pytest.raises(ValueError):
        replace(job, **change)


@pytest.mark.parametrize("output", ["target_path", "rejected_path", "archive_path"])
def test_output_path_inside_source_raises(spark, landing, job, output):
    write_export(landing / "a.csv", order("a"))
    with pytest.raises(ValueError, match="outside the source"):
        run_job(spark, replace(job, **{output: str(landing / "inner")}))
    assert list_file_names(landing) == ["a.csv"]


@pytest.mark.parametrize("work_ahead", [False, True])
def test_run_all_stops_at_first_failure_and_can_resume(
    spark, tmp_path, landing, work_ahead
):
    jobs = build_lake_jobs(str(tmp_path))
    outcomes_path = str(tmp_path / "outcomes")
    write_export(landing / "a.csv", order("a"))
    write_export(
        tmp_path / "raw" / "products" / "a.csv",
        ("p", "1", "dairy", "milk"),
        ("", "2"),
        dataset=PRODUCTS,
    )
    assert (
        run_all(spark, jobs, outcomes_path, work_ahead)["failed_dataset"]
        == "order_items"
    )
    assert list_file_names(tmp_path / "raw" / "products") == ["a.csv"]
    assert (
        not jobs[2].target(spark).table.latest().number
        and not (tmp_path / "rejected" / "products").exists()
    )

    write_export(
        tmp_path / "raw" / "order_items" / "a.csv", item("i"), dataset=ORDER_ITEMS
    )
    assert run_all(spark, jobs, outcomes_path, work_ahead)["status"] == "succeeded"
    assert lookup(
        read_step_outcomes(spark, outcomes_path),
        "struct(attempt, dataset)",
        "struct(status, rows_read)",
    ) == {
        (1, "orders"): ("succeeded", 1),
        (1, "order_items"): ("failed", 0),
        (1, "products"): ("not_run", 0),
        (2, "orders"): ("succeeded", 0),
        (2, "order_items"): ("succeeded", 1),
        (2, "products"): ("succeeded", 2),
    }


def test_ledger_counts_rejects_and_duplicates_without_caching_raw_rows(
    spark, tmp_path, landing, job, monkeypatch
):
    df_class = type(spark.range(0))
    cached_columns = []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: cached_columns.append(df.columns) or original_persist(df),
    )
    write_export(landing / "a.csv", order("a"), order("a"), order(None), order(None))
    write_export(landing / "b.csv", order("a"))
    write_export(landing / "c.csv")
    run_job(spark, replace(job, ledger_path=f"{tmp_path}/ledger"))
    ledger_df = Table(spark, f"{tmp_path}/ledger").read()
    assert lookup(ledger_df, "right(source_file, 5)", "rows_read") == {
        "a.csv": 4,
        "b.csv": 1,
    }
    assert cached_columns and job.dataset.delivery_schema.names not in cached_columns
