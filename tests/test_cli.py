"""Tests for the CLI, run in the shared test SparkSession."""

import json
import os

import pytest

from quayside.cli import main
from quayside.datasets import ORDER_ITEMS, PRODUCTS, SHOP_NAMES
from quayside.queries.registry import get_all_queries
from tests.support import collect_multiset, item, lookup, order, write_export


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts its exit status, and returns its stdout."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def table(tmp_path):
    return ["--dataset-type", "orders", "--target-path", tmp_path / "table"]


@pytest.fixture
def job(tmp_path, table):
    return [
        *table,
        "--job-name",
        "test",
        "--rejected-path",
        tmp_path / "rejected",
        "--source-path",
        tmp_path / "raw",
    ]


def amounts(spark):
    return lookup(spark.table("ordersdb.orders"), "order_id", "total_amount")


def test_ingest_applies_optional_checks(spark, tmp_path, run, job):
    rows = [
        order("a"),
        order("b", amount="ten"),
        order("c", amount="-1"),
        order("d", user="staff"),
    ]
    write_export(tmp_path / "raw" / "a.csv", *rows)
    stdout = run(
        "ingest",
        *job,
        "--check-types",
        "--check-ranges",
        "--rule",
        "staff=user_id = 'staff'",
    )
    assert json.loads(stdout)["rows_rejected"] == 3
    assert amounts(spark) == {"a": 10}


def test_ingest_quarantines_files_and_adds_lineage(spark, tmp_path, run, job):
    write_export(tmp_path / "raw" / "good.csv", order("a"), order("b"), order(None))
    write_export(tmp_path / "raw" / "bad.csv", order("c"), order(None))
    run(
        "ingest",
        *job,
        "--lineage-columns",
        "--quarantine-path",
        tmp_path / "held",
        "--max-rejected-share",
        "1/3",
    )
    assert lookup(
        spark.table("ordersdb.orders"), "order_id", "source_file_name"
    ) == dict.fromkeys("ab", "good.csv")


def test_rejects_can_be_recovered(spark, tmp_path, run, job, table):
    write_export(
        tmp_path / "raw" / "a.csv",
        order("a"),
        order("spaced", time="2024-03-01 10:00:00"),
    )
    run("ingest", *job)
    assert json.loads(run("recover", *job)) == {"rows_inserted": 1}
    run("diff", *table, 1, 2, "--output", tmp_path / "diff")
    assert lookup(spark.read.parquet(str(tmp_path / "diff")), "order_id", "change") == {
        "spaced": "added"
    }


@pytest.mark.parametrize("command", ["ingest", "run-all", "watch", "on-notice"])
def test_load_commands_preserve_line_breaks_apply_rules_and_archive(
    spark, tmp_path, run, command
):
    product_name = 'Nuts\nbig, "salted"\r\n'
    for dataset in SHOP_NAMES:
        (tmp_path / "raw" / dataset).mkdir(parents=True)
    rows = [("1", "2", "snacks", product_name), ("2", "2", "x", "y")]
    write_export(tmp_path / "raw/products/a [1].csv", *rows, dataset=PRODUCTS)
    detail = {"bucket": {"name": "shop"}, "object": {"key": "raw/products/a [1].csv"}}
    (tmp_path / "notices").mkdir()
    event = {
        "event_source": "aws.s3",
        "detail_type": "Object Created",
        "detail": detail,
    }
    (tmp_path / "notices/first.json").write_text(json.dumps(event))

    job_args = [
        "--job-name",
        "test",
        "--dataset-type",
        "products",
        "--source-path",
        tmp_path / "raw/products",
    ]
    job_args += [
        "--target-path",
        tmp_path / "table",
        "--rejected-path",
        tmp_path / "rejected",
    ]
    checkpoint_args = ["--checkpoint", tmp_path / "c"]
    event_args = ["--notices", tmp_path / "notices", "--bucket", "shop"]
    options = {
        "ingest": job_args,
        "run-all": [tmp_path],
        "watch": job_args + checkpoint_args,
        "on-notice": [tmp_path, *checkpoint_args, *event_args],
    }
    stdout = run(
        command,
        *options[command],
        "--check-types",
        "--rule",
        "products.unplaced=department = 'x'",
    )
    assert lookup(spark.table("productsdb.products"), "product_id", "product_name") == {
        "1": product_name
    }
    assert (tmp_path / "archive/products/a [1].csv").exists()
    assert command == "ingest" or json.loads(stdout)["status"] == "succeeded"


def test_on_notice_loads_each_file_once_and_records_its_s3_path(spark, tmp_path, run):
    def notify_and_load(event_file, *names):
        event = {"event_source": "aws.s3", "detail_type": "Object Created"}
        details = [
            {"bucket": {"name": "shop"}, "object": {"key": f"raw/orders/{name}.csv"}}
            for name in names
        ]
        (events_dir / event_file).write_text(
            "\n".join(json.dumps({**event, "detail": detail}) for detail in details)
        )
        stdout = run(
            "on-notice",
            tmp_path,
            "--notices",
            events_dir,
            "--bucket",
            "shop",
            "--checkpoint",
            tmp_path / "c",
        )
        return json.loads(stdout)["steps"][0]["counts"]["rows_read"]

    events_dir = tmp_path / "notices"
    events_dir.mkdir()
    for name in ("a [1]", "b", "unannounced"):
        write_export(
            tmp_path / "raw" / "orders" / f"{name}.csv", order(name), order(None)
        )
    assert notify_and_load("first.json", "a [1]", "lost") == 2
    assert notify_and_load("second.json", "a [1]", "b") == 2
    source_files = lookup(spark.table("ordersdb.orders"), "order_id", "_source_file")
    assert source_files == {
        name: f"s3://shop/raw/orders/{name}.csv" for name in ("a [1]", "b")
    }


def test_watch_and_subsequent_ingest_apply_corrections_seconds_apart(
    spark, tmp_path, run, job
):
    watch_args = ["watch", "--checkpoint", tmp_path / "checkpoint"]
    ingest_args = ["ingest", "--mode", "merge_latest"]
    for second, name, command in (
        (10, "a", watch_args),
        (20, "b", watch_args),
        (30, "c", ingest_args),
        (40, "a", watch_args),
    ):
        write_export(
            tmp_path / "raw" / f"{name}.csv",
            order("a", amount=str(second)),
            second=second,
        )
        run(*command, *job)
        assert amounts(spark) == {"a": second}


def test_withdraw_rolls_back_file_using_archive(spark, tmp_path, run, job):
    for second, keys in enumerate(["ab", "abc", "b"]):
        rows = [order(key, amount=str(second)) for key in keys]
        write_export(tmp_path / "raw" / f"{second}.csv", *rows, second=second)
        run("ingest", *job)
    ingestion_timestamps = lookup(
        spark.table("ordersdb.orders"), "order_id", "_ingestion_timestamp_utc"
    )
    for expected in (2, 0):
        stdout = run(
            "withdraw",
            *job,
            "--archive-path",
            tmp_path / "archive",
            f"file:{tmp_path}/raw/1.csv",
        )
        assert (json.loads(stdout)["rows_withdrawn"], amounts(spark)) == (
            expected,
            {"a": 0, "b": 2},
        )
    assert (
        lookup(spark.table("ordersdb.orders"), "order_id", "_ingestion_timestamp_utc")[
            "b"
        ]
        == ingestion_timestamps["b"]
    )


def test_erase_removes_user_from_all_table_and_reject_files(spark, tmp_path, run):
    (tmp_path / "raw/products").mkdir(parents=True)
    items = [item("i", "a"), item("j", "b"), item(None, "a")]
    user_by_order = {"a": "gone", "b": "u"}
    write_export(tmp_path / "raw/order_items/a.csv", *items, dataset=ORDER_ITEMS)
    for amount in "12":
        rows = [
            order(key, amount=amount, user=user)
            for order_id, user in user_by_order.items()
            for key in (order_id, None)
        ]
        write_export(tmp_path / "raw/orders/a.csv", *rows)
        run("run-all", tmp_path)
    (tmp_path / "users.txt").write_text("gone\n")
    for _ in range(2):
        assert json.loads(
            run("erase", tmp_path, "--users", tmp_path / "users.txt")
        ) == {"to_remove": []}

    def read_all_files(file_format, folder):
        return (
            spark.read.options(header=True, recursiveFileLookup=True)
            .format(file_format)
            .load(str(tmp_path / folder))
        )

    assert collect_multiset(
        read_all_files("parquet", "processed/orders/data"), "user_id"
    ) == {("u",): 1}
    assert collect_multiset(
        read_all_files("parquet", "processed/order_items/data"), "order_item_id"
    ) == {("j",): 1}
    assert collect_multiset(read_all_files("csv", "rejected"), "user_id") == {("u",): 2}


def test_table_maintenance_commands(spark, tmp_path, run, job, table):
    for key in "ab":
        write_export(tmp_path / "raw" / f"{key}.csv", order(key))
        run("ingest", *job, "--mode", "append")
    assert json.loads(run("compact", *table)) == {"version": 3, "files_replaced": 2}
    assert (
        len(
            json.loads(run("unused", *table, "--keep-versions", 1, "--grace-days", 0))[
                "unused"
            ]
        )
        == 2
    )
    run("restore", *table, 1)
    assert amounts(spark) == {"a": 10}
    assert "restored_version -> 1" in run("history", *table)
    run(
        "read",
        *table,
        "--version",
        2,
        "--output",
        tmp_path / "export",
        "--format",
        "json",
    )
    assert collect_multiset(spark.read.json(str(tmp_path / "export")), "order_id") == {
        ("a",): 1,
        ("b",): 1,
    }
    run("expire", *table, "--keep-versions", 1)
    with pytest.raises(LookupError, match="has expired"):
        run("read", *table, "--version", 2)


def test_watch_then_backfill(spark, tmp_path, run, job):
    write_export(tmp_path / "raw" / "a.csv", order("a", 1), order("b", 2))
    run("watch", *job, "--checkpoint", tmp_path / "checkpoint")
    write_export(tmp_path / "mended" / "a.csv", order("a", 1, "1"), order("b", 2, "2"))
    write_export(tmp_path / "mended" / "older.csv", order("b", 2, "1"))
    os.utime(tmp_path / "mended" / "older.csv", (0, 0))
    run(
        "backfill",
        *job,
        "--source-path",
        tmp_path / "mended",
        "2024-03-02",
        "2024-03-02",
    )
    assert amounts(spark) == {"a": 10, "b": 2}


def test_adopted_table_supports_upserts(spark, samples, tmp_path, run, job, table):
    existing_path = samples / "sf0.001" / "lake_orders.parquet"
    run("adopt", *table, "--source-path", existing_path)
    before = amounts(spark)
    key = min(before)
    write_export(tmp_path / "raw" / "a.csv", order(key, amount="7"))
    run("ingest", *job)
    assert len(before) == spark.read.parquet(str(existing_path)).count()
    assert amounts(spark) == {**before, key: 7}


def test_failed_run_exits_with_error(tmp_path, run):
    assert json.loads(run("run-all", tmp_path, status=1))["failed_dataset"] == "orders"


def test_query_writes_result_to_output_path(spark, samples, tmp_path, run):
    run(
        "query",
        "approx_amount_quantiles",
        samples / "sf0.001",
        "--output",
        tmp_path / "result",
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "result")), "pct"
    ).keys() == {(1,), (25,), (50,), (75,), (99,)}


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())
