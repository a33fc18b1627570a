"""Streams recover from a crash between the table and checkpoint commits, which makes Spark replay the micro-batch."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import dayofmonth, lit

from quayside.datasets import ORDER_ITEMS, ORDERS
from quayside.operators import joins
from quayside.plans.load import WriteMode, load
from quayside.plans.run_all import build_lake_jobs, read_step_outcomes
from quayside.plans.summaries import build_revenue_summary
from quayside.session import create_stateful_session
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sources.deliveries import read_exports, stream_exports
from quayside.sources.notices import NOTICE_SCHEMA, AnnouncedFiles, TriggerRule
from quayside.streaming.arrivals import NoticeRuns
from quayside.streaming.enrichment import count_demand, match_items_to_orders
from quayside.streaming.increments import drain
from quayside.streaming.loads import load_stream
from quayside.streaming.monitors import watch_rejects
from tests.support import (
    collect_multiset,
    get_broadcast_row_counts,
    deliveries,
    create_df,
    item,
    lookup,
    order,
    stop,
    create_target,
    write_export,
)


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a function that runs a stream and injects a failure right after ``table`` commits."""

    def run_and_crash(writer, table):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(table, "register", stop)
            drain(writer)

    return run_and_crash


def feed(spark, folder, dataset):
    """Create ``folder`` and return a file stream over it and a function that writes input files to it."""
    folder.mkdir()

    def write_file(name, *rows):
        write_export(folder / name, *rows, dataset=dataset)

    return stream_exports(spark, str(folder), dataset), write_file


def test_replayed_load_does_not_duplicate_rows_rejects_or_revenue(
    spark, tmp_path, crash_after_commit
):
    orders_df, write_orders = feed(spark, tmp_path / "orders", ORDERS)
    target = create_target(spark, tmp_path, mode=WriteMode.APPEND_DISTINCT)
    daily_summary = build_revenue_summary(
        target.table,
        Table(spark, str(tmp_path / "daily")),
        day=dayofmonth("order_date"),
    )
    writer = load_stream(
        orders_df, target, str(tmp_path / "checkpoint"), [daily_summary]
    )
    write_orders("a.csv", order("a"), order(None))
    crash_after_commit(writer, target.table)
    write_orders("b.csv", order("a"), order("b"))
    drain(writer)
    assert collect_multiset(daily_summary.read()) == {(1, 2, 20): 1}
    assert target.rejects.read().count() == 1

    version = target.table.latest()
    drain(writer)
    assert target.table.latest() == version


@pytest.mark.parametrize("max_bytes", [None, 1])
def test_merge_prefers_later_file_regardless_of_batch_boundaries(
    spark, tmp_path, max_bytes
):
    for second, amount in ((0, "10"), (40, "20"), (40, "30")):
        write_export(
            tmp_path / "raw" / f"{amount}.csv", order("a", amount=amount), second=second
        )
    target = create_target(spark, tmp_path, mode=WriteMode.MERGE)
    drain(
        load_stream(
            stream_exports(spark, str(tmp_path / "raw"), ORDERS, max_bytes),
            target,
            str(tmp_path / "c"),
        )
    )
    assert lookup(target.table.read(), "order_id", "total_amount") == {"a": 20}


@pytest.mark.parametrize(
    "mode", [WriteMode.OVERWRITE, WriteMode.APPEND, WriteMode.INSERT_MISSING]
)
def test_stream_rejects_write_modes_that_depend_on_batch_boundaries(
    spark, tmp_path, mode
):
    orders_df, _ = feed(spark, tmp_path / "raw", ORDERS)
    with pytest.raises(ValueError, match="cut into increments"):
        load_stream(
            orders_df, create_target(spark, tmp_path, mode=mode), str(tmp_path / "c")
        )


def test_append_to_populated_table_fails_with_new_checkpoint(spark, tmp_path):
    orders_df, write_orders = feed(spark, tmp_path / "raw", ORDERS)
    target = create_target(spark, tmp_path, mode=WriteMode.APPEND_DISTINCT)
    load(deliveries(spark, order("a")), target)
    write_orders("a.csv", order("a"))
    with pytest.raises(StreamingQueryException, match="knows nothing"):
        drain(load_stream(orders_df, target, str(tmp_path / "checkpoint")))


def test_counts_demand_when_products_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    (items_df, write_items), demand = feed(
        spark, tmp_path / "items", ORDER_ITEMS
    ), Table(spark, str(tmp_path / "demand"))
    write_items(
        "a.csv",
        item("a"),
        item("a", product="q"),
        item("b"),
        item("c", product="unknown"),
    )
    products_df = create_df(
        spark, [("p", "dairy"), ("q", "dairy")], "product_id string, department string"
    )
    drain(count_demand(items_df, products_df, demand, str(tmp_path / "checkpoint")))
    assert lookup(demand.read(), "department", "item_count") == {"dairy": 2, None: 1}


def test_oversized_product_table_is_not_auto_broadcast_despite_small_files(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    (items_df, write_items), demand = feed(
        spark, tmp_path / "items", ORDER_ITEMS
    ), Table(spark, str(tmp_path / "demand"))
    write_items("a.csv", item("a"))
    create_df(
        spark, [("p", "dairy")], "product_id string, department string"
    ).write.parquet(f"{tmp_path}/products")
    writer = count_demand(
        items_df,
        spark.read.parquet(f"{tmp_path}/products"),
        demand,
        str(tmp_path / "checkpoint"),
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert lookup(demand.read(), "department", "item_count") == {"dairy": 1}


def test_replayed_micro_batch_is_counted_once(spark, tmp_path, crash_after_commit):
    items_df, write_items = feed(spark, tmp_path / "items", ORDER_ITEMS)
    alerts = Table(spark, str(tmp_path / "alerts"))
    single_file_df = items_df.withColumn("source_file", lit("export.csv"))
    writer = watch_rejects(
        single_file_df, ORDER_ITEMS, alerts, str(tmp_path / "checkpoint")
    )
    write_items("a.csv", item("a"), item("b", order_id=None))
    crash_after_commit(writer, alerts)
    write_items("b.csv", item("c"))
    drain(writer)
    assert lookup(
        alerts.read(), "rule_name", "struct(rows_read, rows_failed, alert)"
    ) == {
        "null:order_item_id": (3, 0, False),
        "null:order_id": (3, 1, True),
        "invalid:order_timestamp": (3, 0, False),
    }


def test_matches_across_midnight_are_written_once_regardless_of_arrival_order(
    spark, tmp_path, crash_after_commit
):
    session = create_stateful_session(spark)
    orders_df, write_orders = feed(session, tmp_path / "orders", ORDERS)
    items_df, write_items = feed(session, tmp_path / "items", ORDER_ITEMS)
    matches = Table(spark, str(tmp_path / "matches"))
    writer = match_items_to_orders(
        orders_df, items_df, matches, str(tmp_path / "checkpoint")
    )
    late_night_order = partial(order, time="2024-03-01T23:30:00")
    next_day_item = partial(item, time="2024-03-02T00:30:00")
    at_lower_bound = item("before", "a", time="2024-03-01T22:30:00")
    too_early = item("early", "a", time="2024-03-01T22:29:59")
    write_orders("a.csv", late_night_order("a"))
    write_items("a.csv", next_day_item("of b", "b"), at_lower_bound, too_early)
    crash_after_commit(writer, matches)
    write_orders("b.csv", late_night_order("a"), late_night_order("b"))
    write_items(
        "b.csv",
        next_day_item("of a", "a"),
        item("too late", "a", time="2024-03-02T00:30:01"),
        at_lower_bound,
    )
    drain(writer)
    assert collect_multiset(matches.read(), "order_item_id", "order_id") == {
        ("of a", "a"): 1,
        ("of b", "b"): 1,
        ("before", "a"): 1,
    }


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_stream_join_uses_no_state_store_and_prunes_partitions(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("quayside.operators.joins.MAX_BROADCAST_BYTES", broadcast_limit)
    orders_df, write_orders = feed(spark, tmp_path / "orders", ORDERS)
    items_df, write_items = feed(spark, tmp_path / "items", ORDER_ITEMS)
    matches = Table(spark, str(tmp_path / "matches"))
    writer = match_items_to_orders(
        orders_df, items_df, matches, str(tmp_path / "checkpoint")
    )
    write_orders("a.csv", order("a"), order("far", day=20))
    write_items(
        "a.csv",
        item("first", "a", product=None),
        item("last", "z", time="9999-12-31T23:30:00-01:00"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(matches, "write_files", stop)
        drain(writer)
    drain(writer)
    assert not (tmp_path / "checkpoint" / "state").exists()

    (pruned_file,) = tmp_path.glob("checkpoint/seen/data/*/day=2024-03-20/*.parquet")
    pruned_file.write_text("corrupted on purpose, so that opening it fails")
    write_orders(
        "b.csv",
        order("a"),
        order("a", user="v"),
        order("z", time="9999-12-31T23:45:00"),
    )
    write_items(
        "b.csv",
        item("first", "a", product=None),
        item("second", "a"),
        item("second", "a"),
    )
    drain(writer)
    write_orders("c.csv", order("a"))
    drain(writer)
    expected = [
        ("first", "u"),
        ("first", "v"),
        ("second", "u"),
        ("second", "v"),
        ("last", "u"),
    ]
    assert collect_multiset(
        matches.read(), "order_item_id", "user_id"
    ) == dict.fromkeys(expected, 1)


def test_notified_files_are_loaded_once_and_archived_despite_failure_and_late_arrival(
    spark, tmp_path
):
    def write_notifications(*keys):
        details = [
            {"bucket": {"name": "shop"}, "object": {"key": f"raw/{key}", "size": 1}}
            for key in keys
        ]
        notifications = [
            (1, datetime(2024, 3, 1, tzinfo=UTC), "aws.s3", "Object Created", detail)
            for detail in details
        ]
        create_df(spark, notifications, NOTICE_SCHEMA).write.parquet(
            str(tmp_path / "notices"), mode="append"
        )

    jobs = build_lake_jobs(str(tmp_path))[:2]
    outcomes_path = f"{tmp_path}/outcomes"
    pending = Table(spark, f"{tmp_path}/pending")
    runner = NoticeRuns(
        jobs,
        outcomes_path,
        pending,
        AnnouncedFiles(spark, "shop", str(tmp_path)).locate,
    )
    for name in ("a", "unannounced"):
        write_export(
            tmp_path / "raw" / "orders" / f"{name}.csv", order(name), order(None)
        )
    write_notifications("orders/a.csv", "orders/a.csv", "orders/late.csv")
    notifications_df = spark.readStream.schema(NOTICE_SCHEMA).parquet(
        str(tmp_path / "notices")
    )
    writer = runner.on_notices(
        notifications_df, TriggerRule("shop"), str(tmp_path / "checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="could not load order_items"):
        drain(writer)

    (tmp_path / "raw" / "order_items").mkdir()
    drain(writer)
    assert collect_multiset(pending.read()) == {("s3://shop/raw/orders/late.csv",): 1}
    write_export(tmp_path / "raw" / "orders" / "late.csv", order("late"))
    for _ in range(2):
        runner.catch_up()

    target = jobs[0].target(spark)
    assert (
        collect_multiset(target.table.read(), "order_id"),
        target.rejects.read().count(),
    ) == ({("a",): 1, ("late",): 1}, 1)
    assert sorted(
        path.name for path in (tmp_path / "archive" / "orders").iterdir()
    ) == ["a.csv", "late.csv"]
    item_outcomes_df = read_step_outcomes(spark, outcomes_path).filter(
        "dataset = 'order_items'"
    )
    assert lookup(item_outcomes_df, "attempt", "status") == {
        1: "failed",
        2: "succeeded",
        3: "succeeded",
    }
    assert pending.read().isEmpty()


def test_pending_paths_of_missing_files_are_not_broadcast(spark, tmp_path):
    pending = Table(spark, f"{tmp_path}/pending")
    job = build_lake_jobs(str(tmp_path))[0]
    writes.publish(
        pending,
        spark.range(1000).selectExpr(
            "concat('s3://shop/raw/orders/', id, '.csv') AS source_file"
        ),
    )
    for name in ("7", "unannounced"):
        write_export(tmp_path / "raw" / "orders" / f"{name}.csv", order(name))
    runner = NoticeRuns(
        [job],
        f"{tmp_path}/outcomes",
        pending,
        AnnouncedFiles(spark, "shop", str(tmp_path)).locate,
    )
    ready_files_df = runner._waiting(job).select("source_file")
    assert collect_multiset(ready_files_df) == {("s3://shop/raw/orders/7.csv",): 1}
    assert max(get_broadcast_row_counts(ready_files_df)) == 2


def test_run_looks_up_pending_files_once_for_all_jobs(spark, tmp_path, monkeypatch):
    pending = Table(spark, f"{tmp_path}/pending")
    jobs = build_lake_jobs(str(tmp_path))
    paths = [
        f"s3://shop/raw/{key}.csv" for key in ("orders/a", "orders/a", "order_items/b")
    ]
    writes.publish(
        pending,
        create_df(
            spark, [(path,) for path in (*paths, "", None)], "source_file string"
        ),
    )
    for name in ("a", "b"):
        write_export(tmp_path / "raw" / "orders" / f"{name}.csv", order(name))
        write_export(
            tmp_path / "raw" / "order_items" / f"{name}.csv",
            item(name),
            dataset=ORDER_ITEMS,
        )
    (tmp_path / "raw" / "products").mkdir()
    runner = NoticeRuns(
        jobs,
        f"{tmp_path}/outcomes",
        pending,
        AnnouncedFiles(spark, "shop", str(tmp_path)).locate,
    )
    read_calls = []
    monkeypatch.setattr(
        pending,
        "read",
        lambda *args: read_calls.append(args) or Table.read(pending, *args),
    )
    runner._run()
    # The second read is for removing the loaded files from the pending table.
    assert len(read_calls) == 2
    assert collect_multiset(pending.read()) == {("",): 1, (None,): 1}
    assert [
        collect_multiset(job.target(spark).table.read(), job.dataset.key)
        for job in jobs[:2]
    ] == [{("a",): 1}, {("b",): 1}]


def test_file_arriving_mid_run_is_loaded_once_and_removed_from_pending(spark, tmp_path):
    def reader(*args):
        write_export(
            tmp_path / "raw" / "order_items" / "a.csv", item("a"), dataset=ORDER_ITEMS
        )
        return read_exports(*args)

    pending, (orders_job, items_job, _) = Table(
        spark, f"{tmp_path}/pending"
    ), build_lake_jobs(str(tmp_path))
    paths = [(f"s3://shop/raw/{name}/a.csv",) for name in ("orders", "order_items")]
    writes.publish(pending, create_df(spark, paths, "source_file string"))
    write_export(tmp_path / "raw" / "orders" / "a.csv", order("a"))
    jobs = [replace(orders_job, reader=reader), items_job]
    runner = NoticeRuns(
        jobs,
        f"{tmp_path}/outcomes",
        pending,
        AnnouncedFiles(spark, "shop", str(tmp_path)).locate,
    )
    for _ in range(2):
        runner.catch_up()
    assert collect_multiset(items_job.target(spark).table.read(), "order_item_id") == {
        ("a",): 1
    }
    assert pending.read().isEmpty()
