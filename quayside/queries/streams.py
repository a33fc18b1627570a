"""Streaming jobs, replayed in several out-of-order increments with a stop and restart after each."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import ORDER_ITEMS, ORDERS, SHOP_NAMES, Dataset
from quayside.functions.calendar import utc_hour
from quayside.plans.load import WriteMode
from quayside.plans.run_all import read_step_outcomes
from quayside.plans.summaries import build_revenue_summary
from quayside.replay.exports import StagedExports
from quayside.replay.sandbox import Sandbox
from quayside.replay.streams import StreamReplay
from quayside.session import run_concurrently
from quayside.sources.deliveries import read_relayed
from quayside.sources.notices import SHOP_TRIGGER
from quayside.streaming.arrivals import NoticeRuns
from quayside.streaming.enrichment import count_demand, match_items_to_orders
from quayside.streaming.increments import drain
from quayside.streaming.loads import load_stream
from quayside.streaming.monitors import sessionize_slots, count_notices, watch_rejects


def stream_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order files as they arrive. A late-arriving older batch never overwrites a newer one.

    Returns the table, which matches ``merge_orders`` regardless of arrival order, micro-batch boundaries or restarts.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake)
    _, orders_stream = run_concurrently(
        spark, partial(lake.seed, "orders"), partial(replay.deliveries, "orders")
    )
    replay.play(
        partial(
            load_stream,
            orders_stream,
            lake.target("orders", mode=WriteMode.MERGE_LATEST),
        )
    )
    return lake.published("orders")


def stream_append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append items as they arrive, deduplicating rows against all earlier files.

    Returns the table. A correction with different values is appended as an additional row for the item.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, stateful=True)
    target = lake.target("order_items", mode=WriteMode.APPEND_DISTINCT)
    replay.play(partial(load_stream, replay.deliveries("order_items"), target))
    return target.table.read().select(*ORDER_ITEMS.column_names)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate orders and revenue by hour. A correction retracts the order's previous contribution.

    Returns the totals after the last increment, one row per UTC hour that has orders.
    """
    lake = Sandbox(spark, data_dir)
    orders_table = lake.table("orders", ORDERS.partition_by, keeps_changes=True)
    replay = StreamReplay(lake)
    target = lake.target("orders", table=orders_table, mode=WriteMode.MERGE_LATEST)
    hourly_summary = build_revenue_summary(
        target.table,
        lake.table("hourly_revenue"),
        hour_start=utc_hour(col("order_timestamp")),
    )
    replay.play(
        partial(
            load_stream, replay.deliveries("orders"), target, summaries=[hourly_summary]
        )
    )
    return hourly_summary.read()


def ingest_on_file_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file once on its object store notification, and report the rows read, rejected and stored.

    Returns one row per loaded file. Files without a notification are never loaded.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, increments=2)
    exports, notifications_stream = run_concurrently(
        spark, partial(StagedExports, lake, plain=False), replay.notices
    )
    exports.land()
    jobs = [lake.job(name, ledger_path=lake.ledger(name).path) for name in SHOP_NAMES]
    runner = NoticeRuns(
        jobs,
        f"{lake.root}/outcomes",
        lake.table("pending_files"),
        exports.locate,
        work_ahead=True,
    )
    replay.play(partial(runner.on_notices, notifications_stream, SHOP_TRIGGER))
    return lake.file_counts()


def run_all_on_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive files on notification, injecting a failure into the first item load and then resuming the stream.

    Returns one row per file, with or without a notification: its location, its rejected and stored row counts, and the
    dataset of the recorded failure.
    """
    lake = Sandbox(spark, data_dir)
    failing_datasets = {ORDER_ITEMS.name}
    replay = StreamReplay(lake, increments=2)
    outcomes_path = f"{lake.root}/outcomes"

    def read_with_injected_failure(
        session: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
    ) -> DataFrame:
        read_paths = (
            [f"{lake.root}/not-mounted"] if dataset.name in failing_datasets else paths
        )
        return read_relayed(session, read_paths, dataset, batch_no)

    def drain_and_resume(writer: DataStreamWriter) -> None:
        try:
            drain(writer)
        except StreamingQueryException:
            failing_datasets.clear()
            drain(writer)

    exports, notifications_stream = run_concurrently(
        spark, partial(StagedExports, lake, plain=False), replay.notices
    )
    exports.land()
    jobs = [lake.job(name, reader=read_with_injected_failure) for name in SHOP_NAMES]
    runner = NoticeRuns(
        jobs, outcomes_path, lake.table("pending_files"), exports.locate
    )
    replay.play(
        partial(runner.on_notices, notifications_stream, SHOP_TRIGGER), drain_and_resume
    )

    failed_dataset = (
        read_step_outcomes(spark, outcomes_path)
        .filter("status = 'failed'")
        .agg(min_by("dataset", "attempt"))
        .scalar()
    )
    report_df = exports.whereabouts().join(
        lake.file_counts().drop("rows_read"), ["dataset", "source_file"], "left"
    )
    return report_df.fillna(0).withColumn("failed_dataset", failed_dataset)


def stream_landing_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize load-triggering notifications by folder, so that one run can process many files.

    Returns one row per session, with its first and last notification and total bytes. A gap over 15 minutes ends a session.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, stateful=True)
    slots_table = lake.table("notice_slots")
    replay.play(partial(count_notices, replay.notices(), SHOP_TRIGGER, slots_table))
    return sessionize_slots(slots_table.read())


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per incoming item file, alerting when more than 5% of its rows fail a single rule.

    Returns the monitoring table, one row per file and rule, including rules with no failures.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, stateful=True)
    alerts_table = lake.table("reject_alerts")
    replay.play(
        partial(
            watch_rejects, replay.deliveries("order_items"), ORDER_ITEMS, alerts_table
        )
    )
    return alerts_table.read()


def stream_match_items_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed items to their order's rows with timestamps within an hour, regardless of which arrives first.

    Returns one row per distinct match. Superseded records from both streams are included in the join.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, stateful=True)
    matches_table = lake.table("matches")
    orders_stream, items_stream = run_concurrently(
        spark,
        partial(replay.deliveries, "orders"),
        partial(replay.deliveries, "order_items"),
    )
    replay.play(
        partial(match_items_to_orders, orders_stream, items_stream, matches_table)
    )
    return matches_table.read()


def stream_department_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct items per day and department, looking up departments in the published catalogue.

    An item corrected to a different day or department is counted under both the old and new values.
    """
    lake = Sandbox(spark, data_dir)
    replay = StreamReplay(lake, stateful=True)
    demand_table = lake.table("department_demand")
    replay.play(
        partial(
            count_demand,
            replay.deliveries("order_items"),
            lake.stored("lake_products"),
            demand_table,
        )
    )
    return demand_table.read()
