"""Rows already clustered by day are written without a shuffle; all others are repartitioned."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_from_unix_date, desc, when

from quayside.datasets import ORDERS
from quayside.operators.validation import get_valid_rows
from quayside.plans.load import WriteMode, load
from quayside.replay.sandbox import Sandbox
from quayside.session import keeping_order
from quayside.sinks import placement
from quayside.sinks.table import Table
from tests.support import (
    collect_multiset,
    deliveries,
    order,
    settings,
    get_shuffle_write_bytes,
    create_target,
)


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    monkeypatch.setattr(placement, "MIN_FILE_ROWS", 500)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the shuffle write bytes of each ``Table.write_files`` call."""
    shuffle_bytes, write_files = [], Table.write_files

    def write_files_spy(table, df):
        df.collect()
        shuffle_bytes.append(get_shuffle_write_bytes(df))
        return write_files(table, df)

    monkeypatch.setattr(Table, "write_files", write_files_spy)
    return shuffle_bytes


def create_daily_orders_df(spark):
    """Simulate four files of 1,000 orders, one per partition, each covering one day except for ten late orders."""
    return spark.range(0, 4000, 1, 4).selectExpr(
        "'1' AS order_num",
        "string(id) AS order_id",
        "md5(string(id)) AS user_id",
        "format_string('2024-03-0%dT10:00:00', if(id % 100 = 0, 1, 2 + id DIV 1000)) AS order_timestamp_str",
        "'10' AS total_amount",
        "string(null) AS date_str",
        "format_string('%d.csv', id DIV 1000) AS source_file",
        "1 AS batch_no",
    )


def count_files_by_day(table):
    return Counter(Path(path).parent.name[-2:] for path in table.read().inputFiles())


def test_merge_shuffles_only_unclustered_rows(spark, tmp_path, shuffled):
    target = create_target(spark, tmp_path)
    load(
        deliveries(
            spark, order("7", day=9, amount="1"), order("old", day=9, amount="2")
        ),
        target,
    )
    load(
        create_daily_orders_df(spark).union(
            deliveries(spark, order("8", amount="3", batch=2), order(None))
        ),
        target,
    )
    amounts = {**{str(key): 10 for key in range(4000)}, "old": 2, "8": 3}
    assert collect_multiset(
        target.table.read(), "order_id", "total_amount"
    ) == dict.fromkeys(amounts.items(), 1)
    assert count_files_by_day(target.table) == dict.fromkeys(
        ["01", "02", "03", "04", "05", "09"], 1
    )
    assert shuffled[-1] < 20_000


def test_unclustered_rows_are_repartitioned_and_stale_placement_loses_no_rows(
    spark, tmp_path
):
    day = when(col("id") >= 1000, date_from_unix_date((col("id") / 1000).cast("int")))
    df = spark.range(0, 4000, 1, 4).withColumns(
        {"day": day, "_source_file": when(col("id") % 2 == 0, "a.csv")}
    )
    unclustered_df = df.repartition(8, "id")
    assert placement.in_place(unclustered_df, "day", 4000) is None
    assert (
        stale_placement := placement.in_place(df.filter("id < 2000"), "day", 2000)
    ) is not None
    assert collect_multiset(
        Table(spark, str(tmp_path), "day").by_day(unclustered_df, stale_placement)
    ) == collect_multiset(df)


def test_seeding_table_does_not_shuffle_whole_days(spark, tmp_path, shuffled):
    seed_df = get_valid_rows(create_daily_orders_df(spark), ORDERS).select(
        *ORDERS.published_names
    )
    seed_df.write.parquet(str(tmp_path / "lake_orders.parquet"))
    table = Sandbox(spark, str(tmp_path)).seed("orders")
    assert collect_multiset(table.read(), *seed_df.columns) == collect_multiset(seed_df)
    assert set(count_files_by_day(table).values()) == {1}
    assert shuffled[-1] < 20_000


@pytest.mark.parametrize("days", [3, 40])
def test_partitioned_write_avoids_full_sort_with_interleaved_days(
    spark, tmp_path, days
):
    df = spark.range(0, 400, 1, 1).select(
        "id", date_from_unix_date((col("id") % days).cast("int")).alias("day")
    )
    table = Table(spark, str(tmp_path / "table"), "day")
    written_df = table.scan(table.write_files(df), df.schema)
    assert (
        collect_multiset(written_df) == collect_multiset(df)
        and len(written_df.inputFiles()) == days
    )

    table_name = f"written_by_{days}_days"
    df.limit(0).write.partitionBy("day").saveAsTable(
        table_name, path=str(tmp_path / table_name)
    )
    (plan,) = spark.sql(
        f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}", rows=df
    ).first()
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_ordered_write_disables_concurrent_writers_without_changing_original_session(
    spark, tmp_path
):
    df = (
        spark.range(0, 400, 1, 1)
        .selectExpr("id % 40 AS folder", "id")
        .sortWithinPartitions("folder", desc("id"))
    )
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {max_writers_key: "2"}), keeping_order(df) as ordered_df:
        assert [
            session.conf.get(max_writers_key)
            for session in (spark, ordered_df.sparkSession)
        ] == ["2", "0"]
        ordered_df.write.partitionBy("folder").csv(str(tmp_path / "lines"))
    (last_file,) = tmp_path.glob("lines/folder=39/*.csv")
    assert last_file.read_text().split() == [
        str(number) for number in range(399, 0, -40)
    ]


@pytest.mark.parametrize("mode", [WriteMode.APPEND, WriteMode.OVERWRITE])
def test_append_and_overwrite_shuffle_only_unclustered_rows(
    spark, tmp_path, shuffled, mode
):
    target = create_target(spark, tmp_path, mode=mode)
    load(create_daily_orders_df(spark), target)
    assert collect_multiset(target.table.read(), "order_id") == {
        (str(key),): 1 for key in range(4000)
    }
    assert set(count_files_by_day(target.table).values()) == {1}
    assert shuffled[-1] < 20_000
