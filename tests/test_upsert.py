"""Upsert results are the same for broadcast and shuffle joins, and for file rewrites with or without repartitioning."""

import re
from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.sql.functions import col, desc

from quayside.operators import joins
from quayside.plans.changes import get_signed_changes
from quayside.plans.maintenance import compact, expire_versions, restore
from quayside.plans.summaries import IncrementalAggregate
from quayside.sinks import upsert, writes
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange
from quayside.storage.scratch import materialize
from tests.support import (
    collect_multiset,
    get_broadcast_row_counts,
    create_df,
    get_physical_plan,
    get_scan_row_counts,
    settings,
)

SCHEMA = "key string, day date, value int"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
FRIDAY = date(2024, 3, 8)


@pytest.fixture(params=["small files", "large files", "many keys"])
def any_strategy(request, monkeypatch):
    if request.param != "small files":
        monkeypatch.setattr(upsert, "LARGE_FILE_BYTES", 0)
    if request.param == "many keys":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def create_table(spark, folder, *rows):
    table = Table(spark, str(folder), "day")
    table.commit(writes.append(table, create_df(spark, rows, SCHEMA)))
    return table


def upsert_rows(table, *rows, precedence=()):
    return table.commit(
        upsert.merge(table, create_df(table.spark, rows, SCHEMA), "key", precedence)
    )


@pytest.mark.usefixtures("any_strategy")
def test_moves_row_between_partitions_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    table = create_table(
        spark,
        tmp_path,
        ("a", MONDAY, 1),
        ("b", MONDAY, 1),
        ("c", None, 1),
        ("d", FRIDAY, 1),
    )
    before = table.latest()
    after = upsert_rows(table, ("a", TUESDAY, None), ("c", None, 2), (" b", FRIDAY, 2))
    assert collect_multiset(table.read()) == dict.fromkeys(
        [
            ("a", TUESDAY, None),
            ("b", MONDAY, 1),
            ("c", None, 2),
            ("d", FRIDAY, 1),
            (" b", FRIDAY, 2),
        ],
        1,
    )
    assert after.counts == {"rows_matched": 2, "rows_moved": 1}
    (unchanged_folder,) = set(before.folders) & set(after.folders)
    assert unchanged_folder.endswith(str(FRIDAY))


@pytest.mark.usefixtures("any_strategy")
def test_replaces_all_existing_rows_with_duplicate_key(spark, tmp_path):
    table = create_table(spark, tmp_path, ("a", MONDAY, 1), ("a", TUESDAY, 2))
    upsert_rows(table, ("a", FRIDAY, 9), ("b", FRIDAY, 9))
    assert collect_multiset(table.read()) == {("a", FRIDAY, 9): 2, ("b", FRIDAY, 9): 1}


@pytest.mark.usefixtures("any_strategy")
def test_keeps_row_with_highest_precedence(spark, tmp_path):
    table = create_table(
        spark, tmp_path, ("a", MONDAY, 5), ("b", MONDAY, 5), ("c", MONDAY, 5)
    )
    upsert_rows(
        table,
        ("a", FRIDAY, 4),
        ("b", FRIDAY, 6),
        ("d", FRIDAY, 1),
        precedence=[desc("value")],
    )
    assert sorted(table.read().collect()) == [
        ("a", MONDAY, 5),
        ("b", FRIDAY, 6),
        ("c", MONDAY, 5),
        ("d", FRIDAY, 1),
    ]


def create_table_with_multi_file_partition(spark, folder, **options):
    table = Table(spark, str(folder), "day", **options)
    df = spark.range(0, 600, 1, 6).selectExpr(
        "string(id) AS key", "DATE '2024-03-04' AS day", "1 AS value"
    )
    table.commit(lambda _: TableChange("append", df.schema, table.write_files(df)))
    return table


@pytest.mark.usefixtures("any_strategy")
def test_single_key_update_rewrites_one_file(spark, tmp_path):
    table = create_table_with_multi_file_partition(
        spark, tmp_path, name="testdb.corrected"
    )
    original_files = set(table.read().inputFiles())
    merge_version = upsert_rows(table, ("250", MONDAY, 2))
    assert (len(merge_version.retired), table.added_rows(merge_version).count()) == (
        1,
        100,
    )
    assert (
        collect_multiset(spark.table(table.name), "value")
        == collect_multiset(table.read(), "value")
        == {(1,): 599, (2,): 1}
    )

    restore(table, 1)
    assert set(table.read().inputFiles()) == original_files
    assert collect_multiset(
        get_signed_changes(table, merge_version, table.latest())
        .groupBy("value")
        .sum("sign")
    ) == {(1, 1): 1, (2, -1): 1}
    restore(table, merge_version.number)
    (tmp_path / "data" / merge_version.retired[0]).write_text(
        "corrupted on purpose, so that opening it fails"
    )
    assert (
        collect_multiset(spark.table(table.name), "value")
        == collect_multiset(table.read(), "value")
        == {(1,): 599, (2,): 1}
    )


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_retained_rows_are_shuffled_once_without_broadcast(
    spark, tmp_path, monkeypatch, precedence
):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    plans = []

    def capture_final_plan(df):
        df.collect()
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return []

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(upsert, "cached", lambda df: nullcontext(materialize(df)))
    monkeypatch.setattr(table, "write_files", capture_final_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert_rows(table, ("250", MONDAY, 0), precedence=list(map(col, precedence)))
    _, retained_rows_plan = re.split(r"\n {6}\+- ", plans[0])
    assert re.findall(
        r"(?:Exchange|\],) (\w+partitioning\(\w+)", retained_rows_plan
    ) == ["hashpartitioning(_file"]
    assert len(re.findall(r"FileScan.*value", plans[0])) == 1


def test_keys_over_broadcast_limit_do_not_shuffle_table_or_batch_by_key(
    spark, tmp_path, monkeypatch
):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    plans = []

    def write_files(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return Table.write_files(table, df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(upsert, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(upsert, "cached", lambda df: nullcontext(materialize(df)))
    monkeypatch.setattr(table, "write_files", write_files)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert_rows(table, *[(str(key), MONDAY, 2) for key in range(0, 600, 2)])
    assert "Window" not in plans[0] and "hashpartitioning(key" not in plans[0]
    assert collect_multiset(table.read()) == {
        (str(key), MONDAY, 2 - key % 2): 1 for key in range(600)
    }


@pytest.mark.usefixtures("any_strategy")
def test_change_feed_contains_only_matched_and_incoming_rows(spark, tmp_path):
    table = create_table_with_multi_file_partition(spark, tmp_path, keeps_changes=True)
    before = table.latest()
    upsert_rows(table, ("250", TUESDAY, 2), ("new", MONDAY, 3))
    assert collect_multiset(
        get_signed_changes(table, before, compact(table))
    ) == dict.fromkeys(
        [("250", MONDAY, 1, -1), ("250", TUESDAY, 2, 1), ("new", MONDAY, 3, 1)], 1
    )


def test_incremental_aggregate_reads_no_data_files_unless_source_version_expired(
    spark, tmp_path
):
    table = create_table_with_multi_file_partition(
        spark, tmp_path / "table", keeps_changes=True
    )
    aggregate = IncrementalAggregate(
        table, Table(spark, str(tmp_path / "totals")), {"day": col("day")}, "rows"
    )
    aggregate.refresh()
    upsert_rows(table, ("250", FRIDAY, 2))
    expire_versions(table, keep_versions=1)
    assert collect_multiset(aggregate.totals.read(aggregate.refresh())) == {
        (MONDAY, 599, -1): 1,
        (FRIDAY, 1, 1): 1,
    }

    upsert_rows(table, ("250", TUESDAY, 2), ("7", TUESDAY, 2))
    for path in (tmp_path / "table" / "data").rglob("*.parquet"):
        path.write_text("corrupted on purpose, so that opening it fails")
    aggregate.refresh()
    assert collect_multiset(aggregate.read()) == {(MONDAY, 598): 1, (TUESDAY, 2): 1}


def test_match_scan_reads_only_keys_and_applies_bloom_filter_before_shuffle(
    spark, tmp_path
):
    table = create_table(spark, tmp_path / "table", ("a", MONDAY, 1))
    source_df = (
        create_table(spark, tmp_path / "batch", ("a", MONDAY, 2))
        .read()
        .filter("value = 2")
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    with settings(spark, large_table_conf):
        target_df = upsert.read_with_file_metadata(table, table.latest())
        plan = get_physical_plan(
            upsert.find_stored_matches(table, target_df, source_df, "key")
        )
    assert (
        re.search(r"ReadSchema: struct<key:string,\w*row_index:bigint>", plan)
        and "might_contain" in plan
    )


def test_large_files_are_copied_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "LARGE_FILE_BYTES", 0)
    table = create_table(spark, tmp_path, ("a", MONDAY, 1), ("b", MONDAY, 1))
    upsert_rows(table, ("a", MONDAY, 2))
    # Repartitioning by day would have written the retained row and the incoming row to the same file.
    assert len(table.read().inputFiles()) == 2


def test_merge_does_not_broadcast_target_keys_even_for_small_files(
    spark, tmp_path, monkeypatch
):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    broadcast_row_counts = []

    def capture_broadcast_row_counts(matches_df):
        matches_df.collect()
        broadcast_row_counts.extend(get_broadcast_row_counts(matches_df))
        return nullcontext(matches_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(upsert, "cached", capture_broadcast_row_counts)
    source_df = spark.range(590, 20_000).selectExpr(
        "string(id) AS key", "DATE '2024-03-04' AS day", "2 AS value"
    )
    assert (
        table.commit(upsert.merge(table, source_df, "key")).counts["rows_matched"] == 10
    )
    assert broadcast_row_counts == [6]


def test_files_rewritten_by_delete_use_zstd_compression(spark, tmp_path):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    table.commit(
        upsert.replace_rows(
            "erase", table, "key", lambda df: df.filter("int(key) % 3 = 0")
        )
    )
    assert all(path.endswith(".zstd.parquet") for path in table.read().inputFiles())
    assert collect_multiset(table.read(), "key") == {
        (str(key),): 1 for key in range(600) if key % 3
    }


@pytest.mark.usefixtures("any_strategy")
def test_match_scan_reads_each_target_row_once(spark, tmp_path, monkeypatch):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    scan_row_counts = []
    file_sizes = {}

    def capture_scan_metrics(matches_df):
        file_sizes.update(
            (row["_file"], row["_file_bytes"]) for row in matches_df.collect()
        )
        scan_row_counts.extend(get_scan_row_counts(matches_df))
        return nullcontext(matches_df)

    monkeypatch.setattr(upsert, "cached", capture_scan_metrics)
    (replaced_file,) = upsert_rows(table, ("250", MONDAY, 2)).retired
    assert file_sizes == {
        replaced_file: (tmp_path / "data" / replaced_file).stat().st_size
    }
    assert scan_row_counts == [600]


@pytest.mark.parametrize("partition_by", ["day", None])
@pytest.mark.parametrize("max_broadcast", [0, joins.MAX_BROADCAST_BYTES])
def test_match_scan_handles_nulls_and_empty_or_replaced_files(
    spark, tmp_path, monkeypatch, partition_by, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    table = Table(spark, str(tmp_path / "odd name 100%"), partition_by)
    for rows in ([], [("a", None, 1), ("a", None, 1), ("", None, 1), (None, None, 1)]):
        table.commit(writes.append(table, create_df(spark, rows, SCHEMA)))
    assert upsert_rows(table, ("a", None, 2), (None, None, 2)).counts == {
        "rows_matched": 2,
        "rows_moved": 0,
    }
    assert upsert_rows(table, ("a", None, 3), ("", None, 3)).counts == {
        "rows_matched": 3,
        "rows_moved": 0,
    }
    assert collect_multiset(table.read(), "key", "value") == {
        ("a", 3): 2,
        ("", 3): 1,
        (None, 1): 1,
        (None, 2): 1,
    }


def test_precedence_merge_broadcasts_keys_and_row_positions_once_each(
    spark, tmp_path, monkeypatch
):
    table = create_table_with_multi_file_partition(spark, tmp_path)
    broadcast_row_counts = []

    def write_files(df):
        df.collect()
        broadcast_row_counts.extend(get_broadcast_row_counts(df))
        return Table.write_files(table, df)

    monkeypatch.setattr(table, "write_files", write_files)
    upsert_rows(
        table,
        ("250", MONDAY, 0),
        ("251", MONDAY, 2),
        (None, MONDAY, 3),
        precedence=[col("value")],
    )
    assert collect_multiset(table.read(), "value") == {(0,): 1, (1,): 599, (3,): 1}
    assert sorted(broadcast_row_counts) == [1, 2]
