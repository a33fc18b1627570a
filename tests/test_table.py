"""Tests for atomic, versioned table commits and catalog synchronization."""

from datetime import date
from functools import partial

import pytest

from quayside.operators import joins
from quayside.plans import maintenance
from quayside.session import run_concurrently
from quayside.sinks import upsert, writes
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, LoadId
from quayside.storage import files
from tests.support import Stopped, collect_multiset, create_df, lookup, stop

SCHEMA = "key string, day date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"), "day")


def append(table, *rows, schema=SCHEMA, load=None):
    return table.commit(
        writes.append(table, create_df(table.spark, rows, schema)), load
    )


def keys(rows):
    return sorted(key for (key,) in collect_multiset(rows, "key").elements())


@pytest.mark.parametrize(
    "use",
    [
        Table.read,
        maintenance.compact,
        partial(maintenance.unused_paths, keep_versions=1),
    ],
)
def test_missing_table_raises_and_creates_no_files(tmp_path, table, use):
    with pytest.raises(FileNotFoundError, match="there is no table"):
        use(table)
    assert not list(tmp_path.iterdir())


def test_reads_have_snapshot_isolation(table):
    append(table, ("a", MONDAY), ("b", None))
    snapshot_df = table.read()
    writes.publish(table, create_df(table.spark, [("c", MONDAY)], SCHEMA))
    assert lookup(snapshot_df, "key", "day") == {"a": MONDAY, "b": None}
    assert keys(table.read()) == ["c"]


def test_aborted_write_is_not_visible(table):
    append(table, ("a", MONDAY))
    with pytest.raises(Stopped):
        append(Table(table.spark, table.path, audit=stop), ("b", MONDAY))
    append(table, ("c", MONDAY))
    assert keys(table.read()) == ["a", "c"]


def test_commit_is_idempotent_per_load_id(table):
    assert append(table, ("a", MONDAY), load=LoadId("feed", 0)).number == 1
    assert append(table, ("a", MONDAY), load=LoadId("feed", 0)) is None
    assert append(table, ("b", MONDAY), load=LoadId("other", 0)).number == 2
    assert keys(table.read()) == ["a", "b"]


def test_concurrent_writers_lose_no_commits(table):
    run_concurrently(
        table.spark,
        *[
            partial(append, Table(table.spark, table.path, "day"), (key, MONDAY))
            for key in "abcdef"
        ],
    )
    assert keys(table.read()) == list("abcdef")
    assert lookup(table.history(), "version", "folders") == {
        number: number for number in range(1, 7)
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize(
    ("identity", "added"), [(["key"], ["c"]), (["key", "day"], ["a", "c"])]
)
def test_only_missing_rows_are_inserted(
    spark, table, monkeypatch, identity, added, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    append(table, ("a", MONDAY), ("b", None), ("b", None))
    df = create_df(spark, [("a", TUESDAY), ("b", None), ("c", None)], SCHEMA)
    assert (
        keys(table.added_rows(table.commit(writes.insert_missing(table, df, identity))))
        == added
    )


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(table):
    append(table, ("a", MONDAY))
    append(table, ("b", MONDAY, 5), schema=f"{SCHEMA}, fee int")
    with pytest.raises(ValueError, match="fee cannot change from int to string"):
        append(table, ("c", MONDAY, "5"), schema=f"{SCHEMA}, fee string")
    assert lookup(table.read(), "key", "fee") == {"a": None, "b": 5}


def test_catalog_table_reflects_schema_evolution_and_restore(spark, table):
    catalog_table = Table(spark, table.path, "day", name="testdb.followed")
    first_version = append(catalog_table, ("a", MONDAY), ("b", None))
    append(catalog_table, ("c", MONDAY, 5), schema=f"{SCHEMA}, fee int")
    assert lookup(spark.table(catalog_table.name), "key", "fee") == {
        "a": None,
        "b": None,
        "c": 5,
    }
    assert maintenance.restore(catalog_table, first_version.number).number == 3
    assert collect_multiset(spark.table(catalog_table.name)) == {
        ("a", MONDAY): 1,
        ("b", None): 1,
    }


@pytest.mark.parametrize(("number", "error"), [(0, ValueError), (2, LookupError)])
def test_restore_requires_committed_version(table, number, error):
    append(table, ("a", MONDAY))
    with pytest.raises(error):
        maintenance.restore(table, number)


def test_compaction_rewrites_only_fragmented_partitions(table):
    first_version = append(table, ("a", MONDAY), ("b", TUESDAY), ("c", None))
    before = append(table, ("a", MONDAY), ("d", None))
    after = maintenance.compact(table)
    assert collect_multiset(table.read()) == collect_multiset(table.read(before))
    assert collect_multiset(table.data_files(after), "day") == {
        (MONDAY,): 1,
        (TUESDAY,): 1,
        (None,): 1,
    }
    (unchanged_dir,) = set(first_version.folders) & set(after.folders)
    assert unchanged_dir.endswith(str(TUESDAY))


def test_compaction_skips_full_files_and_sizes_new_files_evenly(spark, table):
    def append_files(n_files, rows_per_file):
        range_df = spark.range(0, n_files * rows_per_file, 1, n_files)
        df = range_df.selectExpr("uuid() AS key", "DATE '2024-03-04' AS day")
        return table.commit(
            lambda _: TableChange("append", df.schema, table.write_files(df))
        )

    full_files = set(table.read(append_files(3, 1000)).inputFiles())
    before = append_files(12, 200)
    target_bytes = max(
        size for (size,) in collect_multiset(table.data_files(before), "bytes")
    )
    after = maintenance.compact(table, target_bytes)
    assert after.counts == {"files_replaced": 12}
    assert full_files < set(table.read().inputFiles())
    assert collect_multiset(table.data_files(after), f"bytes <= {target_bytes}") == {
        (True,): 6
    }
    assert collect_multiset(table.read()) == collect_multiset(table.read(before))


def test_commit_registers_only_new_partitions_in_catalog(spark, table, monkeypatch):
    append(Table(spark, table.path, "day", name="testdb.growing"), ("a", MONDAY))
    append(table, ("b", None))
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or run_sql(statement),
    )
    append(Table(spark, table.path, name="testdb.growing"), ("c", TUESDAY))
    assert sum(statement.count("PARTITION (") for statement in statements) == 2
    assert keys(spark.table("testdb.growing")) == ["a", "b", "c"]


@pytest.mark.parametrize("by_this_run", [True, False])
def test_expiry_deletes_only_current_run_files_unused_by_retained_versions(
    tmp_path, table, monkeypatch, by_this_run
):
    df = table.spark.range(0, 2, 1, 2).selectExpr(
        "string(id) AS key", "DATE '2024-03-04' AS day"
    )
    first_version = table.commit(
        lambda _: TableChange("append", df.schema, table.write_files(df))
    )
    for key in "01":
        table.commit(
            upsert.merge(table, create_df(table.spark, [(key, TUESDAY)], SCHEMA), "key")
        )
    uncommitted = table.write_files(df.coalesce(1))
    if not by_this_run:
        monkeypatch.setattr(files, "_own_folders", set())

    for _ in range(2):
        assert len(maintenance.expire_versions(table, keep_versions=2)) == (
            0 if by_this_run else 1
        )
        assert len(list(tmp_path.rglob("*.parquet"))) == (4 if by_this_run else 5)
    assert lookup(table.read(table.version(2)), "key", "day") == {
        "0": TUESDAY,
        "1": MONDAY,
    }
    assert keys(table.scan(uncommitted, df.schema)) == ["0", "1"]
    for operation in (
        partial(table.read, first_version),
        partial(maintenance.restore, table, 1),
    ):
        with pytest.raises(LookupError, match="has expired"):
            operation()


def test_unused_paths_include_old_versions_and_aborted_writes(table):
    append(table, ("a", MONDAY))
    with pytest.raises(Stopped):
        append(Table(table.spark, table.path, audit=stop), ("b", TUESDAY))
    writes.publish(table, create_df(table.spark, [("c", None)], SCHEMA))

    def list_unused_days(**options):
        return sorted(
            path.rpartition("=")[2]
            for path in maintenance.unused_paths(table, **options)
        )

    assert list_unused_days(keep_versions=1, grace_days=0) == [
        str(MONDAY),
        str(TUESDAY),
    ]
    assert list_unused_days(keep_versions=5, grace_days=0) == [str(TUESDAY)]
    assert list_unused_days(keep_versions=1) == []


def test_restore_fails_when_version_data_has_expired(tmp_path, table):
    first_version = append(table, ("a", MONDAY))
    (data_dir,) = tmp_path.glob("*/data/*")
    writes.publish(table, create_df(table.spark, [("b", MONDAY)], SCHEMA))
    data_dir.rename(tmp_path / "cold storage")
    with pytest.raises(FileNotFoundError, match="expired"):
        maintenance.restore(table, first_version.number)
    assert keys(table.read()) == ["b"]
