"""Tests for load conversion, validation, deduplication and commit. Rows are synthetic, some deliberately invalid."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth

from quayside.datasets import INGESTED_AT, ORDERS, PRODUCTS
from quayside.operators import dedup
from quayside.operators.joins import estimate_broadcast_bytes, fits_broadcast
from quayside.operators.validation import (
    Bounds,
    convert,
    build_range_rules,
    build_type_rules,
)
from quayside.plans.batches import append_batches
from quayside.plans.changes import diff_versions, extend_product_history
from quayside.plans.gate import FileQualityGate
from quayside.plans.load import WriteMode, load
from quayside.plans.repair import backfill, recover_rejects
from quayside.plans.summaries import build_revenue_summary
from quayside.sinks import upsert
from quayside.sinks.rejects import RejectStore
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId
from tests.support import (
    Stopped,
    collect_multiset,
    get_broadcast_row_counts,
    deliveries,
    lookup,
    order,
    stop,
    create_target,
)


@pytest.fixture
def target(spark, tmp_path):
    return create_target(spark, tmp_path)


def amounts(target):
    return lookup(target.table.read(), "order_id", "total_amount")


def test_counters_account_for_every_row(spark, target):
    rows = [
        *[order("hot")] * 5,
        order("b"),
        *[order(None)] * 3,
        order("c", time="never"),
    ]
    counts = load(deliveries(spark, *rows), target).counts
    expected = {
        "rows_read": 10,
        "rows_rejected": 4,
        "rows_valid": 6,
        "rows_kept": 2,
        "duplicates_removed": 4,
    }
    assert expected.items() <= counts.items()
    assert lookup(target.table.history(), "version", "counts") == {1: counts}


@pytest.mark.parametrize("seed", [1, 2])
def test_deduplication_is_independent_of_row_order(spark, target, seed):
    rows = [
        *[
            order("by batch", day=1, amount="1", batch=2),
            order("by batch", day=9, amount="2"),
        ],
        *[order("by time", day=2, amount="4"), order("by time", day=1, amount="3")],
        *[order("by value", amount=amount) for amount in (None, "10", "9")],
        *[order("valid only", amount="5"), order("valid only", user=None, batch=2)],
    ]
    load(deliveries(spark, *random.Random(seed).sample(rows, len(rows))), target)
    assert amounts(target) == {
        "by batch": 1,
        "by time": 4,
        "by value": 9,
        "valid only": 5,
    }


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (WriteMode.MERGE, [("a", 1), ("b", 2), ("c", 1), ("d", 2)]),
        (WriteMode.MERGE_LATEST, [("a", 1), ("b", 1), ("c", 1), ("d", 2)]),
        (WriteMode.INSERT_MISSING, [("a", 1), ("b", 1), ("c", 1), ("d", 2)]),
        (
            WriteMode.APPEND,
            [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 1), ("d", 2)],
        ),
        (WriteMode.APPEND_DISTINCT, [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("d", 2)]),
        (WriteMode.OVERWRITE, [("b", 2), ("c", 1), ("d", 2)]),
    ],
)
def test_write_modes_with_late_arriving_batch(spark, target, mode, expected):
    target = replace(target, mode=mode)
    load(deliveries(spark, *[order(key, amount="1", batch=2) for key in "abc"]), target)
    load(
        deliveries(
            spark,
            order("b", amount="2"),
            order("c", amount="1"),
            order("d", amount="2"),
        ),
        target,
    )
    assert collect_multiset(target.table.read(), "order_id", "total_amount") == Counter(
        expected
    )


def test_only_upserted_rows_get_new_shared_ingestion_timestamp(spark, target):
    load(deliveries(spark, order("a"), order("b")), target)
    before = lookup(target.table.read(), "order_id", INGESTED_AT)
    load(deliveries(spark, order("b"), order("c", day=2)), target)
    after = lookup(target.table.read(), "order_id", INGESTED_AT)
    assert before["b"] == before["a"] == after["a"] < after["b"] == after["c"]


def test_rejects_preserve_raw_values(spark, target):
    rows = [
        order(text, time=text, file=text)
        for text in (" ", ' a"b, ', "x\r\ny", "\\", '"', "#", "null", "null")
    ]
    load(deliveries(spark, *rows), target)
    assert collect_multiset(target.rejects.read()) == Counter(
        (*row, "Null key or invalid timestamp", "invalid:order_timestamp")
        for row in rows
    )


def test_clean_load_writes_no_rejects(spark, tmp_path, target):
    load(deliveries(spark, order("a")), target)
    assert not (tmp_path / "rejected").exists() and target.rejects.read().isEmpty()


def test_custom_rule_names_are_recorded_as_rejection_reasons(spark, target):
    rules = {
        **build_type_rules(ORDERS),
        **build_range_rules([Bounds("total_amount", 1, 100)]),
        "staff": "user_id = 'staff'",
    }
    rows = [
        order("a", amount="ten"),
        order("b", amount="101", user="staff"),
        order("c", amount=None),
    ]
    load(deliveries(spark, *rows), replace(target, rules=rules))
    reasons = lookup(target.rejects.read(), "order_id", "rejection_reason")
    assert reasons == {"a": "type:total_amount", "b": "range:total_amount;staff"}
    assert amounts(target) == {"c": None}


def test_mandatory_rule_cannot_be_disabled(spark, target):
    with pytest.raises(ValueError, match="mandatory"):
        load(
            deliveries(spark, order(None)),
            replace(target, rules={"null:order_id": "false"}),
        )


def test_retrying_interrupted_load_is_idempotent(spark, tmp_path):
    raw_df = deliveries(spark, order("a"), order(None), order(None))
    load_id = LoadId("feed", 1)
    with pytest.raises(Stopped):
        load(
            raw_df,
            create_target(spark, tmp_path, audit=stop, mode=WriteMode.APPEND),
            load_id,
        )
    target = create_target(spark, tmp_path, mode=WriteMode.APPEND)
    assert load(raw_df, target, load_id).version.number == 1
    assert load(raw_df, target, load_id).version is None
    assert (target.table.read().count(), target.rejects.read().count()) == (1, 2)


def test_batch_is_appended_once_regardless_of_arrival_order(spark, target):
    append_batches(deliveries(spark, order("a", batch=2)), target)
    append_batches(deliveries(spark, order("a", batch=1), order("a", batch=2)), target)
    assert collect_multiset(target.table.read(), "batch_no") == {(1,): 1, (2,): 1}


def test_backfill_applies_date_range_after_deduplication(spark, target):
    load(
        deliveries(spark, order("moved in", day=20), order("moved out", day=5)), target
    )
    rows = [
        order("moved in", 5, "1"),
        order("moved out", 5, "2"),
        order("moved out", 20, "3", batch=2),
    ]
    backfill(deliveries(spark, *rows), target, date(2024, 3, 5), date(2024, 3, 6))
    assert amounts(target) == {"moved in": 1, "moved out": 10}


def test_recover_rejects_is_idempotent(spark, target):
    nonstandard_ts = "2024-03-01 10:00:00"
    load(
        deliveries(
            spark,
            order("a"),
            order("a", 1, "1", time=nonstandard_ts),
            order("b", 1, "2", time=nonstandard_ts),
        ),
        target,
    )
    assert collect_multiset(recover_rejects(target), "order_id") == {("b",): 1}
    assert recover_rejects(target).isEmpty()
    assert amounts(target) == {"a": 10, "b": 2}


def test_quality_gate_quarantines_all_rows_of_bad_file(spark, tmp_path, target):
    good_file_rows = [order(key, file="good.csv") for key in ("a", "b", "c", "d", None)]
    bad_file_rows = [
        order(key, amount="99", batch=2, file="bad.csv") for key in ("a", None)
    ]
    quarantine = RejectStore(spark, str(tmp_path / "quarantine"), ORDERS)
    gate = FileQualityGate(quarantine)
    raw_df = deliveries(spark, *good_file_rows, *bad_file_rows)
    assert lookup(gate.assess(raw_df, target), "source_file", "held") == {
        "good.csv": False,
        "bad.csv": True,
    }
    gate.load(raw_df, target)
    assert amounts(target) == dict.fromkeys("abcd", 10)
    assert collect_multiset(
        quarantine.read(), *ORDERS.delivery_schema.names
    ) == Counter(bad_file_rows)
    assert collect_multiset(target.rejects.read(), "source_file") == {("good.csv",): 1}


def test_diff_versions_excludes_copied_and_resent_rows(spark, target):
    before = load(
        deliveries(spark, order("copied"), order("resent"), order("corrected")), target
    ).version
    after = load(
        deliveries(spark, order("resent"), order("corrected", amount="2")), target
    ).version
    changes = collect_multiset(
        diff_versions(target.table, before, after), "change", "order_id", "total_amount"
    )
    assert changes == {("removed", "corrected", 10): 1, ("added", "corrected", 2): 1}


def test_summary_refresh_applies_changes_from_multiple_versions(
    spark, tmp_path, target
):
    daily_summary = build_revenue_summary(
        target.table,
        Table(spark, str(tmp_path / "daily")),
        day=dayofmonth("order_date"),
    )
    load(deliveries(spark, order("a", 1), order("b", 2)), target)
    daily_summary.refresh()
    load(deliveries(spark, order("a", 2, "5")), target)
    load(deliveries(spark, order("c", 3, None)), target)
    daily_summary.refresh()
    assert collect_multiset(daily_summary.read()) == {(2, 2, 15): 1, (3, 1, 0): 1}
    assert daily_summary.refresh() is None


def test_later_batches_extend_product_history(spark, tmp_path):
    history = Table(spark, str(tmp_path))
    rows = [
        ("p", "1", None, name, "a.csv", batch)
        for batch, name in enumerate(["tea", "Tea", "Tea", "tea"], start=1)
    ]
    for batch_rows in (rows[:2], rows[1:], rows[:2]):
        extend_product_history(
            history, deliveries(spark, *batch_rows, dataset=PRODUCTS)
        )
    versions = lookup(
        history.read(),
        "version_no",
        "struct(product_name, from_batch, to_batch, is_current)",
    )
    assert versions == {
        1: ("tea", 1, 2, False),
        2: ("Tea", 2, 4, False),
        3: ("tea", 4, None, True),
    }


@pytest.mark.parametrize("mode", [WriteMode.MERGE, WriteMode.MERGE_LATEST])
def test_batch_counters_and_size_are_computed_in_single_pass(
    spark, target, monkeypatch, mode
):
    target = replace(target, mode=mode)
    raw_df = deliveries(spark, order("b"), order("b"), order(None))
    batch_scans = []
    load(deliveries(spark, order("a")), target)

    def spy_on(action):
        def wrapper(self):
            plan = self._jdf.queryExecution().analyzed().toString()
            batch_scans.append(f"{dedup.COPIES}#" in plan and "moves#" not in plan)
            return action(self)

        return wrapper

    for name in ("collect", "count"):
        monkeypatch.setattr(type(raw_df), name, spy_on(getattr(type(raw_df), name)))
    assert load(raw_df, target).counts["rows_kept"] == 1
    assert sum(batch_scans) == 1


@pytest.mark.parametrize(
    "refine", [None, lambda deduped_df: deduped_df.filter("order_id != 'left out'")]
)
def test_broadcast_size_estimate_includes_only_merged_keys(
    spark, target, monkeypatch, refine
):
    load(deliveries(spark, order("a")), target)
    sizes = []
    monkeypatch.setattr(
        upsert,
        "fits_broadcast",
        lambda size: sizes.append(size) or fits_broadcast(size),
    )
    rows = [
        order("a"),
        order("a"),
        order("left out"),
        order(None),
        order(""),
        order("rejected", user=None),
    ]
    counts = load(deliveries(spark, *rows), replace(target, refine=refine)).counts
    assert (
        sizes[0]
        == target.table.read().agg(estimate_broadcast_bytes(["order_id"])).first()[0]
    )
    expected = {
        "rows_read": 6,
        "rows_rejected": 3,
        "rows_valid": 3,
        "rows_kept": 2,
        "duplicates_removed": 1,
    }
    assert counts == {**expected, "rows_matched": 1, "rows_moved": 0}
    assert load(deliveries(spark), target).counts == dict.fromkeys(counts, 0)


def test_duplicate_keys_are_broadcast_once_and_interrupted_load_cleans_up_checkpoints(
    spark, tmp_path, monkeypatch
):
    original_condense_repeats = dedup.condense_repeats
    broadcast_counts = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def record_broadcasts(*args):
        result_df = original_condense_repeats(*args)
        result_df.collect()
        broadcast_counts.extend(get_broadcast_row_counts(result_df))
        return original_condense_repeats(*args)

    monkeypatch.setattr(dedup, "condense_repeats", record_broadcasts)
    checkpoints_before = set(checkpoint_dir.iterdir())
    with pytest.raises(Stopped):
        load(
            deliveries(spark, order("a"), order("a"), order("b")),
            create_target(spark, tmp_path, audit=stop),
        )
    assert (broadcast_counts, set(checkpoint_dir.iterdir())) == (
        [1],
        checkpoints_before,
    )
