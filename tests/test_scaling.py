"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, md5, when, xxhash64

from quayside import session
from quayside.analytics import sales
from quayside.datasets import ORDERS
from quayside.operators import bitsets, dedup
from quayside.operators.dedup import condense, get_deduplicated_rows
from quayside.operators.graphs import connected_components
from quayside.operators.joins import skew_join
from quayside.operators.validation import validate_deliveries
from quayside.plans.load import load
from quayside.replay.outbox import build_relay_writer
from quayside.session import (
    get_shuffle_partitions,
    create_stateful_session,
    tune_session,
)
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sources.deliveries import read_relayed
from quayside.sources.tables import read_table
from quayside.storage import scratch
from tests.support import (
    collect_multiset,
    deliveries,
    create_df,
    lookup,
    order,
    get_physical_plan,
    settings,
    get_shuffle_write_bytes,
    create_target,
)

# Thresholds that make Spark plan a few thousand rows the way a cluster would plan billions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).select(
            key.alias("key"), md5(col("id").cast("string")).alias("text")
        )


def test_load_reads_each_input_row_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = deliveries(spark, order("a"), order("b"), order(None)).coalesce(1)
    target = create_target(spark, tmp_path)
    load(deliveries(spark, order("a")), target)
    load(df.mapInArrow(count_rows, df.schema), target)
    assert rows_read.value == 3


def test_task_retries_and_cache_loss_do_not_affect_rows_or_counts(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("stands in for a lost executor")

    def clear_cache(valid_df):
        spark.catalog.clearCache()
        return valid_df

    df = deliveries(
        spark, order("a", amount="1"), order("a", amount="2"), order(None), order(None)
    ).coalesce(2)
    target = create_target(spark, tmp_path, refine=clear_cache)
    counts = load(df.mapInArrow(fail_at_end_of_first_attempt, df.schema), target).counts
    assert (
        counts["rows_read"],
        counts["rows_rejected"],
        target.rejects.read().count(),
    ) == (4, 2, 2)
    assert lookup(target.table.read(), "order_id", "total_amount") == {"a": 1}


def test_dedup_partially_aggregates_before_single_shuffle(spark, samples):
    orders_df = read_table(spark, str(samples / "sf0.001"), "raw_orders")
    plan = get_physical_plan(
        condense(validate_deliveries(orders_df, ORDERS), ORDERS, [ORDERS.key])
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert plan.index("partial_min") < plan.index(") Exchange")
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_physical_plan(get_deduplicated_rows(orders_df, ORDERS)),
    )


def test_load_aggregates_only_rejects_and_duplicate_keys(spark, tmp_path, monkeypatch):
    shuffled_keys = []

    def condense_spy(df, *args):
        shuffled_keys.append(collect_multiset(df, "order_id"))
        return condense(df, *args)

    monkeypatch.setattr(dedup, "condense", condense_spy)
    target = create_target(spark, tmp_path)
    load(
        deliveries(
            spark,
            order("a", amount="1"),
            order("a", amount="2", batch=2),
            order("b"),
            order(None),
        ),
        target,
    )
    assert shuffled_keys == [{("a",): 2, (None,): 1}]
    assert lookup(target.table.read(), "order_id", "total_amount") == {"a": 2, "b": 10}


def test_hash_collisions_do_not_change_dedup_result(spark, monkeypatch):
    monkeypatch.setattr(dedup, "REPEAT_HASH_BITS", 1)
    rows = [
        *[order(str(key)) for key in range(20)],
        order("7", batch=2),
        order(None),
        order(None),
    ]
    validated_df = validate_deliveries(deliveries(spark, *rows).coalesce(1), ORDERS)
    deduplicated_df = dedup.condense_repeats(
        validated_df,
        ORDERS,
        [ORDERS.key],
        dedup.build_duplicate_key_bitset(validated_df, [ORDERS.key]),
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        condense(validated_df, ORDERS, [ORDERS.key])
    )


def test_load_exceeding_short_hash_space_shuffles_few_unique_keys(
    spark, tmp_path, monkeypatch
):
    shuffled_counts = []

    def condense_spy(df, *args):
        shuffled_counts.append(df.count())
        return condense(df, *args)

    monkeypatch.setattr(dedup, "REPEAT_HASH_BITS", 5)
    monkeypatch.setattr(dedup, "condense", condense_spy)
    df = deliveries(spark, *[order(str(key % 1900)) for key in range(2000)])
    counts = load(df, create_target(spark, tmp_path)).counts
    assert (counts["rows_kept"], counts["duplicates_removed"]) == (1900, 100)
    assert 200 <= shuffled_counts[0] < 250


def test_bitset_membership_is_exact_at_word_and_block_boundaries(spark):
    members = {("a", number) for number in (0, 63, 64, 4095, 4096, 2**40)} | {("b", 1)}
    probes = {
        (group, number + offset)
        for _, number in members
        for group in "abc"
        for offset in (0, 1, 32, 64, 4096)
    }
    bitsets_df = bitsets.build_bitsets(
        create_df(spark, members, "file string, n bigint"), col("n"), "file"
    )
    result_df = bitsets.with_membership(
        create_df(spark, probes, "file string, n bigint"),
        "is_in",
        bitsets_df,
        col("n"),
        "file",
    )
    assert collect_multiset(result_df) == {
        (*pair, pair in members): 1 for pair in probes
    }


def test_relay_files_are_compressed_and_round_trip(spark, tmp_path):
    df = deliveries(
        spark, *[order(str(key), user=' "a",\r\nb') for key in range(1000)]
    ).coalesce(1)
    build_relay_writer(df).save(str(tmp_path / "landing"))
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("landing/part-*")) < 10 * 1000
    )
    assert collect_multiset(
        read_relayed(spark, [str(tmp_path / "landing")], ORDERS, 0)
    ) == collect_multiset(df)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    joined_df = (
        skew_join(skewed, skewed.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_join_adds_little_shuffle_overhead(spark):
    keys_df = spark.range(0, 30_000, 1, 2).selectExpr("string(id) AS key")
    plain_join_df = keys_df.join(keys_df, "key")
    skew_join_df = skew_join(keys_df, keys_df, "key")
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_multiset(skew_join_df) == collect_multiset(plain_join_df)
    assert get_shuffle_write_bytes(skew_join_df) < 1.5 * get_shuffle_write_bytes(
        plain_join_df
    )


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path, skewed):
    day = date_from_unix_date(
        when(col("key") == 0, 0).otherwise(1 + col("key") % 100).cast("int")
    )
    paths = writes.publish(
        Table(spark, str(tmp_path), "day"), skewed.withColumn("day", day)
    ).inputFiles()
    assert sum("1970-01-01" in path for path in paths) > 3
    assert len(paths) < 2 * 100


def test_filter_on_catalog_table_prunes_partitions(spark, tmp_path):
    df = spark.range(3).select(
        "id", date_from_unix_date(col("id").cast("int")).alias("day")
    )
    writes.publish(Table(spark, str(tmp_path), "day", name="testdb.pruned"), df)
    (pruned_file,) = tmp_path.glob("data/*/day=1970-01-01/*.parquet")
    pruned_file.write_text("corrupted on purpose, so that opening it fails")
    assert (
        spark.sql(
            "SELECT sum(id) FROM testdb.pruned WHERE day > DATE '1970-01-01'"
        ).first()[0]
        == 3
    )


def test_report_prunes_unused_columns(spark, samples):
    plan = get_physical_plan(
        sales.compute_revenue_trend(
            read_table(spark, str(samples / "sf0.001"), "lake_orders")
        )
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<user_id:string,total_amount:decimal(10,2),order_date:date>"
    ]


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert (
        connected_components(
            spark.range(8).selectExpr("id AS a", "id + 1 AS b")
        ).count()
        == 8
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_cluster_session_skips_local_settings_and_state_partition_cap(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        stateful_session = create_stateful_session(spark)
    assert get_shuffle_partitions(stateful_session) == 20_000
    assert not any(
        stateful_session.conf.get(key, None) for key in session.LOCAL_SETTINGS
    )


def test_local_session_uses_at_most_one_state_store_per_core(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert (
            get_shuffle_partitions(create_stateful_session(spark))
            == spark.sparkContext.defaultParallelism
        )
        assert get_shuffle_partitions(tune_session(spark)) == 20_000


def test_scan_uses_small_partitions_even_with_few_cores(spark, tmp_path):
    hash_cols = [xxhash64("id", lit(seed)).alias(f"value_{seed}") for seed in range(5)]
    spark.range(0, 1_000_000, 1, 8).select(*hash_cols).write.parquet(
        str(tmp_path / "forty_megabytes")
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            spark.read.parquet(str(tmp_path / "forty_megabytes")).rdd.getNumPartitions()
            >= 3
        )


def test_stateful_micro_batches_are_materialized_with_zstd(spark):
    materialized_df = scratch.materialize(
        create_stateful_session(spark).range(3), spark
    )
    assert materialized_df.count() == 3 and all(
        path.endswith(".zstd.parquet") for path in materialized_df.inputFiles()
    )
