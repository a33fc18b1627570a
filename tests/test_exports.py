"""Test that staging raw rows as one file per source file avoids unnecessary sorts and shuffles."""

import pytest
from pyspark.sql.functions import lit

from quayside.datasets import ORDERS, SHOP_DATASETS
from quayside.replay.exports import StagedExports
from quayside.replay.sandbox import Sandbox
from quayside.sources.deliveries import read_exports, read_relayed
from tests.support import (
    collect_multiset,
    deliveries,
    order,
    settings,
    get_shuffle_write_bytes,
)


@pytest.fixture
def lake(spark, tmp_path):
    """Yield a sandbox with orders from ten source files, with automatic broadcast joins disabled."""
    orders = [order(str(key), file=f"{key % 10}.csv") for key in range(500)]
    for dataset in SHOP_DATASETS:
        raw_df = deliveries(
            spark, *(orders if dataset is ORDERS else []), dataset=dataset
        )
        raw_df.write.parquet(str(tmp_path / f"raw_{dataset.name}.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Sandbox(spark, str(tmp_path))


def find_plans_containing(spark, text):
    """Return the physical plans of recent SQL executions that contain ``text``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    return [plan for plan in plans if text in plan]


def test_writes_one_file_per_source_file_without_sorting(spark, lake):
    StagedExports(lake, plain=False).land()
    (plan,) = find_plans_containing(spark, lake.outbox("orders").folder)
    assert ") Sort" not in plan
    landed_df = read_relayed(spark, [lake.outbox("orders").landing], ORDERS, 0)
    assert len(landed_df.inputFiles()) == 10 and collect_multiset(
        landed_df
    ) == collect_multiset(lake.raw("orders"))


def test_restores_original_paths_without_shuffle(spark, lake):
    exports = StagedExports(lake, plain=True)
    exports.land(1)
    landed_df = read_exports(
        spark, [lake.outbox("orders").landing], ORDERS, 1
    ).withColumn("dataset", lit("orders"))
    restored_df = exports.with_original_paths(landed_df, "source_file").drop("dataset")
    assert collect_multiset(restored_df) == collect_multiset(lake.raw("orders"))
    assert get_shuffle_write_bytes(restored_df) == 0
