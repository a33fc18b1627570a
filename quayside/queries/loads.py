"""Initial loads, merges, appends and full refreshes, each from source files to the published table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, substring_index

from quayside.datasets import BATCH, SHOP_DATASETS, SHOP_NAMES, SOURCE_FILE
from quayside.functions.aggregates import money_sum
from quayside.operators.joins import combine_counts, union_all
from quayside.operators.validation import FAILED_RULES
from quayside.plans.batches import append_batches, get_latest_batch
from quayside.plans.lineage import with_lineage_columns
from quayside.plans.load import WriteMode, create_table, load
from quayside.plans.run_all import (
    COUNTERS,
    MIXED_MODES,
    build_lake_jobs,
    raise_if_failed,
    read_step_outcomes,
    run_all,
)
from quayside.quality.values import SHOP_BOUNDS
from quayside.replay.exports import StagedExports
from quayside.replay.outbox import GZIPPED_ENDING
from quayside.replay.sandbox import Sandbox
from quayside.sources.deliveries import read_relayed
from quayside.storage.log import RecordLog

_RUN_HISTORY_SCHEMA = (
    "batch_no int, rows_read bigint, rows_rejected bigint, duplicates_removed bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_moved bigint, table_rows bigint, table_amount decimal(20,2)"
)

_RULE_KINDS = {
    "rejected_required": ["null", "invalid"],
    "rejected_type": ["type"],
    "rejected_range": ["range"],
}


def _run_initial_load(
    spark: SparkSession, data_dir: str, dataset_type: str
) -> DataFrame:
    lake = Sandbox(spark, data_dir)
    lake.deliver(dataset_type)
    lake.run(dataset_type)
    return lake.published(dataset_type)


def _merge(spark: SparkSession, data_dir: str, dataset_type: str) -> DataFrame:
    lake = Sandbox(spark, data_dir)
    lake.seed_and_deliver(dataset_type)
    lake.run(dataset_type)
    return lake.published(dataset_type)


def _run_full_pipeline(
    spark: SparkSession, data_dir: str, modes: Mapping[str, WriteMode] | None = None
) -> DataFrame:
    lake = Sandbox(spark, data_dir)
    lake.seed_and_deliver(*SHOP_NAMES)
    outcomes_path = f"{lake.root}/outcomes"
    run_all(
        spark,
        build_lake_jobs(lake.root, modes, ending=GZIPPED_ENDING, reader=read_relayed),
        outcomes_path,
    )
    return read_step_outcomes(spark, outcomes_path).join(lake.table_sizes(), "dataset")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order deliveries into a new table, partitioned by day and registered as ``ordersdb.orders``.

    Rows without an order, a user or an exactly written time go to the reject store, and the files are archived once the
    table is committed. Returns the table: for each ``order_id``, its row from the latest batch.
    """
    return _run_initial_load(spark, data_dir, "orders")


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all item files into a new table, parsing timestamps, positions and flags leniently.

    Rows without an item ID, an order ID or a parseable timestamp are rejected. Returns the table, one row per
    ``order_item_id``. ``order_date`` is the date as written in the source, even if the offset gives another UTC date.
    """
    return _run_initial_load(spark, data_dir, "order_items")


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalogue files into a new table, keeping the latest row for each product.

    Only rows without a ``product_id`` are rejected, and strings are stored unchanged. Returns the table.
    """
    return _run_initial_load(spark, data_dir, "products")


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders into the published table. An update may move an order to another date partition.

    An incoming order fully replaces the existing row, including with nulls. No rows are deleted. Returns the table.
    """
    return _merge(spark, data_dir, "orders")


def merge_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected items into the published table.

    Items with an unknown order or product are not rejected, since the feeds arrive independently. Returns the table.
    """
    return _merge(spark, data_dir, "order_items")


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue files into the published table. Products missing from the source are retained.

    Returns the table, one row per ``product_id``.
    """
    return _merge(spark, data_dir, "products")


def merge_orders_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the v2 order export, evolving the table schema to add channel, coupon and shipping columns.

    Returns the table. Orders absent from the v2 export have nulls in the new columns.
    """
    return _merge(spark, data_dir, "orders_v2")


def append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of items in a separate run, leaving existing rows unchanged.

    Returns the table. A key appears once per ``batch_no`` that contained it; pre-existing rows have no batch number.
    """
    lake = Sandbox(spark, data_dir)
    lake.seed("order_items")
    append_batches(lake.raw("order_items"), lake.target("order_items"))
    return lake.published("order_items", with_batch=True)


def refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published catalogue with the latest batch.

    Returns the table. Products missing from that batch are removed; ``product_refresh_diff`` previews the changes.
    """
    lake = Sandbox(spark, data_dir)
    lake.seed("products")
    load(
        get_latest_batch(lake.raw("products")),
        lake.target("products", mode=WriteMode.OVERWRITE),
    )
    return lake.published("products")


def enrich_source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with lineage columns: the ingestion timestamp and the source file's path, bucket and name.

    Returns the source columns for each stored order, so that a suspect row can be traced to its file.
    """
    lake = Sandbox(spark, data_dir)
    target = lake.target("orders", refine=with_lineage_columns)
    load(lake.raw("orders"), target)
    return target.table.read().select(
        "order_id", "source_path", "source_bucket", "source_file_name"
    )


def successive_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job once per batch, recording each run's metrics and the resulting control totals.

    Returns one row per run. Every input row is rejected, dropped as a duplicate, inserted or applied as an update;
    ``rows_moved`` counts updates that changed an order's date.
    """
    lake = Sandbox(spark, data_dir)
    table, outbox = lake.seed_and_hold("orders")
    history = RecordLog(spark, f"{lake.root}/history")
    for batch_no in outbox.parts():
        outbox.land(batch_no)
        counts = lake.run("orders").counts
        totals_df = table.read().agg(
            count("*").alias("table_rows"),
            money_sum("total_amount").alias("table_amount"),
        )
        rows_updated = counts["rows_matched"]
        merge_counts = {
            "rows_inserted": counts["rows_kept"] - rows_updated,
            "rows_updated": rows_updated,
        }
        history.append(
            {BATCH: batch_no, **counts, **merge_counts, **totals_df.first().asDict()}
        )
    return history.read(_RUN_HISTORY_SCHEMA).drop("number")


def run_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders, items and products sequentially with the shared ingestion job, and report each step's counters.

    Returns one row per dataset, with its recorded outcome and final table row count.
    """
    return _run_full_pipeline(spark, data_dir).select(
        "step", "dataset", "status", *COUNTERS, "table_rows"
    )


def run_all_mixed_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with a write mode per dataset: merge orders, append items and overwrite products.

    Returns one row per dataset with its mode, counters and final table row count. Only the latest
    catalogue is kept, as in ``refresh_products``.
    """
    steps_df = _run_full_pipeline(spark, data_dir, MIXED_MODES)
    return steps_df.select(
        "step",
        "dataset",
        "mode",
        "rows_read",
        "rows_rejected",
        "rows_kept",
        "table_rows",
    )


def run_all_on_plain_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land plain CSV exports batch by batch, running the full pipeline with default settings after each batch.

    Returns the union of the three tables, one row per ``dataset`` and ``record_key``, with its source file.
    """
    lake = Sandbox(spark, data_dir)
    exports = StagedExports(lake, plain=True)
    table_dfs = []
    for batch_no in exports.batches():
        exports.land(batch_no)
        raise_if_failed(
            run_all(
                spark,
                build_lake_jobs(lake.root, ending=GZIPPED_ENDING),
                f"{lake.root}/outcomes",
            )
        )
    for dataset in SHOP_DATASETS:
        create_table(lake.target(dataset.name))
        key_cols = lit(dataset.name).alias("dataset"), col(dataset.key).alias(
            "record_key"
        )
        table_dfs.append(lake.published(dataset.name).select(*key_cols, "*"))
    combined_df = union_all(table_dfs).drop("order_item_id")
    return exports.with_original_paths(
        combined_df.select(*combined_df.drop(SOURCE_FILE).columns, SOURCE_FILE),
        SOURCE_FILE,
    )


def enforce_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with type and range checks enforced, rejecting any row that fails a check.

    Returns one row per dataset and file, with counts of rows read, rejected (by first failed rule) and finally stored.
    """
    lake = Sandbox(spark, data_dir)
    lake.seed_and_deliver(*SHOP_NAMES)
    jobs = [
        lake.job(
            name,
            check_types=True,
            bounds=SHOP_BOUNDS.get(name, ()),
            ledger_path=lake.ledger(name).path,
        )
        for name in SHOP_NAMES
    ]
    raise_if_failed(run_all(spark, jobs, f"{lake.root}/outcomes"))

    rule_kind = substring_index(FAILED_RULES, ":", 1)
    reject_conditions = {
        name: rule_kind.isin(kinds) for name, kinds in _RULE_KINDS.items()
    }
    rejects_df = union_all(
        lake.target(name).rejects.read().withColumn("dataset", lit(name))
        for name in SHOP_NAMES
    )
    reject_counts_df = rejects_df.groupBy("dataset", "source_file").agg(
        *[count_if(reject_conditions[name]).alias(name) for name in reject_conditions]
    )
    report_df = combine_counts(
        [lake.file_counts(), reject_counts_df], "dataset", "source_file"
    )
    return report_df.select(
        "dataset", "source_file", "rows_read", *reject_conditions, "rows_stored"
    )
