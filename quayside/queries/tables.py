"""Queries on the published tables: catalog access, maintenance, change tracking and integrity checks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from quayside.analytics.sales import DEPARTMENT_SALES_SQL
from quayside.datasets import (
    BATCH,
    INGESTED_AT,
    ORDERS,
    PRODUCTS,
    SHOP_DATASETS,
    SHOP_NAMES,
    SOURCE_FILE,
)
from quayside.functions.aggregates import money_sum
from quayside.operators.dedup import get_deduplicated_rows
from quayside.operators.joins import combine_counts, union_all
from quayside.plans import changes, maintenance
from quayside.plans.batches import split_by_batch, get_latest_batch
from quayside.plans.erasure import erase
from quayside.plans.lineage import count_rows_by_file
from quayside.plans.load import LoadTarget, load
from quayside.plans.summaries import build_revenue_summary
from quayside.quality import integrity
from quayside.replay.sandbox import Sandbox
from quayside.session import run_concurrently
from quayside.sinks.writes import publish
from quayside.sources.tables import read_table, read_tables
from quayside.storage.scratch import materialize

REPORT_FIRST_DAY = date(2024, 2, 1)
REPORT_LAST_DAY = date(2024, 2, 29)
ACTIVE_SINCE = date(2024, 2, 5)


def _merge_all(
    lake: Sandbox, dataset_names: Sequence[str] = SHOP_NAMES
) -> list[LoadTarget]:
    """Register the published tables in the catalog, then merge all deliveries into them."""

    def merge_dataset(name: str) -> LoadTarget:
        lake.seed(name)
        target = lake.job(name).target(lake.spark)
        target.table.register()
        load(lake.raw(name), target)
        return target

    return run_concurrently(
        lake.spark, *[partial(merge_dataset, name) for name in dataset_names]
    )


def query_registered_tables(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_FIRST_DAY,
    last_day: date = REPORT_LAST_DAY,
) -> DataFrame:
    """Merge all three datasets, then query the catalog tables for daily sales by department over a date range.

    Returns one row per order date and department. Items with unknown products are grouped under a null department.
    """
    _merge_all(Sandbox(spark, data_dir))
    return spark.sql(
        DEPARTMENT_SALES_SQL, args={"first_day": first_day, "last_day": last_day}
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three datasets, then find items that reference a missing order or product.

    An ``order_status`` of ``rejected`` means that the order was delivered but failed validation.
    """
    orders, items, products = _merge_all(Sandbox(spark, data_dir))
    return integrity.find_orphan_items(
        items.table.read(),
        orders.table.read(),
        products.table.read(),
        orders.rejects.read(),
    )


def audit_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published rows that have a missing, padded or duplicate key, or are in the wrong date partition.

    Returns one row per table and check, including checks with no failures.
    """
    return union_all(
        integrity.audit_table(
            read_table(spark, data_dir, f"lake_{dataset.name}"), dataset
        )
        for dataset in SHOP_DATASETS
    )


def order_item_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published orders with no items, an incomplete cart, or items with a mismatched user or timestamp.

    Returns one row per affected order. A cart is complete if its positions run from 1 to its item count.
    """
    return integrity.find_order_mismatches(
        *read_tables(spark, data_dir, "lake_orders", "lake_order_items")
    )


def check_prior_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source-provided ``days_since_prior_order`` against each user's published orders.

    Returns one row per order and reported value that differs from the actual days since the user's previous order.
    """
    return integrity.find_order_gap_mismatches(
        *read_tables(spark, data_dir, "lake_orders", "lake_order_items")
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date partitions of the order and item tables with their size, sources and freshness.

    Returns one row per table and date. Rows with a null date form a separate partition.
    """
    lake = Sandbox(spark, data_dir)

    def build_inventory(name: str) -> DataFrame:
        return maintenance.get_partition_stats(lake.seed(name)).select(
            lit(name).alias("dataset"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            partial(build_inventory, "orders"),
            partial(build_inventory, "order_items"),
        )
    )


def compact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an items table that has separate data files per source file, and report the result by partition.

    Returns one row per date, with file counts before and after, and control totals from the compacted table.
    """
    lake = Sandbox(spark, data_dir)
    table = lake.seed_by_source_file("order_items")
    version_before = table.latest()
    version_after = maintenance.compact(table)
    control_totals = (
        table.read(version_after)
        .groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct(SOURCE_FILE).alias("source_files"),
            F.max(INGESTED_AT).alias("last_loaded"),
        )
    )
    file_counts = [
        table.data_files(version)
        .groupBy(col("day").alias("order_date"))
        .agg(count("*").alias(name))
        for name, version in (
            ("files_before", version_before),
            ("files_after", version_after),
        )
    ]
    report = union_all([control_totals, *file_counts])
    return report.groupBy("order_date").agg(
        *[F.max(name).alias(name) for name in report.columns[1:]]
    )


def expire_order_versions(
    spark: SparkSession, data_dir: str, keep_versions: int = 3
) -> DataFrame:
    """Merge orders batch by batch, delete files used only by expired versions, and read the retained versions.

    Returns one row per retained version and date. ``version_no`` is the number of loads included in the version.
    """
    lake = Sandbox(spark, data_dir)
    table = lake.seed("orders")
    for deliveries in split_by_batch(lake.raw("orders")).values():
        load(deliveries, lake.target("orders"))
    maintenance.expire_versions(table, keep_versions)
    retained_versions = map(
        table.version, range(table.first_kept(), table.latest().number + 1)
    )
    snapshots_df = union_all(
        table.read(version).withColumn("version_no", lit(version.number - 1))
        for version in retained_versions
    )
    return snapshots_df.groupBy("version_no", "order_date").agg(
        count("*").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
        count_distinct(SOURCE_FILE).alias("source_files"),
    )


def erase_users(
    spark: SparkSession, data_dir: str, active_since: date = ACTIVE_SINCE
) -> DataFrame:
    """Merge orders and items, then erase users with no orders since ``active_since`` from tables, history and rejects.

    Returns one row per store and source file, with erased and remaining row counts.
    """
    orders, items = targets = _merge_all(
        Sandbox(spark, data_dir), ["orders", "order_items"]
    )

    def count_current_rows(count_col: str) -> DataFrame:
        stores = {target.dataset.name: target.table for target in targets}
        stores |= {
            f"rejected_{target.dataset.name}": target.rejects for target in targets
        }
        return union_all(
            count_rows_by_file(stores[store].read(), count_col).withColumn(
                "store", lit(store)
            )
            for store in stores
        )

    counts_before = materialize(count_current_rows("rows_before"))
    last_order_dates = (
        orders.table.read()
        .groupBy("user_id")
        .agg(F.max("order_date").alias("last_day"))
    )
    erase(last_order_dates.filter(col("last_day") < active_since), orders, items)
    counts = combine_counts(
        [counts_before, count_current_rows("rows_left")], "store", "source_file"
    )
    return counts.selectExpr(
        "store", "source_file", "rows_before - rows_left AS rows_erased", "rows_left"
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log showing how merging the deliveries affects each order, with old and new values.

    Returns one row per delivered order, classified as ``insert``, ``update`` (with ``changed_columns``) or ``same``.
    """
    deliveries, existing_df = read_tables(spark, data_dir, "raw_orders", "lake_orders")
    change_log = changes.build_order_change_log(
        existing_df, get_deduplicated_rows(deliveries, ORDERS)
    )
    return publish(Sandbox(spark, data_dir).table("order_changes"), change_log)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of product names and departments that later batches can extend.

    Returns one row per product version, valid from ``from_batch`` until ``to_batch``. A version stays open when its
    product is missing from a batch.
    """
    lake = Sandbox(spark, data_dir)
    history = lake.table("product_history")
    changes.extend_product_history(history, lake.raw("products"))
    return history.read()


def product_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full refresh: the products it would add, change or remove, and the stored items that reference them.

    Returns one row per affected product. A removal with many ``stored_items`` suggests an incomplete catalogue.
    """
    deliveries, existing_df, items = read_tables(
        spark, data_dir, "raw_products", "lake_products", "lake_order_items"
    )
    return changes.diff_catalogue(
        existing_df,
        get_deduplicated_rows(get_latest_batch(deliveries), PRODUCTS),
        items,
    )


def maintain_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders batch by batch, incrementally refresh a daily summary, and return the dates each batch changed.

    Returns one row per batch and changed date, with new totals and deltas. Changing an order's date affects both dates.
    """
    lake = Sandbox(spark, data_dir)
    orders = lake.seed("orders", keeps_changes=True)
    summary = build_revenue_summary(
        orders, lake.table("daily_revenue"), order_date=col("order_date")
    )
    target = lake.target("orders", table=orders)
    versions = {}
    merged_batch = None
    for batch, deliveries in split_by_batch(lake.raw("orders")).items():
        # Versions are immutable, so the summary can be refreshed for one batch while the next is being merged.
        refresh_summary = partial(summary.refresh, summary.source.latest())
        versions[merged_batch], _ = run_concurrently(
            spark, refresh_summary, partial(load, deliveries, target)
        )
        merged_batch = batch
    versions[merged_batch] = summary.refresh()
    snapshots_df = union_all(
        summary.totals.read(version).withColumn(BATCH, lit(batch).cast("int"))
        for batch, version in versions.items()
    )
    return (
        snapshots_df.withColumnRenamed("order_count_change", "count_change")
        .filter("batch_no IS NOT NULL AND (count_change != 0 OR revenue_change != 0)")
        .select(
            BATCH,
            "order_date",
            "order_count",
            "revenue",
            "count_change",
            "revenue_change",
        )
    )
