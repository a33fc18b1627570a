"""Data quality queries on deliveries: rejected rows, optional checks, profiling and metrics."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.datasets import (
    BATCH,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_DATASETS,
    SOURCE_FILE,
    Dataset,
    get_dataset,
)
from quayside.operators.joins import union_all
from quayside.operators.validation import (
    FAILED_RULES,
    Bounds,
    Rules,
    validate_deliveries,
    convert,
    with_failed_rules,
    is_valid,
    build_range_rules,
    build_type_rules,
    get_valid_rows,
)
from quayside.plans.load import load
from quayside.quality import loads, values
from quayside.replay.sandbox import Sandbox
from quayside.session import run_concurrently
from quayside.sinks.rejects import REASON
from quayside.sinks.writes import publish
from quayside.sources.tables import read_table

# Additional order rules, mapping each rule name to its SQL failure condition.
ORDER_RULES = {
    "no_user": "user_id IS NULL",
    "amount_not_positive": "total_amount <= 0",
    "padded_key": "startswith(order_id, ' ') OR endswith(order_id, ' ')",
    "date_differs": "delivered.date_str <> cast(order_date AS string)",
}


def _round_trip_rejects(
    lake: Sandbox, dataset: Dataset, flagged_df: DataFrame
) -> DataFrame:
    """Write rows that failed a rule to the reject store and read them back."""
    reject_store = lake.target(dataset.name).rejects
    reject_store.add(flagged_df)
    return reject_store.read().withColumn(BATCH, col(BATCH).cast("int"))


def _union_dataset_reports(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    report: Callable[[Dataset], DataFrame],
) -> DataFrame:
    return union_all(
        run_concurrently(spark, *[partial(report, dataset) for dataset in datasets])
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected order rows and return them with typed columns, the raw timestamp and the failed rules.

    Duplicates are retained so that rejected and valid row counts add up to the input count.
    """
    lake = Sandbox(spark, data_dir)
    return _round_trip_rejects(
        lake, ORDERS, validate_deliveries(lake.raw("orders"), ORDERS)
    ).select(
        *[column.converted for column in ORDERS.columns],
        "order_timestamp_str",
        col("source_file").alias(SOURCE_FILE),
        BATCH,
        REASON,
        FAILED_RULES,
    )


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected item rows in their raw form so that they can be corrected and resubmitted.

    Returns the quarantined rows, including duplicates, each with the names of its ``failed_rules``.
    """
    lake = Sandbox(spark, data_dir)
    rejected_df = _round_trip_rejects(
        lake, ORDER_ITEMS, validate_deliveries(lake.raw("order_items"), ORDER_ITEMS)
    )
    return rejected_df.withColumnsRenamed(
        {"id": ORDER_ITEMS.key, "source_file": SOURCE_FILE}
    )


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject order and item rows with values that type conversion would silently lose, and list those values.

    Returns one row per input row and failing field, with the raw value and the expected type.
    """
    lake = Sandbox(spark, data_dir)

    def find_type_failures(dataset: Dataset) -> DataFrame:
        flagged_df = with_failed_rules(
            convert(lake.raw(dataset.name), dataset), build_type_rules(dataset)
        )
        return values.type_failures(
            convert(_round_trip_rejects(lake, dataset, flagged_df), dataset), dataset
        )

    return _union_dataset_reports(spark, [ORDERS, ORDER_ITEMS], find_type_failures)


def check_value_ranges(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, Sequence[Bounds]] = values.SHOP_BOUNDS,
) -> DataFrame:
    """Reject otherwise valid rows with values outside the dataset's bounds, and list those values.

    Returns one row per input row and violated bound, with the ``side`` that was violated. Null values pass.
    """
    lake = Sandbox(spark, data_dir)

    def find_range_failures(dataset: Dataset) -> DataFrame:
        bounds = limits[dataset.name]
        flagged_df = with_failed_rules(
            validate_deliveries(lake.raw(dataset.name), dataset).filter(is_valid()),
            build_range_rules(bounds),
        )
        return values.range_failures(
            convert(_round_trip_rejects(lake, dataset, flagged_df), dataset),
            dataset,
            bounds,
        )

    return _union_dataset_reports(
        spark, [get_dataset(name) for name in limits], find_range_failures
    )


def check_custom_rules(
    spark: SparkSession, data_dir: str, rules: Rules = ORDER_RULES
) -> DataFrame:
    """Count, per batch of orders, the rows for which each rule fails, passes or evaluates to null.

    No rows are rejected, so a rule can be dry-run before a job enforces it. The ``any`` rule combines the others.
    """
    return values.rule_outcomes(
        convert(read_table(spark, data_dir, "raw_orders"), ORDERS), rules
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field of the three datasets to help choose validation rules.

    Returns one row per field with exact counts of missing, padded and distinct values, value lengths and the mode.
    """
    return union_all(
        values.column_profile(
            read_table(spark, data_dir, f"raw_{dataset.name}"), dataset
        )
        for dataset in SHOP_DATASETS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per batch, for setting range checks and detecting drift.

    Returns one row per batch and percentile. Each ``amount`` is an actual value from a valid input row.
    """
    return values.amount_quantiles(
        get_valid_rows(read_table(spark, data_dir, "raw_orders"), ORDERS),
        (1, 25, 50, 75, 99),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that occur in at least 1% of raw item rows, such as placeholders, retry storms and best sellers.

    Returns one row per column and value, with its estimated count. Values below 0.5% frequency are never reported.
    """
    items = read_table(spark, data_dir, "raw_order_items")
    return values.hot_keys(
        items, ("id", "order_id", "user_id", "product_id"), share=0.01
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counters for every dataset and batch to a metrics table.

    Returns that table: file count, rows read, rejected, valid and kept, and reject rate, computed separately per batch.
    """
    lake = Sandbox(spark, data_dir)
    counters = union_all(
        loads.compute_batch_counters(lake.raw(dataset.name), dataset)
        for dataset in SHOP_DATASETS
    )
    return publish(lake.table("batch_metrics"), counters)


def reject_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected rows by reason, and count rejected keys that are missing from the published tables.

    Returns one row per dataset and set of failed rules. ``missing_keys`` distinguishes data loss from harmless rejects.
    """

    def summarize_rejects(dataset: Dataset) -> DataFrame:
        # Products are only rejected for a missing key, so there is no key to look up.
        published_df = (
            None
            if dataset is PRODUCTS
            else read_table(spark, data_dir, f"lake_{dataset.name}")
        )
        return loads.summarize_reject_reasons(
            read_table(spark, data_dir, f"raw_{dataset.name}"), dataset, published_df
        )

    return _union_dataset_reports(spark, SHOP_DATASETS, summarize_rejects)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplication within a batch drops conflicting item rows rather than exact duplicates.

    Returns one row per batch and duplicate key. ``differing_columns`` lists any columns with conflicting values.
    """
    return loads.find_key_conflicts(
        read_table(spark, data_dir, "raw_order_items"), ORDER_ITEMS
    )


def reconcile_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, then reconcile each file's row count and amount with its rejected, superseded and stored totals.

    The rejected and stored totals are read back from the load's output.
    """
    lake = Sandbox(spark, data_dir)
    deliveries = lake.raw("orders")
    target = lake.target("orders")
    load(deliveries, target)
    return loads.compute_control_totals(
        validate_deliveries(deliveries, ORDERS),
        convert(target.rejects.read(), ORDERS),
        target.table.read(),
    )
