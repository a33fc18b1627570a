"""Change data capture and history tracking for merges and full refreshes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.datasets import BATCH, INGESTED_AT, ORDERS, PRODUCTS, SOURCE_FILE
from quayside.functions.aggregates import concat_matching_names
from quayside.operators.dedup import COPIES, keep_first_per_key, expand_duplicates
from quayside.operators.joins import union_all
from quayside.operators.validation import get_valid_rows
from quayside.plans.batches import get_latest_batch_number
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId, Version
from quayside.storage import files

_PRODUCT_VALUE_COLUMNS = [
    name for name in PRODUCTS.column_names if name != PRODUCTS.key
]
_CATALOGUE_FEED = "catalogue"


def get_signed_changes(table: Table, before: Version, after: Version) -> DataFrame:
    """Return the rows added (``sign`` 1) and removed (``sign`` -1) between two versions.

    If every commit in between is append-only, is a compaction or recorded its change data, only the changed rows are
    read. Otherwise the files that differ between the versions are scanned, and a row that was rewritten unchanged
    appears with both signs.
    """
    before = table.version(before.number)
    after = table.version(after.number)
    schema = writes.merge_schemas(before.schema, after.schema)
    is_forward = 0 < before.number < after.number
    versions = map(
        table.record_of, range(before.number, after.number + 1) if is_forward else ()
    )
    commits = [
        (old, new) for old, new in pairwise(versions) if new.operation != "compact"
    ]
    if not is_forward or any(
        old.parts_beyond(new) and not new.changes for old, new in commits
    ):
        sides = ((after, before, 1), (before, after, -1))
        return union_all(
            table.scan(
                left.parts_beyond(right), schema, left.retired, f"{sign} AS sign"
            )
            for left, right, sign in sides
        )
    cdc_paths = [
        files.literal(f"{table.changes_path}/{new.changes}")
        for _, new in commits
        if new.changes
    ]
    added_dfs = [
        table.added_rows(new).withColumn("sign", lit(1))
        for _, new in commits
        if not new.changes
    ]
    return union_all(
        [
            table.spark.read.schema(
                StructType([*schema]).add("sign", "integer")
            ).parquet(*cdc_paths),
            *added_dfs,
        ]
    )


def diff_versions(table: Table, before: Version, after: Version) -> DataFrame:
    """Return the rows ``removed`` and ``added`` from ``before`` to ``after``, which may be the earlier version.

    An update appears as one removal and one addition. Rows that differ only in ingestion time count as unchanged.
    """
    changes_df = get_signed_changes(table, before, after)
    columns = [name for name in changes_df.columns if name not in ("sign", INGESTED_AT)]
    net_changes_df = (
        changes_df.groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    change_type = when(col("sign") > 0, "added").otherwise("removed")
    return expand_duplicates(
        net_changes_df.select(
            change_type.alias("change"), *columns, F.abs("sign").alias(COPIES)
        )
    )


def _changed_column_names(names: list[str]) -> Column:
    return concat_matching_names(
        {name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in names},
        ",",
    )


def build_order_change_log(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify each incoming order as ``insert``, ``update`` or ``same``, with its old and new values."""
    is_insert = isnull("old.order_id")
    changed_cols = _changed_column_names(
        [name for name in ORDERS.column_names if name != ORDERS.key]
    )
    return (
        incoming_df.alias("new")
        .join(
            existing_df.alias("old"), col("new.order_id") == col("old.order_id"), "left"
        )
        .select(
            "new.order_id",
            when(is_insert, "insert")
            .when(changed_cols != "", "update")
            .otherwise("same")
            .alias("change_type"),
            when(is_insert, "").otherwise(changed_cols).alias("changed_columns"),
            col("old.total_amount").alias("old_amount"),
            col("new.total_amount").alias("new_amount"),
            col("old.order_date").alias("old_date"),
            col("new.order_date").alias("new_date"),
            f"new.{SOURCE_FILE}",
        )
    )


def diff_catalogue(
    existing_df: DataFrame, refreshed_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return the products that a refresh adds, changes or removes, with the number of items referencing each."""
    change_type = (
        when(isnull("old.product_id"), "added")
        .when(isnull("new.product_id"), "removed")
        .when(_changed_column_names(_PRODUCT_VALUE_COLUMNS) != "", "changed")
    )
    diff_df = (
        existing_df.alias("old")
        .join(
            refreshed_df.alias("new"),
            col("old.product_id") == col("new.product_id"),
            "full",
        )
        .select(
            coalesce("old.product_id", "new.product_id").alias("product_id"),
            change_type.alias("change_type"),
            col("old.department").alias("old_department"),
            col("new.department").alias("new_department"),
            col("old.product_name").alias("old_name"),
            col("new.product_name").alias("new_name"),
        )
        .filter(isnotnull("change_type"))
    )
    item_counts_df = items_df.groupBy("product_id").agg(
        count("*").alias("stored_items")
    )
    return diff_df.join(item_counts_df, "product_id", "left").fillna(
        {"stored_items": 0}
    )


def build_product_versions(snapshots_df: DataFrame) -> DataFrame:
    """Collapse consecutive identical snapshots into SCD Type 2 versions. Expects at most one per product and batch."""
    values = struct(*_PRODUCT_VALUE_COLUMNS)
    window = Window.partitionBy(PRODUCTS.key).orderBy(BATCH)
    changes_df = snapshots_df.withColumn(
        "starts", ~values.eqNullSafe(lag(values).over(window))
    ).filter("starts")
    next_start = lead(BATCH).over(window)
    return changes_df.select(
        PRODUCTS.key,
        row_number().over(window).alias("version_no"),
        *_PRODUCT_VALUE_COLUMNS,
        col(BATCH).alias("from_batch"),
        next_start.alias("to_batch"),
        next_start.isNull().alias("is_current"),
    )


def extend_product_history(history: Table, deliveries: DataFrame) -> None:
    """Add catalogue batches to the product version history, ignoring any at or below the last processed batch."""

    def build_updated_history(base: Version) -> DataFrame:
        valid_df = get_valid_rows(deliveries, PRODUCTS)
        history_dfs = []
        if _CATALOGUE_FEED in base.progress:
            valid_df = valid_df.filter(col(BATCH) > base.progress[_CATALOGUE_FEED])
            history_dfs = [
                history.read(base).select(
                    *PRODUCTS.column_names, col("from_batch").alias(BATCH)
                )
            ]
        snapshots_df = keep_first_per_key(
            valid_df, [PRODUCTS.key, BATCH], PRODUCTS.precedence()
        )
        return build_product_versions(union_all([snapshots_df, *history_dfs]))

    last_batch = get_latest_batch_number(deliveries)
    load_id = None if last_batch is None else LoadId(_CATALOGUE_FEED, last_batch)
    history.commit(writes.rewrite(history, build_updated_history), load_id)
