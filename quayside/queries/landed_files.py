"""Queries that parse, validate and load messy CSV files from their raw text.

Readers quarantine bad input in a table under ``<output_root>/processed``, or in a temporary table if no root is given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from quayside.datasets import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_DATASETS,
    SHOP_NAMES,
    SOURCE_FILE,
    Dataset,
)
from quayside.functions.conversions import to_amount
from quayside.operators import records
from quayside.operators.joins import skew_join
from quayside.operators.validation import get_valid_rows
from quayside.plans.batches import split_by_batch
from quayside.plans.load import WriteMode
from quayside.plans.resends import DuplicateFileFilter
from quayside.quality import arrivals, files
from quayside.replay.sandbox import Sandbox
from quayside.replay.text_store import TextStore
from quayside.session import run_concurrently
from quayside.sinks.writes import publish
from quayside.sources.notices import SHOP_TRIGGER
from quayside.sources.tables import read_table, read_tables
from quayside.storage.scratch import materialize

# Maps each output column to its CSV header name when order files are read by header.
ORDER_HEADER_NAMES = {
    "order_num": "order_num",
    "order_id": "order_id",
    "user_id": "user_id",
    "order_timestamp": "order_timestamp",
    "total_amount": "total_amount",
    "date_str": "date",
    "channel": "channel",
}


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def _quarantine_and_map_records(
    lake: Sandbox, parsed_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Quarantine malformed records and map the rest to the dataset's fields by position."""
    malformed_df = parsed_df.filter(isnull("fields")).select(
        "source_file", "line_no", "line_text"
    )
    publish(lake.table(f"broken_{dataset.name}"), malformed_df)
    well_formed_df = parsed_df.filter(isnotnull("fields"))
    return well_formed_df.select(
        *records.map_fields_by_position(dataset), col("source_file").alias(SOURCE_FILE)
    )


def read_order_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read landed order files by column position, without validation. Lines with malformed quoting are quarantined.

    Returns one row per remaining data line, including duplicates, with its source file.
    """
    parsed_df = records.parse_data_lines(
        records.filter_dataset_lines(_read_landed_lines(spark, data_dir), ORDERS)
    )
    orders_df = _quarantine_and_map_records(
        Sandbox(spark, data_dir, output_root), parsed_df, ORDERS
    )
    return orders_df.withColumn("total_amount", to_amount(col("total_amount")))


def read_quoted_product_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read landed product files, where quoted names may contain commas, quotes and line breaks.

    Returns one row per record, without validation. Malformed and unterminated records are quarantined.
    """
    parsed_df = materialize(
        records.parse_multiline_records(
            records.filter_dataset_lines(_read_landed_lines(spark, data_dir), PRODUCTS)
        )
    )
    return _quarantine_and_map_records(
        Sandbox(spark, data_dir, output_root), parsed_df, PRODUCTS
    )


def read_orders_by_header(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read order files into a common schema by header name. Files with no ``order_id`` header are logged to a table.

    Returns one row of raw strings per data line. Missing columns are null, and unknown columns are dropped.
    """
    lines_df = records.filter_dataset_lines(_read_landed_lines(spark, data_dir), ORDERS)
    headers_df = materialize(
        records.resolve_header_positions(lines_df, ORDER_HEADER_NAMES)
    )
    has_key = isnotnull("position.order_id")
    quarantine_table = Sandbox(spark, data_dir, output_root).table("unreadable_headers")
    publish(quarantine_table, headers_df.filter(~has_key).drop("position"))
    parsed_df = records.parse_data_lines(lines_df, headers_df.filter(has_key)).filter(
        isnotnull("fields")
    )
    return parsed_df.select(
        *records.map_fields_by_header(ORDER_HEADER_NAMES),
        col("source_file").alias(SOURCE_FILE),
    )


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines in order and item files with a repeated header, malformed quoting or the wrong field count.

    Returns one row per malformed line, with its file, line number and ``problem``, so it can be fixed upstream.
    """
    quarantine_table = Sandbox(spark, data_dir).table("quarantined_lines")
    return publish(
        quarantine_table,
        files.find_malformed_lines(
            _read_landed_lines(spark, data_dir), [ORDERS, ORDER_ITEMS]
        ),
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's schema from all of its values.

    Returns one row per file and header field, with the narrowest type that fits every value in the column.
    """
    return files.infer_schemas(_read_landed_lines(spark, data_dir))


def detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected header to detect drift that a positional read would miss.

    Returns one row per file with its ``status`` and any missing or extra columns. Case and padding are ignored.
    """
    return files.find_header_drift(_read_landed_lines(spark, data_dir), SHOP_DATASETS)


def detect_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the load's type conversions to the landed files to find values it would lose or reject.

    Returns one row per file and typed column with conversion failures, with their count and ``effect`` on a load.
    """
    return files.find_type_drift(_read_landed_lines(spark, data_dir), SHOP_DATASETS)


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a different name, which an append would load twice.

    Returns one row per file. ``first_file`` is the smallest path among files with the same lines in the same order.
    """
    return files.find_duplicate_files(_read_landed_lines(spark, data_dir))


def reconcile_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file notifications with delivered files to find missing files and missing notifications.

    Returns one row per CSV file in the shop's landing folders: ``matched``, ``announced_only`` or ``delivered_only``.
    """
    delivered_dfs = read_tables(
        spark, data_dir, "raw_orders", "raw_order_items", "raw_products", "landed_lines"
    )
    return arrivals.reconcile_notices(
        read_table(spark, data_dir, "landing_events"), delivered_dfs, SHOP_TRIGGER
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order arrival delays to show how long each date partition keeps receiving late data.

    Returns one row per order date, with delays in days. Rows from files with no notification count as ``unknown_rows``.
    """
    orders_df, notifications_df = read_tables(
        spark, data_dir, "raw_orders", "landing_events"
    )
    return arrivals.compute_arrival_delays(
        get_valid_rows(orders_df, ORDERS), notifications_df
    )


def ingest_and_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed lines to files, ingest all three datasets, and report each file's row counts and final path."""
    lake = Sandbox(spark, data_dir)
    store = TextStore(_read_landed_lines(spark, data_dir), f"{lake.root}/store")
    ingest_tasks = [
        partial(
            lake.run,
            name,
            source_path=store.pattern(name),
            reader=store.read,
            ledger_path=lake.ledger(name).path,
        )
        for name in SHOP_NAMES
    ]
    run_concurrently(spark, *ingest_tasks)
    report_df = (
        store.whereabouts()
        .join(lake.file_counts(), ["source_file", "dataset"], "left")
        .fillna(0)
    )
    return report_df.select(
        "source_file",
        "dataset",
        "rows_read",
        "rows_rejected",
        "rows_stored",
        "final_path",
    )


def append_skipping_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed item files batch by batch, skipping files whose content was already loaded under another name.

    Returns the table. Appended rows carry their run's ``batch_no``, or 0 if the file is not assigned to a run.
    """
    lake = Sandbox(spark, data_dir)
    lines_df = records.filter_dataset_lines(
        _read_landed_lines(spark, data_dir), ORDER_ITEMS
    )
    file_batches_df = (
        lines_df.select("source_file")
        .distinct()
        .join(lake.stored("landed_files"), "source_file", "left")
        .fillna(0)
    )
    _, file_batches_df = run_concurrently(
        spark, partial(lake.seed, "order_items"), partial(materialize, file_batches_df)
    )
    target = lake.target("order_items", mode=WriteMode.APPEND)
    duplicate_filter = DuplicateFileFilter(lake.table("loaded_contents"))
    for batch_no, batch_files_df in split_by_batch(file_batches_df).items():
        duplicate_filter.load(
            skew_join(lines_df, batch_files_df, "source_file", "left_semi"),
            target,
            batch_no,
        )
    return lake.published("order_items", with_batch=True)
