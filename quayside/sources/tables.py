"""Read the tables in a data folder, each stored at ``<folder>/<name>.parquet``, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import DATASET_TYPES
from quayside.session import tune_session
from quayside.sources.lines import LINE_SCHEMA
from quayside.sources.notices import NOTICE_SCHEMA

_AUDIT_SCHEMA = "_ingestion_timestamp_utc timestamp, _source_file string"

SCHEMAS = {
    **{
        f"raw_{name}": dataset.delivery_schema
        for name, dataset in DATASET_TYPES.items()
    },
    "landed_lines": LINE_SCHEMA,
    "landed_files": "source_file string, batch_no int",
    "landing_events": NOTICE_SCHEMA,
    "lake_orders": "order_num string, order_id string, user_id string, total_amount decimal(10,2), "
    f"order_timestamp timestamp, order_date date, {_AUDIT_SCHEMA}",
    "lake_order_items": "order_item_id string, order_id string, user_id string, product_id string, "
    "add_to_cart_order int, reordered boolean, order_timestamp timestamp, order_date date, "
    f"days_since_prior_order string, {_AUDIT_SCHEMA}",
    "lake_products": f"product_id string, department_id string, department string, product_name string, {_AUDIT_SCHEMA}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return (
        tune_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
