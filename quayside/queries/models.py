"""Models trained on the shop's data. Those that predict future values train only on data before the last published week."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics.customers import build_purchase_profiles
from quayside.datasets import SHOP_DATASETS
from quayside.learning import (
    amounts,
    anomalies,
    departments,
    forecast,
    reorders,
    segments,
)
from quayside.operators.joins import union_all
from quayside.queries.analytics import AS_OF
from quayside.sources.tables import read_table, read_tables

# Training cutoff: the start of the last published week.
CUTOFF = datetime(2024, 1, 29, tzinfo=UTC)


def predict_reordered(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that an item is a reorder, for new items and items with a missing flag.

    Returns one row per item outside the training set. Labels from ``cutoff`` onward never leak into the model.
    """
    return reorders.predict_reorder_probabilities(
        read_table(spark, data_dir, "lake_order_items"), cutoff
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend the ten products that each user is most likely to buy next.

    Only purchases before ``cutoff`` are used. Recommendations may include previously purchased products.
    """
    return reorders.recommendations(
        read_table(spark, data_dir, "lake_order_items"), cutoff, count=10
    )


def predict_product_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's department from its name, to impute missing labels and flag suspect ones.

    Returns one row per product. Its own ``label`` is excluded from its prediction, so a mismatch is worth reviewing.
    """
    return departments.predict_departments(read_table(spark, data_dir, "lake_products"))


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate order totals from basket contents, for new orders and orders with an unparseable amount.

    Returns one row per order outside the training set. Amounts from ``cutoff`` onward never leak into the model.
    """
    input_dfs = read_tables(
        spark, data_dir, "lake_orders", "lake_order_items", "lake_products"
    )
    return amounts.estimate_order_amounts(*input_dfs, cutoff)


def segment_users(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster users into four segments by recency, frequency and monetary value (RFM).

    Returns one row per user. Segment IDs are arbitrary.
    """
    return segments.user_segments(
        build_purchase_profiles(read_table(spark, data_dir, "lake_orders"), as_of),
        count=4,
    )


def forecast_department_demand(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast one week of daily item demand per department from the preceding eight weeks.

    Returns one row per department and day from ``cutoff`` onward, with ``actual`` and ``forecast`` demand.
    """
    items_df, products_df = read_tables(
        spark, data_dir, "lake_order_items", "lake_products"
    )
    return forecast.forecast_demand(
        items_df, products_df, cutoff.date(), history_weeks=8
    )


def flag_unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source file for anomalies in volume, rejects and values, relative to its feed's baseline.

    Returns one row per file. For outliers, ``unusual_signals`` lists the anomalous signals.
    """
    signal_dfs = (
        anomalies.compute_file_signals(read_table(spark, data_dir, f"raw_{d.name}"), d)
        for d in SHOP_DATASETS
    )
    return anomalies.score_file_anomalies(union_all(signal_dfs))
