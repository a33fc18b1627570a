"""Order total estimation from basket contents. The tables have no prices, so prices are inferred from the totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from quayside.analytics.sales import with_department
from quayside.operators.joins import skew_join
from quayside.operators.ranks import percentiles
from quayside.storage.scratch import materialize

PRICE_EM_ITERATIONS = 3

# Pseudo-count, in units sold, for smoothing a product's price toward its department mean.
PRIOR_UNITS = 2.0

# An order is an outlier if its amount per item is above or below the median by more than this factor.
OUTLIER_FACTOR = 10.0

# Baskets of at least this many items share one surcharge.
LARGE_BASKET_SIZE = 8


def estimate_order_amounts(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on orders with a known total before ``cutoff`` and return an ``estimate`` for every other order.

    The estimate is the sum of the basket's prices plus a surcharge for costs such as shipping. The surcharge is the
    median residual of training baskets of the same size.
    """
    # Pre-aggregate repeated items so that even the largest order has at most one row per product.
    product_key = coalesce("product_id", lit("")).alias("product_id")
    order_lines = materialize(
        items.groupBy("order_id", product_key).agg(count("*").alias("units"))
    )
    known_amount = when(
        col("order_timestamp") < cutoff, col("total_amount").cast("double")
    )
    baskets = materialize(
        orders.select("order_id", "total_amount", known_amount.alias("known_amount"))
        .join(
            order_lines.groupBy("order_id").agg(F.sum("units").alias("item_count")),
            "order_id",
            "left",
        )
        .fillna({"item_count": 0})
    )
    prices = _fit_prices(baskets, order_lines, products)
    priced_baskets = materialize(
        baskets.join(
            _compute_basket_values(skew_join(order_lines, prices, "product_id")),
            "order_id",
            "left",
        )
        .fillna({"value": 0.0})
        .withColumn("size", least("item_count", lit(LARGE_BASKET_SIZE)))
    )
    residual = col("known_amount") - col("value")
    # One row per basket size up to LARGE_BASKET_SIZE, so it is safe to broadcast.
    surcharges = _compute_median_amounts(priced_baskets, "size", residual)
    estimate = greatest(col("value") + coalesce("median", lit(0.0)), lit(0.0))
    return (
        priced_baskets.filter(isnull("known_amount"))
        .join(broadcast(surcharges), "size", "left")
        .select("order_id", "total_amount", "item_count", estimate.alias("estimate"))
    )


def _compute_median_amounts(
    df: DataFrame, group_column: str, amount: Column
) -> DataFrame:
    """Compute the ``median`` amount per group, exact to the cent so that it is independent of row order."""
    histogram = (
        df.groupBy(group_column, rint(amount * 100).cast("bigint").alias("cents"))
        .count()
        .dropna()
    )
    medians = percentiles(histogram, group_column, "cents", "count", {"median": 50})
    return medians.withColumn("median", col("median") / 100)


def _compute_basket_values(priced_lines: DataFrame) -> DataFrame:
    return priced_lines.groupBy("order_id").agg(
        F.sum(col("price") * col("units")).alias("value")
    )


def _smoothed_price(revenue: Column, units: Column, prior: Column | float) -> Column:
    return (coalesce(revenue, lit(0.0)) + prior * PRIOR_UNITS) / (
        coalesce(units, lit(0)) + PRIOR_UNITS
    )


def _fit_prices(
    baskets: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate a positive ``price`` for every product in ``order_lines`` by expectation maximisation.

    Each iteration allocates every non-outlier order total to its items in proportion to the current prices, then
    updates each product's price to its smoothed mean revenue per unit.
    """
    amount_per_item = try_divide("known_amount", "item_count")
    paid_baskets = baskets.withColumn("is_paid", amount_per_item >= 0.01).filter(
        "is_paid"
    )
    median_row = _compute_median_amounts(
        paid_baskets, "is_paid", amount_per_item
    ).first()
    median_price = median_row.median if median_row else 1.0
    inliers = baskets.filter(
        amount_per_item.between(
            median_price / OUTLIER_FACTOR, median_price * OUTLIER_FACTOR
        )
    )
    catalogue = materialize(
        with_department(order_lines.select("product_id").distinct(), products).fillna(
            ""
        )
    )
    prices = catalogue.select("product_id", lit(median_price).alias("price"))
    for _ in range(PRICE_EM_ITERATIONS):
        sales = catalogue.join(
            _allocate_product_revenue(
                skew_join(order_lines, prices, "product_id"), inliers
            ),
            "product_id",
            "left",
        )
        means = sales.groupBy("department").agg(
            _smoothed_price(F.sum("spent"), F.sum("units"), median_price).alias("mean")
        )
        price = _smoothed_price(col("spent"), col("units"), col("mean"))
        prices = materialize(
            skew_join(sales, means, "department").select(
                "product_id", price.alias("price")
            )
        )
    return prices


def _allocate_product_revenue(priced_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Allocate the known totals of ``baskets`` to products, returning revenue (``spent``) and ``units`` for each."""
    correction = (col("known_amount") / col("value")).alias("correction")
    corrections = (
        _compute_basket_values(priced_lines)
        .join(baskets, "order_id")
        .select("order_id", correction)
    )
    return (
        skew_join(priced_lines, corrections, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(col("price") * col("units") * col("correction")).alias("spent"),
            F.sum("units").alias("units"),
        )
    )
