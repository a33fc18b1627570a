"""Revenue and demand by day, department and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
)

from quayside.functions.aggregates import money_sum
from quayside.functions.calendar import week_start
from quayside.operators.dedup import top_rows
from quayside.operators.joins import skew_join
from quayside.operators.ranks import percentiles, expand_trailing_window

# Item, order and buyer counts per day and department, from the catalog tables. The date range prunes order partitions.
DEPARTMENT_SALES_SQL = """
WITH lines AS (
    SELECT orders.order_date, orders.order_id, orders.user_id, products.department, count(*) AS item_count
    FROM order_itemsdb.order_items AS items
    JOIN ordersdb.orders AS orders ON orders.order_id = items.order_id
    LEFT JOIN productsdb.products AS products ON products.product_id = items.product_id
    WHERE orders.order_date BETWEEN :first_day AND :last_day
    GROUP BY ALL
)
SELECT order_date, department, sum(item_count) AS item_count, count(*) AS order_count,
       count(DISTINCT user_id) AS user_count
FROM lines
GROUP BY order_date, department
"""


def with_department(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add each item's ``department``, which is null for a missing or unknown product."""
    return skew_join(
        items, products.select("product_id", "department"), "product_id", "left"
    )


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per item, enriched with order attributes, product attributes and basket size."""
    order_facts = orders.select(
        "order_id",
        col("user_id").alias("buyer"),
        col("order_date").alias("ordered_on"),
        col("total_amount").alias("order_amount"),
        lit(True).alias("has_order"),
    )
    baskets = (
        items.groupBy("order_id")
        .agg(F.count("*").alias("basket_size"))
        .join(order_facts, "order_id", "left")
    )
    product_dim = products.select(
        "product_id", "department", "product_name", lit(True).alias("has_product")
    )
    lines = skew_join(
        skew_join(items, baskets, "order_id", "left"), product_dim, "product_id", "left"
    )
    has_order = col("has_order")
    return lines.fillna(False, ["has_order", "has_product"]).select(
        "order_item_id",
        "order_id",
        when(has_order, col("buyer")).otherwise(col("user_id")).alias("user_id"),
        when(has_order, col("ordered_on"))
        .otherwise(col("order_date"))
        .alias("order_date"),
        "product_id",
        "department",
        "product_name",
        "add_to_cart_order",
        "reordered",
        "order_amount",
        "basket_size",
        "has_order",
        "has_product",
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily orders, buyers and revenue, plus rolling revenue for the seven calendar days ending on each day."""
    daily = orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        count_distinct("user_id").alias("user_count"),
        count_if(isnull("total_amount")).alias("unpriced_orders"),
        money_sum("total_amount").alias("revenue"),
        try_divide(F.sum("total_amount").cast("double"), F.count("total_amount")).alias(
            "average_amount"
        ),
    )
    current_day_metrics = [
        min_by(name, "days_ago").alias(name) for name in daily.columns[1:]
    ]
    trailing_week = expand_trailing_window(daily, "order_date", 7)
    return trailing_week.groupBy("order_date").agg(
        *current_day_metrics, money_sum("revenue").alias("revenue_7d")
    )


def compute_demand_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute item count, order count and reorder rate by week and department, with all subtotals."""
    grain = lit(["week_department", "week", "department", "total"])[
        grouping_id().cast("int")
    ]
    return (
        with_department(items, products)
        .withColumn("week_start", week_start(col("order_date")))
        .cube("week_start", "department")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            avg(col("reordered").cast("int")).alias("reorder_rate"),
        )
        .select(
            "grain",
            "week_start",
            "department",
            "item_count",
            "order_count",
            "reorder_rate",
        )
    )


def get_top_products(items: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products in each department, ranked by distinct order count."""
    product_sales = items.groupBy("product_id").agg(
        count_distinct("order_id").alias("order_count"),
        F.count("*").alias("item_count"),
    )
    sort_keys = [desc("order_count"), asc("product_id")]
    return top_rows(
        product_sales.join(products, "product_id"),
        ["department"],
        sort_keys,
        count,
        "place",
    ).select(
        "department", "place", "product_id", "product_name", "order_count", "item_count"
    )


def compute_reorder_rates(items: DataFrame) -> DataFrame:
    """Compute each product's buyer count, repeat buyer count, reorder rate and median cart position."""
    items = items.dropna(subset="product_id")
    by_buyer = items.groupBy("product_id", "user_id").agg(
        F.count("*").alias("items"),
        (F.min("order_id") != F.max("order_id")).alias("came_back"),
        count_if("reordered").alias("repeats"),
        F.count("reordered").alias("flags"),
    )
    rates = by_buyer.groupBy("product_id").agg(
        F.sum("items").alias("item_count"),
        F.count("user_id").alias("buyers"),
        count_if(isnotnull("user_id") & col("came_back")).alias("repeat_buyers"),
        try_divide(F.sum("repeats"), F.sum("flags")).alias("reorder_rate"),
    )
    position_counts = (
        items.filter("add_to_cart_order >= 1")
        .groupBy("product_id", "add_to_cart_order")
        .count()
    )
    medians = percentiles(
        position_counts,
        "product_id",
        "add_to_cart_order",
        "count",
        {"median_position": 50},
    )
    return rates.join(medians, "product_id", "left")
