"""Week-ahead forecast of daily demand per department."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from quayside.analytics.sales import with_department
from quayside.storage.scratch import materialize

# Number of trailing weeks used to estimate a department's demand level.
LEVEL_WEEKS = 4

# Weekly item count at which a department's weekday seasonality and the global seasonality have equal weight.
POOLING_ITEMS = 2_000.0


def forecast_demand(
    items: DataFrame, products: DataFrame, start_date: date, history_weeks: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` item counts per department for the seven days from ``start_date``.

    The forecast is the department's recent weekly level times the weekday's share of weekly demand. Both use medians
    to be robust to holidays and promotions. Small departments are shrunk toward the global weekday seasonality.
    """
    daily_demand = materialize(
        _compute_daily_demand(items, products, start_date, history_weeks)
    )
    history = daily_demand.filter("week < 0")
    demand = col("actual")
    weekly_totals = (
        history.filter(col("week") >= -LEVEL_WEEKS)
        .groupBy("department", "week")
        .agg(F.sum(demand).alias("total"))
    )
    levels = weekly_totals.groupBy("department").agg(median("total").alias("level"))
    weekday_medians = history.groupBy("department", "weekday").agg(
        median(demand).alias("usual")
    )
    # Add-one smoothing keeps the seasonality flat when there is almost no history.
    global_seasonality = weekday_medians.groupBy("weekday").agg(
        (F.sum("usual") + 1).alias("shop_usual")
    )
    window = Window.partitionBy("department")
    global_share = col("shop_usual") / F.sum("shop_usual").over(window)
    weekday_share = (col("usual") + global_share * POOLING_ITEMS) / (
        F.sum("usual").over(window) + POOLING_ITEMS
    )
    return (
        daily_demand.filter("week = 0")
        .join(weekday_medians, ["department", "weekday"])
        .join(global_seasonality, "weekday")
        .join(levels, "department")
        .select(
            "department",
            date_add(lit(start_date), "weekday").alias("order_date"),
            "actual",
            (col("level") * weekday_share).alias("forecast"),
        )
    )


def _compute_daily_demand(
    items: DataFrame, products: DataFrame, start_date: date, history_weeks: int
) -> DataFrame:
    """Return zero-filled daily ``actual`` counts per department with history. ``week`` 0 starts on ``start_date``."""
    in_range = col("order_date").between(
        start_date - timedelta(weeks=history_weeks), start_date + timedelta(days=6)
    )
    offset = col("offset")
    count_by_offset = map_from_entries(collect_list(struct(offset, "count")))
    return (
        with_department(items.filter(in_range), products)
        .dropna(subset="department")
        .groupBy("department", datediff("order_date", lit(start_date)).alias("offset"))
        .count()
        .groupBy("department")
        .agg(count_by_offset.alias("counts"), F.min(offset).alias("since"))
        .filter("since < 0")
        .withColumn("offset", explode(sequence(lit(-7 * history_weeks), lit(6))))
        .select(
            "department",
            floor(offset / 7).alias("week"),
            pmod(offset, lit(7)).alias("weekday"),
            coalesce(try_element_at("counts", offset), lit(0)).alias("actual"),
        )
    )
