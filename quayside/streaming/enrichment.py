"""Streaming jobs that join incoming items to their orders and to the product catalogue.

Both deduplicate against their entire history. The demand count uses Spark's state store, so its input is best read in
a session from ``create_stateful_session``. Order matching keeps its state in a table partitioned by day.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import ORDER_ITEMS, ORDERS
from quayside.functions.calendar import SECONDS_PER_HOUR, period_number, utc_day
from quayside.operators.joins import (
    estimate_broadcast_bytes,
    fits_broadcast,
    skew_join,
    union_all,
)
from quayside.operators.validation import get_valid_rows
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import LoadId, Version
from quayside.streaming.increments import (
    deduplicate_stream,
    for_each_micro_batch,
    upsert_aggregates,
)

# Maximum number of salt buckets per product, used when the catalogue is too large to broadcast.
PRODUCT_SALTS = 64

# Each salt replicates the catalogue in every micro-batch, which only pays off with enough cores to run the extra tasks.
CORES_PER_SALT = 4


def count_demand(
    items: DataFrame, products: DataFrame, demand: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain the number of distinct items (``item_count``) per day and department in the ``demand`` table."""
    valid_items = get_valid_rows(items, ORDER_ITEMS).select(
        "order_item_id", "product_id", "order_date"
    )
    enriched = _with_department(
        valid_items, products.select("product_id", "department")
    )
    group_keys = ["order_date", "department"]
    totals = (
        deduplicate_stream(enriched, ["order_item_id", *group_keys])
        .groupBy(*group_keys)
        .agg(count("*").alias("item_count"))
    )
    return upsert_aggregates(totals, group_keys, demand, checkpoint)


def _with_department(items: DataFrame, departments: DataFrame) -> DataFrame:
    """Join each item to its department, salting the join if the catalogue is too large to broadcast.

    Salting is needed because adaptive query execution (AQE) cannot split a skewed key in a stateful stream.
    """
    if fits_broadcast(
        departments.agg(estimate_broadcast_bytes(departments.columns)).first()[0]
    ):
        return items.join(broadcast(departments), "product_id", "left")
    num_salts = min(
        max(items.sparkSession.sparkContext.defaultParallelism // CORES_PER_SALT, 2),
        PRODUCT_SALTS,
    )
    salted_items = items.withColumn(
        "salt", pmod(F.hash("order_item_id"), lit(num_salts))
    )
    salted_departments = departments.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    # Force a sort-merge join: Spark sizes the replicated catalogue from its compressed files and would broadcast it.
    return salted_items.join(
        salted_departments.hint("merge"), ["product_id", "salt"], "left"
    ).drop("salt")


def match_items_to_orders(
    orders: DataFrame,
    items: DataFrame,
    matches: Table,
    checkpoint: str,
    max_seconds: int = SECONDS_PER_HOUR,
) -> DataStreamWriter:
    """Join items to their order's rows at most ``max_seconds`` apart, and append each pair to ``matches`` exactly once.

    Either side may arrive arbitrarily late, so the distinct rows of both are retained indefinitely in a state table
    under the checkpoint. Each micro-batch reads only the day partitions in range of its rows and joins them in bulk,
    whereas a state store would need several lookups per row. ``max_seconds`` must not change for a given checkpoint.
    """
    items = get_valid_rows(items, ORDER_ITEMS).select(
        "order_item_id", "order_id", "product_id", "order_timestamp"
    )
    orders = get_valid_rows(orders, ORDERS).select(
        "order_id", "user_id", "order_timestamp"
    )
    # Clamp the date: a UTC offset can push it outside years 1 to 9999, which a partition folder name cannot represent.
    min_date = expr("DATE '0001-01-01'")
    max_date = expr("DATE '9999-12-31'")
    day = least(greatest(utc_day(col("order_timestamp")), min_date), max_date)
    events = union_all([items, orders]).withColumn("day", day)
    state_table = Table(matches.spark, f"{checkpoint}/seen", "day")

    def match_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Only the last micro-batch can be replayed, in which case its rows may already be in the latest version.
        latest = state_table.latest()
        candidates = _find_match_candidates(
            state_table,
            state_table.version(latest.number - latest.holds(load_id)),
            batch_df,
            max_seconds,
        )
        deduplicated = (
            _union_with_new_flag(batch_df, candidates)
            .groupBy(*batch_df.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        state_table.commit(
            writes.append(state_table, deduplicated.filter("is_new").drop("is_new")),
            load_id,
        )
        pairs = _find_new_pairs(
            _union_with_new_flag(
                state_table.added_rows(state_table.latest()), candidates
            ),
            max_seconds,
        )
        matches.commit(writes.append(matches, pairs), load_id)

    writes.create_if_missing(state_table, events.schema)
    empty_df = state_table.scan((), events.schema)
    writes.create_if_missing(
        matches,
        _find_new_pairs(_union_with_new_flag(empty_df, empty_df), max_seconds).schema,
    )
    return for_each_micro_batch(events, checkpoint, match_batch, matches.spark)


def _find_match_candidates(
    state_table: Table, version: Version, batch_df: DataFrame, max_seconds: int
) -> DataFrame:
    """Return the rows in ``version`` that could duplicate or join to a row in ``batch_df``.

    For a small batch, a broadcast semi join filters the candidates before any shuffle.
    """
    max_days = ceil(max_seconds / (24 * SECONDS_PER_HOUR))
    day_range = transform(
        sequence(lit(-max_days), lit(max_days)),
        lambda offset: date_add("day", offset).cast("string"),
    )
    daily_sizes = batch_df.groupBy("day").agg(
        estimate_broadcast_bytes(["order_id"]).alias("size")
    )
    day_stats = daily_sizes.select(day_range.alias("around"), "size").collect()
    candidates = state_table.scan(
        version.folders_of({day for row in day_stats for day in row.around}),
        version.schema,
    )
    if fits_broadcast(sum(row.size for row in day_stats)):
        return candidates.join(
            broadcast(batch_df.select("order_id")), "order_id", "left_semi"
        )
    return candidates


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return union_all(
        [
            new_df.withColumn("is_new", lit(True)),
            existing_df.withColumn("is_new", lit(False)),
        ]
    )


def _find_new_pairs(df: DataFrame, max_seconds: int) -> DataFrame:
    """Join deduplicated item and order rows, returning the pairs where at least one side has ``is_new`` set.

    The join key includes a time bucket to spread out skewed order IDs, and AQE splits any bucket that is still skewed.
    """
    bucket_seconds = 2 * max_seconds + 1
    tolerance = make_dt_interval(secs=lit(max_seconds))
    item_time = col("item_timestamp")
    order_time = col("order_timestamp")
    items = df.filter("order_item_id IS NOT NULL").selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        "order_timestamp AS item_timestamp",
        "is_new AS is_new_item",
    )
    orders = df.filter("order_item_id IS NULL").select(
        "order_id", "user_id", "order_timestamp", "is_new"
    )
    buckets = sequence(
        period_number(order_time - tolerance, bucket_seconds),
        period_number(order_time + tolerance, bucket_seconds),
    )
    # Force a sort-merge join: Spark sizes the orders from their compressed files and might broadcast far too many rows.
    bucketed_orders = orders.withColumn("period", explode(buckets)).hint("merge")
    return (
        skew_join(
            items.withColumn("period", period_number(item_time, bucket_seconds)),
            bucketed_orders,
            ["order_id", "period"],
        )
        .filter("is_new_item OR is_new")
        .filter(
            F.abs(unix_micros(item_time) - unix_micros(order_time))
            <= max_seconds * 1_000_000
        )
        .select(
            "order_item_id", "order_id", "product_id", item_time, "user_id", order_time
        )
    )
