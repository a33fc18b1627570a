"""Streaming monitors for incoming data: notification sessions, and rules with a high failure rate in a file.

Both are stateful Spark queries, so their input is best read in a session from ``create_stateful_session``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    regexp_extract,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets import SOURCE_FILE, Dataset
from quayside.functions.aggregates import count_sum
from quayside.functions.calendar import period_number
from quayside.operators.validation import convert, build_mandatory_rules
from quayside.sinks.table import Table
from quayside.sources.notices import TriggerRule
from quayside.streaming.increments import upsert_aggregates

SESSION_GAP_SECONDS = 15 * 60
ALERT_THRESHOLD = Fraction(1, 20)


def count_notices(
    notices: DataFrame,
    rule: TriggerRule,
    slots: Table,
    checkpoint: str,
    quiet_seconds: int = SESSION_GAP_SECONDS,
) -> DataStreamWriter:
    """Upsert counts of the notifications matching ``rule`` per folder and time slot, deduplicated by event id.

    A slot is as long as the session gap, so its events always belong to one session. Unlike a session window per
    folder, slots spread a hot folder across all tasks. There is no watermark because late events must always count.
    """
    folder = regexp_extract("key", r"\A[^/]*/([^/]*)/", 1)
    totals = (
        rule.matches(notices)
        .dropDuplicates(["event_id"])
        .groupBy(
            folder.alias("folder"),
            period_number(col("event_time"), quiet_seconds).alias("slot"),
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            count("*").alias("event_count"),
            count_sum("size").alias("total_bytes"),
        )
    )
    return upsert_aggregates(totals, ["folder", "slot"], slots, checkpoint)


def sessionize_slots(
    slots: DataFrame, quiet_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge the slots from ``count_notices`` into sessions. The time range bounds the number of slots per folder."""
    folder_window = Window.partitionBy("folder").orderBy("slot")
    gap_micros = unix_micros("first_event") - unix_micros(
        lag("last_event").over(folder_window)
    )
    return (
        slots.withColumn("after_pause", gap_micros > quiet_seconds * 1_000_000)
        .withColumn("burst", count_if("after_pause").over(folder_window))
        .groupBy("folder", "burst")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("event_count").alias("event_count"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("burst")
    )


def watch_rejects(
    deliveries: DataFrame,
    dataset: Dataset,
    alerts: Table,
    checkpoint: str,
    share: Fraction = ALERT_THRESHOLD,
) -> DataStreamWriter:
    """Upsert read and failed row counts per file and mandatory rule, with an ``alert`` for failure rates over ``share``.

    The streaming state holds one row of counters per file.
    """
    failure_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(failure_condition).alias("rows_failed"),
        )
        for name, failure_condition in build_mandatory_rules(dataset).items()
    ]
    alert = col("rows_failed") * share.denominator > col("rows_read") * share.numerator
    totals = (
        convert(deliveries, dataset)
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(count("*").alias("rows_read"), array(*failure_counts).alias("rules"))
        .select("source_file", "rows_read", inline("rules"))
        .select(
            "source_file", "rule_name", "rows_read", "rows_failed", alert.alias("alert")
        )
    )
    return upsert_aggregates(totals, ["source_file", "rule_name"], alerts, checkpoint)
