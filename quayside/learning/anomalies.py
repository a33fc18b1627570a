"""Anomaly detection for raw files, relative to other files from the same feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    log1p,
    octet_length,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from quayside.datasets import SOURCE_FILE, Dataset
from quayside.functions.paths import bucket_of
from quayside.operators.joins import skew_join
from quayside.operators.validation import (
    DELIVERED,
    validate_deliveries,
    is_unparseable,
    is_valid,
    get_typed_columns,
)
from quayside.storage.scratch import materialize

# A file is anomalous if a signal is more than this many robust standard deviations from its feed's median.
ANOMALY_THRESHOLD = 6.0

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed data.
_MAD_TO_SIGMA = 1.4826

# Minimum spread for ratio and log-scale signals, to avoid false positives on low-variance feeds.
_MIN_RATIO_SPREAD = 0.002
_MIN_LOG_SPREAD = 0.1


def compute_file_signals(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute data quality signals in a single pass, returning one row per file and ``signal``.

    Signals cover row count, reject rate, null and parse failure rates, numeric magnitudes and string lengths.
    """

    def build_signal(name: str, value: Column, is_ratio: bool) -> Column:
        return struct(
            lit(name).alias("signal"),
            value.alias("value"),
            lit(is_ratio).alias("is_share"),
        )

    def ratio_if(condition: Column) -> Column:
        return count_if(condition) / count("*")

    typed_columns = get_typed_columns(dataset)
    raw_fields = col(DELIVERED)
    ratio_conditions = {
        "rejected": ~is_valid(),
        **{f"missing:{field}": raw_fields[field].isNull() for field in dataset.fields},
        **{
            f"unreadable:{column.field}": is_unparseable(column)
            for column in typed_columns
        },
    }
    sizes = {
        **{
            f"size:{c.name}": F.abs(col(c.name).cast("double"))
            for c in typed_columns
            if c.kind in ("decimal", "int")
        },
        **{
            f"length:{c.name}": octet_length(c.name)
            for c in dataset.all_columns
            if c.kind == "string"
        },
    }
    signals = [
        build_signal("rows", log(count("*")), False),
        *[
            build_signal(name, ratio_if(condition), True)
            for name, condition in ratio_conditions.items()
        ],
        *[build_signal(name, avg(log1p(size)), False) for name, size in sizes.items()],
    ]
    return (
        validate_deliveries(raw_df, dataset)
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            count("*").alias("row_count"),
            ratio_if(~is_valid()).alias("reject_rate"),
            array(*signals).alias("signals"),
        )
        .select(
            lit(dataset.name).alias("dataset"),
            "source_file",
            "row_count",
            "reject_rate",
            inline("signals"),
        )
        .dropna(subset="value")
    )


def score_file_anomalies(
    signals: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each file by its largest absolute robust z-score, and list the signals that exceed ``threshold``.

    The baseline for each dataset and bucket uses the median and MAD, which are robust to the anomalous files
    themselves. The spread of a ratio is at least its sampling error, to allow for noise in small files.
    """
    group_keys = ["dataset", "bucket", "signal"]
    signals = materialize(
        signals.withColumn("bucket", coalesce(bucket_of(col("source_file")), lit("")))
    )
    medians = signals.groupBy(*group_keys).agg(
        percentile_approx("value", 0.5).alias("usual")
    )
    deviations = skew_join(signals, medians, group_keys).withColumn(
        "deviation", F.abs(col("value") - col("usual"))
    )
    spreads = deviations.groupBy(*group_keys).agg(
        (percentile_approx("deviation", 0.5) * _MAD_TO_SIGMA).alias("spread")
    )
    median = col("usual")
    row_count = col("row_count")
    sampling_error = greatest(
        sqrt(median * (1 - median) / row_count) + 1 / row_count, lit(_MIN_RATIO_SPREAD)
    )
    min_spread = when(col("is_share"), sampling_error).otherwise(_MIN_LOG_SPREAD)
    is_anomalous = col("score") > threshold
    return (
        skew_join(deviations, spreads, group_keys)
        .withColumn("score", col("deviation") / greatest("spread", min_spread))
        .groupBy("dataset", "source_file", "row_count", "reject_rate")
        .agg(
            F.max("score").alias("score"),
            bool_or(is_anomalous).alias("is_unusual"),
            concat_ws(
                ";", sort_array(collect_list(when(is_anomalous, col("signal"))))
            ).alias("unusual_signals"),
        )
    )
