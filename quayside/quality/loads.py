"""Load quality reports: batch counters, reject reasons, duplicate keys and control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from quayside.datasets import BATCH, SOURCE_FILE, Dataset
from quayside.functions.aggregates import (
    MONEY_TOTAL_TYPE,
    count_sum,
    money_sum,
    concat_matching_names,
)
from quayside.operators.joins import (
    estimate_broadcast_bytes,
    fits_broadcast,
    skew_join,
    union_all,
)
from quayside.operators.validation import (
    FAILED_RULES,
    validate_deliveries,
    is_valid,
    get_valid_rows,
)
from quayside.storage.scratch import materialize


def compute_batch_counters(deliveries_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the counters that each batch would produce if loaded on its own."""
    valid_key = when(is_valid(), col(dataset.key)).alias("key")
    row_counts_df = (
        validate_deliveries(deliveries_df, dataset)
        .groupBy(BATCH, valid_key)
        .count()
        .groupBy(BATCH)
        .agg(
            F.sum("count").alias("rows_read"),
            count_sum("count", where=isnull("key")).alias("rows_rejected"),
            count_sum("count", where=isnotnull("key")).alias("rows_valid"),
            count("key").alias("rows_kept"),
        )
    )
    file_counts_df = deliveries_df.groupBy(BATCH).agg(
        count_distinct("source_file").alias("file_count")
    )
    return file_counts_df.join(row_counts_df, BATCH).select(
        lit(dataset.name).alias("dataset"),
        "*",
        (col("rows_valid") - col("rows_kept")).alias("duplicates_removed"),
        (col("rows_rejected") / col("rows_read")).alias("reject_rate"),
    )


def summarize_reject_reasons(
    deliveries_df: DataFrame, dataset: Dataset, stored_df: DataFrame | None = None
) -> DataFrame:
    """Summarize rejected rows by their failed rules.

    ``missing_keys`` counts the rejected keys that appear neither in ``stored_df`` nor in any valid row.
    """
    key = col(dataset.key).alias("key")
    rejected_df = validate_deliveries(deliveries_df, dataset).filter(~is_valid())
    reject_counts_df = materialize(
        rejected_df.groupBy(FAILED_RULES, SOURCE_FILE, key).count()
    )
    rejected_keys_df = reject_counts_df.select(FAILED_RULES, "key").dropna()
    accepted_keys_df = union_all(
        df.select(key)
        for df in (get_valid_rows(deliveries_df, dataset), stored_df)
        if df is not None
    )
    if fits_broadcast(
        rejected_keys_df.agg(estimate_broadcast_bytes(["key"])).first()[0]
    ):
        accepted_keys_df = accepted_keys_df.join(
            broadcast(rejected_keys_df), "key", "left_semi"
        )
    missing_keys_df = rejected_keys_df.distinct().join(
        accepted_keys_df.distinct(), "key", "left_anti"
    )
    totals_df = reject_counts_df.groupBy(FAILED_RULES).agg(
        F.sum("count").alias("row_count"),
        count_distinct(SOURCE_FILE).alias("file_count"),
        count_distinct("key").alias("key_count"),
    )
    report_df = totals_df.join(
        missing_keys_df.groupBy(FAILED_RULES).agg(count("*").alias("missing_keys")),
        FAILED_RULES,
        "left",
    )
    return report_df.fillna({"missing_keys": 0}).select(
        lit(dataset.name).alias("dataset"), "*"
    )


def find_key_conflicts(deliveries_df: DataFrame, dataset: Dataset) -> DataFrame:
    """For each key with multiple valid rows in a batch, count the distinct versions and list the differing columns."""
    # Most keys are unique. Finding duplicates on two columns first avoids converting and shuffling the unique rows.
    raw_key_cols = [BATCH, dataset.key_field]
    duplicate_keys_df = deliveries_df.groupBy(*raw_key_cols).count().filter("count > 1")
    valid_df = get_valid_rows(
        materialize(
            skew_join(deliveries_df, duplicate_keys_df, raw_key_cols, "left_semi")
        ),
        dataset,
    )

    key_cols = [BATCH, dataset.key]
    value_cols = [name for name in dataset.column_names if name != dataset.key]
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in value_cols
    }
    versions_df = (
        valid_df.dropDuplicates([*key_cols, *value_cols])
        .groupBy(*key_cols)
        .agg(
            count("*").alias("versions"),
            concat_matching_names(conflict_flags, ",").alias("differing_columns"),
        )
    )
    key_counts_df = valid_df.groupBy(*key_cols).agg(
        count("*").alias("copies"), count_distinct(SOURCE_FILE).alias("file_count")
    )
    conflicts_df = key_counts_df.filter("copies > 1").join(versions_df, key_cols)
    return conflicts_df.select(
        *key_cols, "copies", "versions", "differing_columns", "file_count"
    )


def compute_control_totals(
    validated_df: DataFrame, rejected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Compute each source file's order row counts and amounts by status: read, rejected, superseded and stored.

    ``validated_df`` holds the deliveries; the other two inputs come from the load's output. Superseded is valid minus
    stored, so the totals reconcile only if the reject store holds exactly the invalid rows.
    """

    def aggregate_totals(df: DataFrame, status: Column) -> DataFrame:
        return df.groupBy(
            col(SOURCE_FILE).alias("source_file"), status.alias("fate")
        ).agg(count("*").alias("rows"), money_sum("total_amount").alias("amount"))

    def pivot_by_status(measure: str, data_type: str) -> list[Column]:
        def sum_measure(*statuses: str) -> Column:
            return F.sum(when(col("fate").isin(*statuses), col(measure)).otherwise(0))

        totals_by_status = {
            "read": sum_measure("valid", "invalid"),
            "rejected": sum_measure("rejected"),
            "superseded": sum_measure("valid") - sum_measure("stored"),
            "stored": sum_measure("stored"),
        }
        return [
            total.cast(data_type).alias(f"{measure}_{status}")
            for status, total in totals_by_status.items()
        ]

    totals_df = union_all(
        [
            aggregate_totals(
                validated_df, when(is_valid(), "valid").otherwise("invalid")
            ),
            aggregate_totals(rejected_df, lit("rejected")),
            aggregate_totals(stored_df, lit("stored")),
        ]
    )
    return totals_df.groupBy("source_file").agg(
        *pivot_by_status("rows", "bigint"), *pivot_by_status("amount", MONEY_TOTAL_TYPE)
    )
