"""Source file lineage for stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quayside.datasets import INGESTED_AT, SOURCE_FILE
from quayside.functions.paths import bucket_of, file_name_of
from quayside.operators.joins import combine_counts
from quayside.plans.load import LoadTarget


def with_lineage_columns(kept: DataFrame) -> DataFrame:
    """Add ingestion timestamp, source path, bucket and file name columns derived from the audit columns."""
    source_path = col(SOURCE_FILE)
    return kept.withColumns(
        {
            "ingestion_timestamp": col(INGESTED_AT),
            "source_path": source_path,
            "source_bucket": bucket_of(source_path),
            "source_file_name": file_name_of(source_path),
        }
    )


def count_rows_by_file(df: DataFrame, count_column: str) -> DataFrame:
    """Count input, rejected or stored rows per ``source_file``, returning the counts in ``count_column``."""
    source_file = col(SOURCE_FILE if SOURCE_FILE in df.columns else "source_file")
    return df.groupBy(source_file.alias("source_file")).agg(
        count("*").alias(count_column)
    )


def count_outcomes_by_file(target: LoadTarget) -> DataFrame:
    """Count rows per ``source_file`` in the target's reject store (``rows_rejected``) and table (``rows_stored``)."""
    count_dfs = [
        count_rows_by_file(target.rejects.read(), "rows_rejected"),
        count_rows_by_file(target.table.read(), "rows_stored"),
    ]
    return combine_counts(count_dfs, "source_file")
