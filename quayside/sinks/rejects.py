"""Stores rows that failed validation as CSV, preserving their raw input values."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, split, when

from quayside.datasets import BATCH, SOURCE_FILE, Dataset
from quayside.operators.validation import (
    DELIVERED,
    FAILED_RULES,
    RULE_SEPARATOR,
    is_valid,
    build_mandatory_rules,
)
from quayside.sinks.versions import LoadId
from quayside.sources.deliveries import LOSSLESS_CSV
from quayside.storage import files

REASON = "rejection_reason"

# Rejection reason for rows that fail a mandatory rule.
MANDATORY_REASON = "Null key or invalid timestamp"

# Multiline CSV is not splittable, so one task reads a whole file. Cap the rows per file in case rejects spike.
_CSV_WRITE_OPTIONS = {**LOSSLESS_CSV, "maxRecordsPerFile": 1_000_000}

# Manifest file in a removal's output folder that lists the loads it supersedes.
_REPLACES = "_replaces"


class RejectStore:
    """Stores rejected rows as CSV files with a header under ``<path>/load_id=<load>/batch_no=<batch>/``."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self._spark = spark
        self._dataset = dataset
        self.path = files.qualify_path(spark, path)

    def add(self, flagged_df: DataFrame, load_id: LoadId | None = None) -> None:
        """Write the rows that failed validation, unless rejects for ``load_id`` have already been written."""
        mandatory_rules = lit(list(build_mandatory_rules(self._dataset)))
        reason = when(
            arrays_overlap(split(FAILED_RULES, RULE_SEPARATOR), mandatory_rules),
            MANDATORY_REASON,
        )
        rejects_df = flagged_df.filter(~is_valid()).select(
            f"{DELIVERED}.*",
            SOURCE_FILE,
            reason.otherwise(col(FAILED_RULES)).alias(REASON),
            FAILED_RULES,
            BATCH,
        )
        self._publish(
            str(load_id or LoadId.unique()), _build_reject_writer(rejects_df).csv
        )

    def read(self) -> DataFrame:
        """Return all rejects in the input schema for reprocessing, with their rejection reason and failed rules."""
        source_file = coalesce(SOURCE_FILE, lit("")).alias("source_file")
        return self._stored().select(
            *self._dataset.fields, source_file, BATCH, REASON, FAILED_RULES
        )

    def remove(self, flag_rows: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Delete the rejects for which ``flag_rows`` sets ``is_marked`` to true by rewriting the affected loads.

        Returns the superseded folders written by earlier runs. They are no longer read; cleanup is left to their owner.
        """
        stored_df = self._stored()
        if load_ids := [
            load_id
            for (load_id,) in flag_rows(stored_df)
            .filter("is_marked")
            .select("load_id")
            .distinct()
            .collect()
        ]:
            remaining_df = flag_rows(
                stored_df.filter(col("load_id").isin(load_ids))
            ).filter("NOT is_marked")

            def write_remaining(folder: str) -> None:
                _build_reject_writer(
                    remaining_df.select(*stored_df.columns).drop("load_id")
                ).csv(folder)
                files.write_text(
                    self._spark, f"{folder}/{_REPLACES}", "\n".join(load_ids)
                )

            self._publish(f"removal-{LoadId.unique()}", write_remaining)
        # Keep each load's top-level folder so that replaying the load does not write its rejects again.
        batch_patterns = [
            f"{files.literal(self.path)}/load_id={load_id}/{BATCH}=*"
            for load_id in self._replaced_loads()
        ]
        return files.delete_owned_paths(
            self._spark,
            [
                entry.path
                for pattern in batch_patterns
                for entry in files.glob_paths(self._spark, pattern)
            ],
        )

    def _publish(self, load_id: str, write_fn: Callable[[str], None]) -> None:
        if files.write_once(
            self._spark, folder := f"{self.path}/load_id={load_id}", write_fn
        ):
            files.mark_as_owned(folder)

    def _replaced_loads(self) -> list[str]:
        manifests = files.glob_paths(
            self._spark, f"{files.literal(self.path)}/load_id=removal-*/{_REPLACES}"
        )
        return [
            load_id
            for manifest in manifests
            for load_id in files.read_text(self._spark, manifest.path).splitlines()
        ]

    def _stored(self) -> DataFrame:
        schema = self._dataset.file_schema
        for name in (SOURCE_FILE, REASON, FAILED_RULES, "load_id"):
            schema.add(name, "string")
        paths = (
            [files.literal(self.path)] if files.exists(self._spark, self.path) else []
        )
        stored_df = self._spark.read.csv(
            paths, schema.add(BATCH, "long"), **LOSSLESS_CSV
        )
        return stored_df.filter(~col("load_id").isin(self._replaced_loads()))


def _build_reject_writer(rejects_df: DataFrame) -> DataFrameWriter:
    return (
        rejects_df.hint("rebalance", BATCH)
        .write.partitionBy(BATCH)
        .options(**_CSV_WRITE_OPTIONS)
    )
