"""File-level deduplication: skip files whose content was already loaded under another name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quayside.datasets import BATCH
from quayside.operators import records
from quayside.operators.joins import skew_join, union_all
from quayside.plans.load import LoadReport, LoadTarget, load
from quayside.quality.files import FINGERPRINT_COLUMNS, fingerprint_files
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, LoadId, Version
from quayside.sources.deliveries import as_deliveries
from quayside.storage.scratch import temporary_steps

_FEED = "distinct_files"


@dataclass(frozen=True)
class DuplicateFileFilter:
    """Tracks each file's fingerprint in ``ledger`` and loads only the ``first_file`` with that fingerprint."""

    ledger: Table

    def load(
        self, lines_df: DataFrame, target: LoadTarget, batch_no: int
    ) -> LoadReport:
        """Load the files in ``lines_df`` whose content is new, choosing the smallest path among duplicates.

        Batches must run in ascending ``batch_no`` order. The ledger is committed first, so a retry selects the same
        files.
        """
        load_id = LoadId(_FEED, batch_no)
        with temporary_steps():
            self.ledger.commit(
                lambda base: self._enter(lines_df, batch_no, base), load_id
            )
        new_files_df = self.ledger.read().filter(
            (col(BATCH) == batch_no) & (col("source_file") == col("first_file"))
        )
        parsed_df = records.parse_data_lines(
            skew_join(lines_df, new_files_df, "source_file", "left_semi")
        )
        return load(as_deliveries(parsed_df, target.dataset, batch_no), target, load_id)

    def skipped(self) -> DataFrame:
        """Return each skipped ``source_file`` with its batch and the ``first_file`` it duplicates."""
        return (
            self.ledger.read()
            .filter("source_file != first_file")
            .select("source_file", BATCH, "first_file")
        )

    def _enter(self, lines_df: DataFrame, batch_no: int, base: Version) -> TableChange:
        incoming_df = fingerprint_files(lines_df).withColumn(
            BATCH, lit(batch_no).cast("bigint")
        )
        existing_dfs = (
            [self.ledger.read(base).join(incoming_df, FINGERPRINT_COLUMNS, "left_semi")]
            if base.number
            else []
        )
        first_file = F.min(struct(BATCH, "source_file"))["source_file"].alias(
            "first_file"
        )
        entries_df = skew_join(
            incoming_df,
            union_all([incoming_df, *existing_dfs])
            .groupBy(*FINGERPRINT_COLUMNS)
            .agg(first_file),
            FINGERPRINT_COLUMNS,
        )
        return writes.append(self.ledger, entries_df)(base)
