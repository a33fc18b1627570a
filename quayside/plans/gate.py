"""A data quality gate that quarantines an entire file when too many of its rows are rejected."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from quayside.datasets import SOURCE_FILE
from quayside.operators.joins import skew_join
from quayside.operators.validation import validate_deliveries, is_valid
from quayside.plans.load import LoadReport, LoadTarget, load
from quayside.session import cached
from quayside.sinks.rejects import RejectStore
from quayside.sinks.versions import LoadId
from quayside.storage.scratch import materialize

HELD_RULE = "held:source_file"


@dataclass(frozen=True)
class FileQualityGate:
    """Quarantines files whose rejection rate exceeds ``max_share``.

    All rows of such a file, valid or not, are written to ``quarantine`` and can be reloaded after inspection.
    """

    quarantine: RejectStore
    max_share: Fraction = Fraction(1, 5)

    def assess(self, deliveries: DataFrame, target: LoadTarget) -> DataFrame:
        """Return ``rows_read``, ``rows_rejected`` and the quarantine flag ``held`` for each ``source_file``."""
        over_limit = (
            col("rows_rejected") * self.max_share.denominator
            > col("rows_read") * self.max_share.numerator
        )
        return materialize(
            validate_deliveries(deliveries, target.dataset, target.rules)
            .groupBy(col(SOURCE_FILE).alias("source_file"))
            .agg(
                count("*").alias("rows_read"),
                count_if(~is_valid()).alias("rows_rejected"),
            )
            .withColumn("held", over_limit)
        )

    def load(
        self,
        deliveries: DataFrame,
        target: LoadTarget,
        load_id: LoadId | None = None,
        verdicts: DataFrame | None = None,
    ) -> LoadReport:
        """Quarantine the failing files, then load the rest. Pass ``verdicts`` to reuse the result of ``assess``."""
        if verdicts is None:
            with cached(deliveries):
                return self.load(
                    deliveries, target, load_id, self.assess(deliveries, target)
                )
        failed_files_df = verdicts.filter("held").select("source_file")
        if failed_files_df.isEmpty():
            return load(deliveries, target, load_id)
        failed_df, passed_df = (
            skew_join(deliveries, failed_files_df, "source_file", how)
            for how in ("left_semi", "left_anti")
        )
        self.quarantine.add(
            validate_deliveries(
                failed_df, target.dataset, {**target.rules, HELD_RULE: lit(True)}
            ),
            load_id,
        )
        return load(passed_df, target, load_id)
