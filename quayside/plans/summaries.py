"""Downstream tables that are refreshed incrementally from a source table's commits.

If the source receives merges, open it with ``keeps_changes`` so that a refresh reads only the rows they replaced or
added. Otherwise a refresh reads both the old and new versions of every rewritten file.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.functions.aggregates import count_sum, money_sum
from quayside.operators.joins import union_all
from quayside.plans.changes import get_signed_changes
from quayside.sinks import writes
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, LoadId, WritePlan, Version

_SOURCE_FEED = "source"


def sync_downstream_table(
    source: Table,
    downstream: Table,
    build_sync_plan: Callable[[Version, Version], WritePlan],
    up_to: Version | None = None,
) -> Version | None:
    """Sync ``downstream`` to a version of ``source``, by default the latest. Return None if it is already up to date.

    ``build_sync_plan`` receives the last synced source version and the target version. Progress is committed
    atomically with the downstream rows, so an interrupted sync never loses or reapplies a change.
    """
    target_version = up_to or source.latest()

    def plan(base: Version) -> TableChange:
        synced_version = source.record_of(base.progress.get(_SOURCE_FEED, 0))
        return build_sync_plan(synced_version, target_version)(base)

    return downstream.commit(plan, LoadId(_SOURCE_FEED, target_version.number))


@dataclass(frozen=True)
class IncrementalAggregate:
    """Aggregates of the ``source`` table, maintained incrementally in the ``totals`` table.

    Each aggregate has a ``<name>_change`` column holding its delta from the last refresh. A group whose last row was
    just removed is kept with zero totals until the next refresh.

    Attributes:
        groups: the grouping expressions, keyed by output column name.
        count: the name of the row count column.
        amounts: maps each monetary total's name to the source column it sums.
    """

    source: Table
    totals: Table
    groups: Mapping[str, Column]
    count: str
    amounts: Mapping[str, str] = field(default_factory=dict)

    def refresh(self, up_to: Version | None = None) -> Version | None:
        """Apply the source's new commits, optionally only ``up_to`` a version. Return None if there are none."""
        return sync_downstream_table(self.source, self.totals, self._fold_in, up_to)

    def read(self) -> DataFrame:
        """Return the current totals of the non-empty groups."""
        return (
            self.totals.read()
            .filter(col(self.count) > 0)
            .select(*self.groups, self.count, *self.amounts)
        )

    def _fold_in(self, from_version: Version, to_version: Version) -> WritePlan:
        """Build a write plan that sums the changed rows into per-group deltas and adds them to the previous totals.

        Falls back to a full refresh if the last synced source version has expired.
        """
        full_refresh = from_version.number < self.source.first_kept()
        signed_measures = {
            self.count: col("sign"),
            **{
                name: col("sign") * col(source_col)
                for name, source_col in self.amounts.items()
            },
        }
        deltas = {
            f"{name}{suffix}": expr
            for suffix in ("", "_change")
            for name, expr in signed_measures.items()
        }
        changes_df = get_signed_changes(
            self.source, Version() if full_refresh else from_version, to_version
        ).select(
            *[expr.alias(name) for name, expr in {**self.groups, **deltas}.items()]
        )
        count_col, count_change_col = count_cols = (self.count, f"{self.count}_change")

        def compute_totals(base: Version) -> DataFrame:
            previous_cols = [
                (-col(name)).alias(f"{name}_change") if full_refresh else name
                for name in signed_measures
            ]
            previous_dfs = (
                [self.totals.read(base).select(*self.groups, *previous_cols)]
                if base.number
                else []
            )
            return (
                union_all([changes_df, *previous_dfs])
                .groupBy(*self.groups)
                .agg(
                    *[
                        (count_sum if name in count_cols else money_sum)(name).alias(
                            name
                        )
                        for name in deltas
                    ]
                )
                .filter((col(count_col) != 0) | (col(count_change_col) != 0))
            )

        return writes.rewrite(self.totals, compute_totals)


def build_revenue_summary(
    orders: Table, totals: Table, **groups: Column
) -> IncrementalAggregate:
    """Build an incremental aggregate of ``order_count`` and ``revenue`` by the given groups."""
    return IncrementalAggregate(
        orders, totals, groups, "order_count", {"revenue": "total_amount"}
    )
