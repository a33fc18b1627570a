"""Type conversion and validation of deliveries, in a single projection without a shuffle.

A rule maps a name to the condition under which a row *fails*, given as a Column or a SQL expression. Conditions can
reference converted columns by name and raw values as ``delivered.<field>``. A null condition does not fail the row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from quayside.datasets import BATCH, SOURCE_FILE, Dataset, TableColumn
from quayside.functions.aggregates import concat_matching_names
from quayside.functions.conversions import to_text

DELIVERED = "delivered"
FAILED_RULES = "failed_rules"
RULE_SEPARATOR = ";"

Rules = Mapping[str, Column | str]


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounds for a column. ``convert`` parses a column that is stored as a string."""

    column: str
    low: Any
    high: Any
    convert: Callable[[Column], Column] | None = None

    def broken_side(self) -> Column:
        """Return the violated bound, ``'low'`` or ``'high'``, or null if the value is in range or null."""
        value = self.convert(col(self.column)) if self.convert else col(self.column)
        return when(value < lit(self.low), "low").when(value > lit(self.high), "high")


def conditions(rules: Rules) -> dict[str, Column]:
    """Return the rules with SQL expressions parsed into Columns."""
    return {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }


def build_mandatory_rules(dataset: Dataset) -> dict[str, Column]:
    """Build the rules applied to every load: required columns must be non-null and the event time must parse."""
    rules = {f"null:{name}": isnull(name) for name in dataset.required}
    if dataset.event_time:
        rules[f"invalid:{dataset.event_time}"] = isnull(dataset.event_time)
    return rules


def get_typed_columns(dataset: Dataset) -> list[TableColumn]:
    """Return the columns whose cast can fail, excluding the partition date, which is derived from the event time."""
    return [
        column
        for column in dataset.all_columns
        if column.kind != "string" and column.name != dataset.partition_by
    ]


def is_unparseable(column: TableColumn) -> Column:
    """Return whether the column has a non-null raw value that converts to null."""
    return col(DELIVERED)[column.field].isNotNull() & isnull(column.name)


def build_type_rules(dataset: Dataset) -> dict[str, Column]:
    """Build rules that reject rows with unparseable values instead of silently converting those values to null."""
    return {
        f"type:{column.field}": is_unparseable(column)
        for column in get_typed_columns(dataset)
    }


def build_range_rules(column_bounds: Sequence[Bounds]) -> dict[str, Column]:
    """Build rules that reject rows with out-of-range values."""
    return {
        f"range:{bounds.column}": bounds.broken_side().isNotNull()
        for bounds in column_bounds
    }


def convert(deliveries: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert deliveries to the table schema, keeping lineage columns and the raw values in a ``delivered`` struct."""
    return deliveries.select(
        *[column.converted for column in dataset.all_columns],
        col("source_file").alias(SOURCE_FILE),
        BATCH,
        struct(*[to_text(col(field)).alias(field) for field in dataset.fields]).alias(
            DELIVERED
        ),
    )


def with_failed_rules(converted_df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``failed_rules`` column listing the rules each row fails. If there are no rules, every row passes."""
    return converted_df.withColumn(
        FAILED_RULES, concat_matching_names(conditions(rules), RULE_SEPARATOR)
    )


def validate_deliveries(
    deliveries: DataFrame, dataset: Dataset, extra_rules: Rules | None = None
) -> DataFrame:
    """Convert deliveries and flag the rows that fail the mandatory rules or ``extra_rules``."""
    mandatory_rules = build_mandatory_rules(dataset)
    if conflicting_names := mandatory_rules.keys() & (extra_rules or {}).keys():
        raise ValueError(
            f"the rules {sorted(conflicting_names)} are mandatory and cannot be redefined"
        )
    return with_failed_rules(
        convert(deliveries, dataset), {**mandatory_rules, **(extra_rules or {})}
    )


def is_valid() -> Column:
    """Return whether a validated row passed every rule. Never null, so its negation is the exact complement."""
    return col(FAILED_RULES) == ""


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Keep the valid rows and drop the validation helper columns."""
    return validated_df.filter(is_valid()).drop(DELIVERED, FAILED_RULES)


def get_valid_rows(deliveries: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the converted rows that pass the mandatory rules, including duplicates."""
    return filter_valid(validate_deliveries(deliveries, dataset))
