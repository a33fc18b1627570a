"""Aggregate and helper expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

MONEY_TOTAL_TYPE = "decimal(20,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, ignoring nulls and returning 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def count_sum(count: Column | str, where: Column | None = None) -> Column:
    """Sum partial counts, optionally filtered by ``where``, returning 0 if there are no values."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))


def concat_matching_names(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the names whose condition is true, in mapping order. Return an empty string if none match."""
    return concat_ws(
        separator, *[when(condition, name) for name, condition in conditions.items()]
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value.alias("value")))
    )["value"]
