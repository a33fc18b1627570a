"""Overwrite, append and insert operations for tables. See ``upsert`` for upserts.

The plan builders return a ``WritePlan`` for ``Table.commit``, e.g. ``table.commit(writes.append(table, df))``.
See ``Table.by_day`` for the ``in_place`` predicate.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from quayside.operators.joins import estimate_broadcast_bytes, fits_broadcast
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, WritePlan, Version


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema with any new columns appended. Raises ``ValueError`` if a column's type changes."""
    for column in incoming.toNullable():
        if (
            column.name in stored.names
            and stored[column.name].dataType != column.dataType
        ):
            type_change = f"{stored[column.name].dataType.simpleString()} to {column.dataType.simpleString()}"
            raise ValueError(
                f"the column {column.name} cannot change from {type_change}"
            )
    return StructType(
        [*stored, *(column for column in incoming if column.name not in stored.names)]
    )


def overwrite(table: Table, df: DataFrame, in_place: Column | None = None) -> WritePlan:
    """Replace the table's data and schema. Files are written once and reused across commit retries."""
    write_once = cache(lambda: table.write_files(table.by_day(df, in_place)))
    return lambda base: TableChange("overwrite", df.schema, write_once(), base.folders)


def rewrite(table: Table, transform: Callable[[Version], DataFrame]) -> WritePlan:
    """Overwrite the table with the result of applying ``transform`` to its latest version."""
    return lambda base: overwrite(table, transform(base))(base)


def append(table: Table, df: DataFrame, in_place: Column | None = None) -> WritePlan:
    """Append rows without reading existing data. Files are written once and reused across commit retries."""
    write_once = cache(lambda: table.write_files(table.by_day(df, in_place)))
    return lambda base: TableChange(
        "append", merge_schemas(base.schema, df.schema), write_once()
    )


def insert_missing(
    table: Table, df: DataFrame, key_columns: Sequence[str]
) -> WritePlan:
    """Insert the rows that match no stored row on ``key_columns``, using null-safe equality.

    ``df`` should be cached because it is read more than once. If the key includes the partition column, only the
    partitions present in ``df`` are scanned.
    """
    can_prune = table.partition_by in key_columns
    partition_date = col(table.partition_by).cast("string") if can_prune else lit("")

    def plan(base: Version) -> TableChange:
        schema = merge_schemas(base.schema, df.schema)
        missing_df = df
        if base.folders:
            key_bytes_by_date = dict(
                df.groupBy(partition_date)
                .agg(estimate_broadcast_bytes(key_columns))
                .collect()
            )
            stored_df = table.scan(
                base.folders_of(key_bytes_by_date) if can_prune else base.folders,
                schema,
                base.retired,
            )
            missing_df = _anti_join_stored(
                df,
                stored_df.select(*key_columns),
                fits_broadcast(sum(key_bytes_by_date.values())),
            )
        return TableChange(
            "insert_missing", schema, table.write_files(table.by_day(missing_df))
        )

    return plan


def _anti_join_stored(
    df: DataFrame, stored_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``stored_df``, joining on all columns of ``stored_df``.

    An anti join can broadcast only its right (stored) side. To avoid shuffling the table, a small ``df`` is first
    broadcast in a semi join that reduces the stored side to the matching keys.
    """
    join_condition = reduce(
        and_,
        [
            col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
            for name in stored_df.columns
        ],
    )
    incoming_df, stored_df = df.alias("new"), stored_df.alias("stored")
    if can_broadcast:
        stored_df = broadcast(
            stored_df.join(
                broadcast(incoming_df), join_condition, "left_semi"
            ).distinct()
        )
    return incoming_df.join(stored_df, join_condition, "left_anti")


def publish(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df`` and return the committed snapshot."""
    return table.read(table.commit(overwrite(table, df)))


def create_if_missing(table: Table, schema: StructType) -> None:
    """Commit an empty first version if the table does not exist, so that it can be read before any data is loaded."""
    if not table.latest().number:
        table.commit(
            lambda base: TableChange("create", merge_schemas(base.schema, schema))
        )
