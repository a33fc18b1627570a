"""Copy-on-write upserts and other row-level changes that rewrite only the files containing matched rows.

The first pass scans only the columns needed to find matches (the key, for a merge). The second pass copies the
unmatched rows of the affected files. Matched row positions are broadcast as bitsets, at about one bit per stored row,
so large files are copied without a shuffle. If the bitsets are too large to broadcast, a single shuffle co-locates each
file's rows with its matched positions, and the output is written directly from that shuffle.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, xxhash64
from pyspark.sql.types import StructType

from quayside.operators import bitsets
from quayside.operators.dedup import keep_first_per_key
from quayside.operators.joins import estimate_broadcast_bytes, fits_broadcast, union_all
from quayside.session import cached, run_concurrently
from quayside.sinks import layout
from quayside.sinks.table import Table
from quayside.sinks.versions import TableChange, WritePlan, Version
from quayside.sinks.writes import merge_schemas
from quayside.storage.scratch import materialize, temporary_steps

# Files of at least this size are copied without a shuffle. Smaller files are compacted by rebalancing on date.
# Set just below the size of ``placement.MIN_FILE_ROWS`` rows, so files written without a shuffle also skip it here.
LARGE_FILE_BYTES = 2**19

_FILE = "_file"
_ROW = "_row"
_FILE_BYTES = "_file_bytes"
_GOES = "_goes"

IncomingRowsBuilder = Callable[[DataFrame, DataFrame], DataFrame]
"""Builds the rows to insert, given the keys of the removed rows (one per row) and the removed rows themselves."""


class MatchStats(NamedTuple):
    """Statistics about the rows matched in the first pass.

    Attributes:
        files: files containing at least one matched row.
        rows_matched: number of stored rows to remove or replace.
        rows_moved: number of matched rows whose incoming row has a different partition date.
        key_bytes: size of the matched keys, from ``estimate_broadcast_bytes``.
        place_bytes: size of the matched row positions, from ``estimate_bitset_bytes``.
        largest_file: size in bytes of the largest affected file.
    """

    files: Sequence[str] = ()
    rows_matched: int = 0
    rows_moved: int = 0
    key_bytes: int = 0
    place_bytes: int = 0
    largest_file: int = 0

    @property
    def counts(self) -> dict[str, int]:
        """The metrics recorded in the table history."""
        return {"rows_matched": self.rows_matched, "rows_moved": self.rows_moved}


def merge(
    table: Table,
    rows: DataFrame,
    key: str,
    precedence: Sequence[Column] = (),
    in_place: Column | None = None,
    key_bytes: int | None = None,
) -> WritePlan:
    """Upsert ``rows``, which must be unique by key and should be cached because they are read more than once.

    Each row replaces all stored rows with the same key in any partition, or is inserted if none match. With
    ``precedence``, it replaces them only if it sorts first in that order. See ``Table.by_day`` for ``in_place``.
    ``key_bytes`` is the ``estimate_broadcast_bytes`` result for the incoming keys, and is computed here if omitted.
    """

    def plan(base: Version) -> TableChange:
        schema = merge_schemas(base.schema, rows.schema)
        if base.folders:
            # Spark would estimate the table size from its compressed key column and might broadcast all row positions.
            can_broadcast = fits_broadcast(
                rows.agg(estimate_broadcast_bytes([key])).first()[0]
                if key_bytes is None
                else key_bytes
            )
            batch_df, files_df = (
                (rows.hint("broadcast"), None)
                if can_broadcast
                else (rows.hint("merge"), table.data_files(base))
            )
            with cached(
                find_stored_matches(
                    table, read_with_file_metadata(table, base), batch_df, key, files_df
                )
            ) as matches_df:
                if (match_stats := collect_match_stats(matches_df, key)).files:
                    if (
                        not precedence
                        and matches_df.select(key).distinct().count()
                        == match_stats.rows_matched
                    ):
                        # With no precedence or duplicate matched keys, the batch needs no join that could shuffle it.
                        return _rewrite_matched_files(
                            "merge",
                            table,
                            base,
                            schema,
                            matches_df,
                            match_stats,
                            lambda *_: rows,
                            in_place,
                        )
                    build_incoming = partial(
                        _build_incoming_rows, rows, precedence, match_stats
                    )
                    with temporary_steps():
                        if precedence and fits_broadcast(match_stats.key_bytes):
                            # Up to six joins use the keys or positions. If only cached, each builds its own broadcast.
                            matches_df = materialize(matches_df)
                        return _rewrite_matched_files(
                            "merge",
                            table,
                            base,
                            schema,
                            matches_df,
                            match_stats,
                            build_incoming,
                        )
        return TableChange(
            "merge",
            schema,
            table.write_files(table.by_day(rows, in_place)),
            counts=MatchStats().counts,
        )

    return plan


def replace_rows(
    operation: str,
    table: Table,
    key: str,
    filter_rows: Callable[[DataFrame], DataFrame],
    build_incoming: IncomingRowsBuilder | None = None,
) -> WritePlan:
    """Delete the stored rows selected by ``filter_rows`` and insert those returned by ``build_incoming``.

    ``filter_rows`` must preserve all input columns.
    """

    def plan(base: Version) -> TableChange:
        selected_df = filter_rows(read_with_file_metadata(table, base)).select(
            key, _FILE, _ROW, _FILE_BYTES, lit(False).alias("moves")
        )
        with cached(selected_df) as matches_df:
            if not (match_stats := collect_match_stats(matches_df, key)).files:
                return TableChange(operation, base.schema, counts=match_stats.counts)
            return _rewrite_matched_files(
                operation,
                table,
                base,
                base.schema,
                matches_df,
                match_stats,
                build_incoming or _no_incoming_rows,
            )

    return plan


def read_with_file_metadata(table: Table, version: Version) -> DataFrame:
    """Read ``version`` with each row's file path, row index and file size."""
    return table.scan(
        version.folders, version.schema, version.retired, *_file_metadata_sql(table)
    )


def find_stored_matches(
    table: Table,
    stored: DataFrame,
    rows: DataFrame,
    key: str,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Return the key and position of each stored row matching ``rows``, with ``moves`` flagging a partition change.

    ``stored`` is scanned once. Unless ``rows`` is broadcast, pass ``Table.data_files`` as ``files_df``. File paths are
    several times larger than the rest of the data sorted for the join, so they are then attached only to the matches.
    """
    partition_date = col(table.partition_by) if table.partition_by else lit(0)
    incoming_df = rows.select(key, partition_date.alias("_new_day"))
    if files_df is None:
        joined_df = stored.join(incoming_df, key)
    else:
        file_lookup_df = files_df.select(xxhash64("file"), "file", "bytes").toDF(
            "_file_id", _FILE, _FILE_BYTES
        )
        hashed_df = stored.withColumn("_file_id", xxhash64(_FILE)).drop(
            _FILE, _FILE_BYTES
        )
        joined_df = hashed_df.join(incoming_df, key).join(
            broadcast(file_lookup_df), "_file_id"
        )
    return joined_df.select(
        key,
        _FILE,
        _ROW,
        _FILE_BYTES,
        (~partition_date.eqNullSafe(col("_new_day"))).alias("moves"),
    )


def collect_match_stats(matches_df: DataFrame, key: str) -> MatchStats:
    """Aggregate ``find_stored_matches`` output. Collects one row per affected file, as the reader needs their paths."""
    size_aggs = (
        estimate_broadcast_bytes([key]),
        bitsets.estimate_bitset_bytes(col(_ROW)),
        F.max(_FILE_BYTES),
    )
    if not (
        file_stats := matches_df.groupBy(_FILE)
        .agg(count("*"), count_if("moves"), *size_aggs)
        .collect()
    ):
        return MatchStats()
    files, matched_counts, moved_counts, key_bytes, bitset_bytes, file_bytes = zip(
        *file_stats
    )
    return MatchStats(
        files,
        sum(matched_counts),
        sum(moved_counts),
        sum(key_bytes),
        sum(bitset_bytes),
        max(file_bytes),
    )


def _file_metadata_sql(table: Table) -> list[str]:
    file_expr = layout.file_sql(table.partition_by)
    return [
        f"{file_expr} AS {_FILE}",
        f"_metadata.row_index AS {_ROW}",
        f"_metadata.file_size AS {_FILE_BYTES}",
    ]


def _rewrite_matched_files(
    operation: str,
    table: Table,
    base: Version,
    schema: StructType,
    matches_df: DataFrame,
    overlap: MatchStats,
    build_incoming: IncomingRowsBuilder,
    in_place: Column | None = None,
) -> TableChange:
    """Write replacements for the affected files, plus the change feed if the table has it enabled."""
    can_broadcast = fits_broadcast(overlap.place_bytes)
    flagged_df = _flag_matched_rows(
        table.scan(overlap.files, schema, (), *_file_metadata_sql(table)),
        matches_df,
        can_broadcast,
    )
    with (
        cached(flagged_df)
        if table.keeps_changes and not can_broadcast
        else nullcontext()
    ):
        retained_df = flagged_df.filter(~col(_GOES))
        removed_df = flagged_df.filter(_GOES).select(*schema.names)
        keys_df = matches_df.select(matches_df.columns[0])
        incoming_df = build_incoming(
            broadcast(keys_df) if fits_broadcast(overlap.key_bytes) else keys_df,
            removed_df,
        )
        incoming_df = union_all([removed_df.limit(0), incoming_df]).select(
            *schema.names
        )

        skip_rebalance = col(_FILE_BYTES) >= LARGE_FILE_BYTES
        if not can_broadcast or overlap.largest_file < LARGE_FILE_BYTES:
            skip_rebalance = lit(not can_broadcast)
        passthrough_df, to_rebalance_df = (
            retained_df.filter(predicate).select(*schema.names)
            for predicate in (skip_rebalance, ~skip_rebalance)
        )
        changes_df = removed_df.withColumn("sign", lit(-1)).unionByName(
            incoming_df.withColumn("sign", lit(1))
        )
        if in_place is not None:
            incoming_df, passthrough_df = incoming_df.filter(
                ~in_place
            ), passthrough_df.unionByName(incoming_df.filter(in_place))
        added_folders, emptied_folders, changes_folder = run_concurrently(
            table.spark,
            partial(
                table.write_files,
                table.by_day(to_rebalance_df.unionByName(incoming_df)).unionByName(
                    passthrough_df
                ),
            ),
            partial(table.emptied_folders, base, overlap.files),
            lambda: (
                table.write_changes(changes_df.hint("rebalance"))
                if table.keeps_changes
                else None
            ),
        )
    return TableChange(
        operation,
        schema,
        added_folders,
        emptied_folders,
        overlap.counts,
        overlap.files,
        changes_folder,
    )


def _flag_matched_rows(
    affected_df: DataFrame, matches_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the rows of the affected files with a flag indicating whether each one matched."""
    affected_df, positions_df = (
        df.withColumn(_FILE, xxhash64(_FILE)) for df in (affected_df, matches_df)
    )
    if can_broadcast:
        return bitsets.with_membership(
            affected_df,
            _GOES,
            bitsets.build_bitsets(positions_df, col(_ROW), _FILE),
            col(_ROW),
            _FILE,
        )
    positions_df = positions_df.select(_FILE, _ROW, lit(True).alias("_is_mark"))
    # A join would spread a file's rows across partitions by row index. A window can reuse the partitioning by file.
    combined_df = union_all([affected_df, positions_df]).repartition(_FILE)
    return combined_df.withColumn(
        _GOES, count("*").over(Window.partitionBy(_FILE, _ROW)) > 1
    ).filter("_is_mark IS NULL")


def _no_incoming_rows(_: DataFrame, going: DataFrame) -> DataFrame:
    return going.limit(0)


def _build_incoming_rows(
    rows: DataFrame,
    precedence: Sequence[Column],
    overlap: MatchStats,
    keys: DataFrame,
    going: DataFrame,
) -> DataFrame:
    """Return the new rows plus one replacement per matched row. After appends, a key may match several stored rows."""
    if not precedence:
        return rows.join(keys, keys.columns, "left")
    if not fits_broadcast(overlap.key_bytes):
        # Splitting out the matched rows would shuffle the batch twice; this join reuses the window's shuffle.
        return keep_first_per_key(
            union_all([rows, going]), keys.columns, precedence
        ).join(keys, keys.columns, "left")
    deduplicated_df = keep_first_per_key(
        union_all([rows.join(keys, keys.columns, "left_semi"), going]),
        keys.columns,
        precedence,
    )
    return union_all(
        [
            rows.join(keys, keys.columns, "left_anti"),
            deduplicated_df.join(keys, keys.columns),
        ]
    )
