"""Deterministic deduplication that keeps one complete row per key."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quayside.datasets import BATCH, SOURCE_FILE, Dataset
from quayside.operators import bitsets
from quayside.operators.validation import (
    DELIVERED,
    FAILED_RULES,
    is_valid,
    get_valid_rows,
)
from quayside.session import cached
from quayside.sinks.placement import may_fill_a_file
from quayside.storage.scratch import materialize, release

T = TypeVar("T")

COPIES = "copies"

# Duplicate keys are tracked by a hash truncated to this many bits, which caps the bitset at 6 MB.
REPEAT_HASH_BITS = 25

# Large inputs would saturate that bitset and shuffle most unique rows too, so they use more bits (up to 46 MB).
MAX_DUPLICATE_HASH_BITS = 28


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the column named by ``place``.

    Spark also applies the limit before the shuffle, so even a hot key shuffles at most ``count`` rows per input
    partition.
    """
    ranked_df = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(place) <= count)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_rows(rows, keys, order, 1, "_place").drop("_place")


def condense(
    checked: DataFrame, dataset: Dataset, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate validated rows to the top-ranked row per ``identity`` and distinct rejects, counted in ``copies``.

    The result has everything a load needs, including exact counts, so the input is scanned and shuffled only once.
    Hot keys are partially aggregated before the shuffle. Identical rejects are merged only within an input partition,
    which bounds the duplicate count of any one row.
    """
    is_rejected = ~is_valid()
    origin = struct(SOURCE_FILE, BATCH, spark_partition_id())
    extra_cols = [
        name for name in (dataset.event_time, BATCH) if name and name not in identity
    ]
    return (
        checked.withColumns(
            {
                DELIVERED: when(is_rejected, col(DELIVERED)),
                "_origin": when(is_rejected, origin),
            }
        )
        .groupBy(*identity, FAILED_RULES, DELIVERED, "_origin")
        .agg(
            F.min(struct(*dataset.precedence(identity), *extra_cols)).alias("_winner"),
            F.count("*").alias(COPIES),
        )
        .select("*", "_winner.*")
        .select(*checked.columns, COPIES)
    )


def build_duplicate_key_bitset(
    checked: DataFrame, identity: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Build a bitset of truncated hashes of the ``identity`` keys with multiple valid rows. Only hashes are shuffled.

    The hash width grows with ``n_rows``, the input row count, so pass the same value to ``condense_repeats``.
    """
    repeated = (
        checked.filter(is_valid())
        .groupBy(xxhash64(*identity).alias("hash"))
        .count()
        .filter("count > 1")
    )
    return bitsets.build_bitsets(repeated, _truncate_hash(col("hash"), n_rows))


def condense_repeats(
    checked: DataFrame,
    dataset: Dataset,
    identity: Sequence[str],
    repeated: DataFrame,
    n_rows: int = 0,
) -> DataFrame:
    """Deduplicate like ``condense``, but skip the shuffle for valid rows whose key is not in the ``repeated`` bitset.

    The bitset comes from ``build_duplicate_key_bitset``. A unique row whose truncated hash collides with a duplicate
    key's is shuffled unnecessarily, but the result is unaffected.
    """
    flagged_df = bitsets.with_membership(
        checked, "_may_repeat", repeated, _truncate_hash(xxhash64(*identity), n_rows)
    )
    is_unique = is_valid() & ~col("_may_repeat")
    unique_df, remaining_df = (
        flagged_df.filter(cond).select(*checked.columns)
        for cond in (is_unique, ~is_unique)
    )
    deduped_df = condense(remaining_df, dataset, identity)
    if may_fill_a_file(dataset.partition_by, n_rows):
        # Rebalance, since partitioning by key would scatter each source file's rows across all tasks.
        deduped_df = deduped_df.hint("rebalance", dataset.partition_by)
    return deduped_df.unionByName(
        _drop_raw_text_from_valid_rows(unique_df).withColumn(COPIES, lit(1))
    )


@contextmanager
def cached_condensed(
    checked: DataFrame,
    dataset: Dataset,
    identity: Sequence[str],
    tally: Callable[[DataFrame], T],
    on_scan: Callable[[DataFrame], object] | None = None,
) -> Iterator[tuple[DataFrame, T]]:
    """Scan ``checked`` once and yield the ``condense_repeats`` output, cached until exit, with its ``tally`` result.

    ``tally`` should read all deduplicated rows, since that action populates the cache. ``on_scan`` is called with all
    rows of ``checked`` while they are also cached.
    """
    with ExitStack() as stack:
        with cached(_drop_raw_text_from_valid_rows(checked)) as input_df:
            n_rows = input_df.count()
            # Two joins use this bitset. Spark reuses the broadcast when it is read from files, but not from a cache.
            repeated = materialize(
                build_duplicate_key_bitset(input_df, identity, n_rows)
            )
            stack.callback(release, repeated)
            deduped_df = stack.enter_context(
                cached(condense_repeats(input_df, dataset, identity, repeated, n_rows))
            )
            # Populate this cache now so the input can be unpersisted before the load needs the memory.
            totals = tally(deduped_df)
            if on_scan:
                on_scan(input_df)
        yield deduped_df, totals


def _truncate_hash(key_hash: Column, n_rows: int) -> Column:
    """Truncate the hash to give at least four buckets per row, clamped to the minimum and maximum hash widths."""
    n_bits = min(
        max((4 * n_rows).bit_length(), REPEAT_HASH_BITS), MAX_DUPLICATE_HASH_BITS
    )
    return shiftrightunsigned(key_hash, 64 - n_bits)


def _drop_raw_text_from_valid_rows(checked: DataFrame) -> DataFrame:
    """Null out the raw text of valid rows, since only rejected rows need it."""
    return checked.withColumn(DELIVERED, when(~is_valid(), col(DELIVERED)))


def expand_duplicates(deduped_df: DataFrame) -> DataFrame:
    """Repeat each deduplicated row ``copies`` times."""
    return deduped_df.withColumn(COPIES, explode(sequence(lit(1), COPIES))).drop(COPIES)


def get_deduplicated_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that loading ``raw_df`` would store: the highest-precedence valid row per key."""
    return keep_first_per_key(
        get_valid_rows(raw_df, dataset), [dataset.key], dataset.precedence()
    )
