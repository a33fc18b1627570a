"""Bitsets of non-negative integers, compact enough to broadcast many millions of values.

Each row stores a block of 4,096 values as a map of its non-zero 64-bit words. A dense set therefore uses just over one
bit per value in its range, and a sparse set uses one small row per member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    least,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

_BLOCK, _WORDS = "_block", "_words"
_WORD_SHIFT, _BLOCK_SHIFT = 6, 12
_WORD_BYTES, _BLOCK_BYTES = 9, 128


def build_bitsets(df: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Group ``df`` by ``keys`` and build a bitset of ``value`` for each group."""
    block, word, mask = _bit_address(value)
    bits = df.select(
        *keys, block.alias(_BLOCK), word.alias("word"), mask.alias("bits")
    ).repartition(*keys, _BLOCK)
    words = bits.groupBy(*keys, _BLOCK, "word").agg(bit_or("bits").alias("bits"))
    return words.groupBy(*keys, _BLOCK).agg(
        map_from_entries(array_agg(struct("word", "bits"))).alias(_WORDS)
    )


def estimate_bitset_bytes(value: Column) -> Column:
    """Return an aggregate expression for the maximum size in bytes of a group's bitset in a hash table."""
    words, blocks = (
        least(count("*"), shiftright(F.max(value), shift) + 1)
        for shift in (_WORD_SHIFT, _BLOCK_SHIFT)
    )
    return words * _WORD_BYTES + blocks * _BLOCK_BYTES


def with_membership(
    df: DataFrame, output_col: str, bitsets_df: DataFrame, value: Column, *keys: str
) -> DataFrame:
    """Flag in ``output_col`` whether ``value`` is in its group's bitset. Bitsets are broadcast to avoid a shuffle."""
    block, word, mask = _bit_address(value)
    joined_df = df.withColumn(_BLOCK, block).join(
        broadcast(bitsets_df), [*keys, _BLOCK], "left"
    )
    is_member = coalesce(try_element_at(_WORDS, word), lit(0)).bitwiseAND(mask) != 0
    return joined_df.select(*df.columns, is_member.alias(output_col))


def _bit_address(value: Column) -> tuple[Column, Column, Column]:
    """Return the block index, word index within the block, and bit mask within the word for ``value``."""
    word = shiftright(value, _WORD_SHIFT).bitwiseAND(63).cast("tinyint")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return shiftright(value, _BLOCK_SHIFT), word, mask
