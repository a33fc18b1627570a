"""Exact co-occurrence counts for members of groups, such as products in baskets.

The input must contain distinct (``group``, ``member``) rows with no nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from quayside.operators.dedup import top_rows
from quayside.operators.joins import skew_join, union_all
from quayside.operators.sequences import find_large_groups
from quayside.session import get_shuffle_partitions
from quayside.storage.scratch import materialize

# Approximate upper bound on the number of group members collected into a single row.
BLOCK_SIZE = 512


def find_frequent_pairs(
    memberships: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` that co-occur in at least ``min_count`` groups, with the count as ``shared``.

    Generating all pairs is too expensive for groups larger than ``block_size``. A frequent pair must also co-occur in
    a group that is not among either member's ``min_count - 1`` largest, so those memberships are deferred: they are
    excluded from pair generation and only looked up for candidate pairs found elsewhere. A very large group is thus
    still counted, using lookups instead of a quadratic expansion.
    """
    large_groups = find_large_groups(memberships, "group", block_size)
    if large_groups.isEmpty():
        counts = _count_pairs(
            _pairs_within_blocks(_group_into_blocks(memberships, lit(0)))
        )
        return counts.filter(col("shared") >= min_count)

    large_members = materialize(skew_join(memberships, large_groups, "group"))
    deferred = materialize(
        top_rows(
            large_members,
            ["member"],
            [desc("size"), asc("group")],
            min_count - 1,
            "place",
        )
    )
    small_blocks = _group_into_blocks(
        skew_join(memberships, large_groups, "group", "left_anti"), lit(0)
    )
    large_blocks = _group_into_blocks(
        large_members.join(deferred, ["group", "member"], "left_anti"),
        pmod(xxhash64("member"), ceil(col("size") / block_size)),
    )
    pairs = union_all(
        [
            _pairs_within_blocks(small_blocks),
            _pairs_within_blocks(large_blocks),
            _pairs_across_blocks(large_blocks),
        ]
    )
    candidates = materialize(_count_pairs(pairs))
    counts = union_all(
        [
            candidates,
            _count_pairs(
                _find_deferred_cooccurrences(candidates, deferred, large_members)
            ),
        ]
    )
    return (
        counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_count)
    )


def _group_into_blocks(memberships: DataFrame, block_id: Column) -> DataFrame:
    members = sort_array(collect_list("member"))
    return memberships.groupBy("group", block_id.alias("block")).agg(
        members.alias("members")
    )


def _pairs_within_blocks(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Generate all pairs from each block's sorted ``members``, retaining ``passthrough_cols``."""
    following_members = F.slice("members", col("position") + 2, size("members"))
    exploded_df = blocks.select(
        *passthrough_cols, "members", posexplode("members").alias("position", "a")
    )
    return exploded_df.select(
        *passthrough_cols, "a", explode(following_members).alias("b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate pairs across a group's blocks. Block pairs are repartitioned before exploding to balance the tasks."""
    other_blocks = blocks.select(
        "group", col("block").alias("other_block"), col("members").alias("others")
    )
    return (
        skew_join(blocks, other_blocks, "group")
        .filter("block < other_block")
        .repartition(
            get_shuffle_partitions(blocks.sparkSession), "group", "block", "other_block"
        )
        .select(explode("members").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Return the co-occurrences of candidate pairs that were not counted because a membership was deferred."""

    def find_shared_groups(deferred_col: str, other_col: str) -> DataFrame:
        candidate_groups = skew_join(
            candidates,
            deferred.select("group", col("member").alias(deferred_col)),
            deferred_col,
        )
        other_members = large_members.select("group", col("member").alias(other_col))
        return skew_join(
            candidate_groups, other_members, ["group", other_col], "left_semi"
        ).select("a", "b", "group")

    return find_shared_groups("a", "b").union(find_shared_groups("b", "a")).distinct()


def find_frequent_itemsets(memberships: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets (sorted ``members``) in at least ``min_count`` groups, with the support count as ``shared``.

    An itemset is represented by its ``prefix`` and last ``member``. It is a candidate in a group only if it combines
    two frequent itemsets with a common prefix (the Apriori principle). Only members of frequent itemsets are
    collected, so their number is bounded by the mean group size divided by the relative support (``min_count`` as a
    fraction of all groups), regardless of the size of any one group.
    """
    occurrences = memberships.withColumn("prefix", F.slice(array("member"), 1, 0))
    levels = []
    while True:
        counts = occurrences.groupBy("prefix", "member").agg(count("*").alias("shared"))
        levels.append(materialize(counts.filter(col("shared") >= min_count)))
        members_by_prefix = materialize(
            skew_join(occurrences, levels[-1], ["prefix", "member"], "left_semi")
            .groupBy("group", "prefix")
            .agg(sort_array(collect_list("member")).alias("members"))
            .filter(size("members") > 1)
        )
        if members_by_prefix.isEmpty():
            return union_all(levels).select(
                array_append("prefix", col("member")).alias("members"), "shared"
            )
        occurrences = _pairs_within_blocks(members_by_prefix, "group", "prefix").select(
            "group",
            array_append("prefix", col("a")).alias("prefix"),
            col("b").alias("member"),
        )
