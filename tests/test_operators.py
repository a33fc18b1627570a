"""Test the operators against plain Python references, with thresholds low enough to exercise skew handling."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col

from quayside.operators import cooccurrence, graphs
from quayside.operators.joins import skew_join
from quayside.operators.ranks import percentiles
from quayside.operators.sequences import with_previous, with_running_totals
from tests.support import collect_multiset, create_df, lookup


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def sequences(draw):
    """Return sorted positions for each group. One group is much larger than the others to simulate skew."""
    return {
        group: sorted(draw.sample(range(-50, 500), size))
        for group, size in [("hot", 120), ("a", 5), ("", 1)]
    }


def create_df_from_groups(spark, groups, schema):
    return create_df(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        schema,
    )


def test_running_totals_carry_across_chunks(spark, sequences):
    input_df = create_df_from_groups(spark, sequences, "group string, position int")
    totals_df = with_running_totals(
        input_df, "group", "position", {"sum": col("position")}, chunk_length=16
    )
    assert collect_multiset(
        totals_df, "group", "position", "sum_before", "sum_total"
    ) == Counter(
        (group, position, sum_before, sum(positions))
        for group, positions in sequences.items()
        for position, sum_before in zip(positions, accumulate(positions, initial=0))
    )


@pytest.mark.parametrize("chunk_length", [10, 1_000])
def test_with_previous_returns_preceding_row_in_group(spark, sequences, chunk_length):
    input_df = create_df_from_groups(spark, sequences, "group string, position int")
    lagged_df = with_previous(
        input_df, "group", ["position"], ["position"], chunk_length
    )
    assert collect_multiset(
        lagged_df, "group", "previous.position", "position"
    ) == Counter(
        (group, *pair)
        for group, positions in sequences.items()
        for pair in pairwise([None, *positions])
    )


def test_percentiles_match_nearest_rank_method(spark, draw):
    groups = {
        group: sorted(draw.choices([-3, 0, 1, 2, 10**6], k=size))
        for group, size in enumerate([1, 2, 21, 100])
    }
    counts_df = (
        create_df_from_groups(spark, groups, "group int, value int")
        .groupBy("group", "value")
        .count()
    )
    assert collect_multiset(
        percentiles(counts_df, "group", "value", "count", {"median": 50, "high": 95})
    ) == Counter(
        (
            group,
            *(
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (50, 95)
            ),
        )
        for group, values in groups.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right_df = create_df(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    assert collect_multiset(
        skew_join(left_df, right_df, "key", how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def count_frequent_itemsets(groups, sizes, min_count):
    counts = Counter(
        itemset
        for group in groups.values()
        for size in sizes
        for itemset in combinations(group, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(("min_count", "block_size"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pair_counts_are_exact_for_large_groups(
    spark, draw, min_count, block_size
):
    sizes = [30, 25, 25, 12, 9, *draw.choices(range(1, 5), k=40)]
    groups = {
        group: sorted(draw.sample(range(30), size)) for group, size in enumerate(sizes)
    }
    pairs_df = cooccurrence.find_frequent_pairs(
        create_df_from_groups(spark, groups, "group int, member int"),
        min_count,
        block_size,
    )
    assert lookup(pairs_df, "struct(a, b)", "shared") == count_frequent_itemsets(
        groups, [2], min_count
    )


def test_finds_all_itemsets_meeting_min_support(spark, draw):
    sizes = [12, *draw.choices(range(1, 8), k=60)]
    groups = {
        group: sorted(draw.sample(range(12), size)) for group, size in enumerate(sizes)
    }
    itemsets = cooccurrence.find_frequent_itemsets(
        create_df_from_groups(spark, groups, "group int, member int"), 4
    ).collect()
    expected = count_frequent_itemsets(groups, range(1, 13), 4)
    assert max(map(len, expected)) >= 4
    assert sorted((tuple(members), support) for members, support in itemsets) == sorted(
        expected.items()
    )


def test_connected_components_handles_long_chains_and_hubs(spark, draw):
    chain = draw.sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((120, leaf) for leaf in range(100, 120)),
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    assert lookup(
        graphs.connected_components(create_df(spark, edges, "a int, b int")),
        "node",
        "root",
    ) == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(101, 121), 100),
        301: 300,
    }


@pytest.mark.parametrize("slice_length", [1, 1_000])
def test_page_rank_redistributes_dangling_node_scores(spark, slice_length):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2)]
    scores, out_weights = dict.fromkeys(range(5), 0.2), {0: 4, 1: 1, 2: 4}
    for _ in range(7):
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.1 / 5 + 0.9 * (contributions[node] + (scores[3] + scores[4]) / 5)
            for node in scores
        }
    edges_df = create_df(spark, edges, "source long, target long, weight long")
    ranks_df = graphs.page_rank(
        spark.range(5).toDF("node"),
        edges_df,
        iterations=7,
        damping=0.9,
        slice_length=slice_length,
    )
    assert lookup(ranks_df, "node", "score") == pytest.approx(scores)
