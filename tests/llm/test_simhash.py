"""Test SimHash fingerprints against a per-bit majority vote, and clusters against all-pairs comparison."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from quayside.llm.queries import near_duplicates
from quayside.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    reference_components,
    lower_ascii,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, create_df


def compute_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_clusters(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = reference_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 2
    )
    return Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min({rows[index][0] for index in component} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, component in zip(
            rows, fingerprints, components, strict=True
        )
    )


def test_clusters_match_brute_force_on_edge_case_rows(spark):
    original = random_text(1, 3000)
    rows = with_edge_case_rows(
        [
            original,
            original.upper(),
            replace_words(original, 9),
            "tie of four words",
            random_text(2, 20_000),
        ]
    )
    result = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_multiset(
        result, "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id"
    ) == compute_expected_clusters(rows)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance
):
    rng = random.Random(distance)
    bits = [
        1,
        2,
        4,
        8,
        2**31,
        2**32,
        2**40,
        2**62,
        -(2**63),
        *(2**bit for bit in range(10, 10 + 3 * distance)),
    ]
    fingerprints = list(
        {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(120)}
    )
    edges = set(
        collect_multiset(
            build_fingerprint_edges(
                create_df(spark, zip(fingerprints), "fingerprint long"), distance
            )
        )
    )
    expected = reference_components(
        fingerprints,
        lambda left, right: ((left ^ right) % 2**64).bit_count() <= distance,
    )
    assert (
        reference_components(fingerprints, lambda *pair: tuple(sorted(pair)) in edges)
        == expected
    )
    assert distance == 0 or 1 < max(map(len, expected)) < len(fingerprints)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (random_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, " "),
    ]
    docs = make_documents_df(
        spark, [*rows, *((doc_id, text_a) for doc_id in range(10, 500))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    assert collect_multiset(
        near_duplicates(spark, str(samples / "sf0.001"))
    ) == compute_expected_clusters(rows)
