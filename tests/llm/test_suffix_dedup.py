"""Test suffix arrays against naive sorting and substring deduplication against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.queries import repeated_substrings
from quayside.llm.suffix_dedup import remove_repeated_substrings
from quayside.llm.suffix_sort import build_lcp_array, build_suffix_array
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows
from tests.support import collect_multiset


def compute_expected_dedup(rows, min_bytes):
    """Yield each document's ID, byte count, removed byte count, removed span count and remaining bytes."""
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[i : i + min_bytes]
        for content in contents
        for i in range(len(content) - min_bytes + 1)
    )
    for (doc_id, _), content in zip(rows, contents, strict=True):
        removed_mask = np.zeros(len(content), bool)
        for i in range(len(content) - min_bytes + 1):
            if window_counts[content[i : i + min_bytes]] > 1:
                removed_mask[i : i + min_bytes] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(content), int(removed_mask.sum()), sum(
            is_removed for is_removed, _ in groupby(removed_mask.tolist())
        ), kept_bytes


def removed(spark, rows, **options):
    result_df = remove_repeated_substrings(make_documents_df(spark, rows), **options)
    return collect_multiset(
        result_df, "doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=80).map(bytes),
    st.sampled_from([3, 8, 11, 100]),
)
def test_suffixes_are_sorted_to_requested_depth(content, depth):
    text = np.frombuffer(content, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [content[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(content)))
    assert prefixes == sorted(prefixes)
    assert build_lcp_array(text, suffix_array, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_dedup_is_exact_at_min_length_and_on_edge_cases(spark):
    at_min, below_min, repeated = (
        random_text(seed, 60).replace("é", "e")[:size]
        for seed, size in enumerate([200, 199, 230])
    )
    texts = [
        f"A{at_min}B",
        f"C{at_min}",
        at_min[:100],
        at_min[100:],
        f"D{below_min}E",
        f"F{below_min}G",
        f"{repeated}|{repeated}",
    ]
    long_text = random_text("long", 30_000)
    rows = with_edge_case_rows([*texts, long_text, long_text[32_600:33_100], "é" * 150])
    assert removed(spark, rows) == Counter(compute_expected_dedup(rows, 200))


@pytest.mark.parametrize("length", [21, 200])
def test_splitting_skewed_anchors_preserves_result(spark, length):
    rng = random.Random(length)
    passage = random_text("passage", length // 3)
    substrings = [
        passage[rng.randrange(length) : -rng.randrange(1, length)] for _ in range(60)
    ]
    texts = [
        f"{random_text(seed, 40)}{substring}{random_text(-seed - 1, 40)}"
        for seed, substring in enumerate(substrings)
    ]
    rows = with_edge_case_rows(
        [*texts, *("".join(rng.choices("ab", k=900)) for _ in range(4))]
    )
    assert removed(spark, rows, min_bytes=length, block_bytes=2 * length) == Counter(
        compute_expected_dedup(rows, length)
    )


def test_partial_utf8_character_is_dropped_from_text(spark):
    shared_prefix = random_text(1, 50)
    result_df = remove_repeated_substrings(
        make_documents_df(
            spark, [(1, f"{shared_prefix}é one"), (2, f"{shared_prefix}è two")]
        )
    )
    assert collect_multiset(
        result_df, "kept_bytes", "text", "document.spans"
    ) == Counter([(b"\xa9 one", " one", "extra"), (b"\xa8 two", " two", "extra")])


def test_empty_input_returns_no_rows(spark):
    assert not removed(spark, [])


def test_query_matches_brute_force_on_sample_data(spark, samples):
    documents = pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    expected = compute_expected_dedup(
        [(row["doc_id"], row["text"]) for row in documents], 200
    )
    result_df = repeated_substrings(spark, str(samples / "sf0.001"))
    assert collect_multiset(result_df) == Counter(
        (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in expected
    )
