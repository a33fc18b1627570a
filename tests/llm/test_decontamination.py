"""Test block-max WAND against exhaustive scoring, and leak detection on injected synthetic benchmark items."""

from collections import Counter
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm.bm25 import InvertedIndex
from quayside.llm.decontamination import find_leaks
from quayside.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_multiset, create_df, lookup, get_physical_plan

ITEM_SCHEMA = "item_id long, question string, answer string"


def bm25_weights(entries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    for entry in entries:
        yield {
            term: log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }


@pytest.mark.parametrize("block_postings", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.07, 0.41, 0.83])
def test_search_returns_exactly_the_entries_above_the_threshold(
    threshold, block_postings
):
    rng = np.random.default_rng(0)
    entries, queries = (
        [rng.zipf(1.3, rng.integers(1, 40)).tolist() for _ in range(n)]
        for n in (150, 60)
    )
    queries += entries[:5]
    expected_scores = {
        (query, entry): sum(weights.get(term, 0) for term in set(terms))
        / sum(weights.values())
        for entry, weights in enumerate(bm25_weights(entries))
        for query, terms in enumerate(queries)
    }
    index = InvertedIndex(
        [np.array(entry, np.uint64) for entry in entries], block_postings=block_postings
    )
    term_ids = index.term_ids(np.concatenate(queries).astype(np.uint64))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    query, entry, score = index.search(
        query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )

    pairs = list(zip(query.tolist(), entry.tolist(), strict=True))
    assert sorted(pairs) == sorted(
        pair for pair, value in expected_scores.items() if value >= threshold
    )
    assert score == pytest.approx([expected_scores[pair] for pair in pairs], abs=1e-5)


@pytest.mark.parametrize("max_index_bytes", [2**23, 2000])
def test_flags_only_documents_with_injected_items(spark, max_index_bytes):
    question = random_text("q", 30)
    answer = random_text("a", 40)
    long_question = random_text("long", 400)
    short_question = random_text("b", 9)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, None),
        (3, short_question, "yes"),
        (None, short_question, "yes"),
    ]
    items += [(4, None, None), (5, "one", "")]
    expected_leaks_by_text = {
        f"{question} {answer}": [(1, 1.0, 1.0)],
        question.upper().replace(" ", ",\xa0“\n"): [(1, 1.0, 0.0)],
        replace_words(answer, 10, 30): [(1, 0.0, 0.95)],
        long_question: [(2, 1.0, None)],
        f"yes, {short_question}": [(None, 1.0, 1.0), (3, 1.0, 1.0)],
        " ".join(sorted(split_words(question))): [],
        " ".join(split_words(long_question)[:60]): [],
    }
    texts = [
        f"{random_text(seed, 85 + 20_000 * seed)} {text} {random_text(-seed - 0.5, 99)}"
        for seed, text in enumerate(expected_leaks_by_text)
    ]
    rows = with_edge_case_rows(texts)
    result = find_leaks(
        make_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        max_index_bytes=max_index_bytes,
    ).collect()

    assert Counter((row.doc_id, row.document.text) for row in result) == Counter(rows)
    actual = {
        row.doc_id: [(leak[0], *leak[2:]) for leak in row.leaks]
        for row in result
        if row.contaminated
    }
    assert actual == {
        doc_id: leaks
        for doc_id, leaks in enumerate(expected_leaks_by_text.values())
        if leaks
    }


def test_finds_item_at_every_offset_without_shuffle(spark):
    item = random_text("item", 64)
    docs = create_df(
        spark,
        [(offset, f"{random_text(offset, offset)} {item}") for offset in range(200)],
        "doc_id long, text string",
    )
    result = find_leaks(docs, create_df(spark, [(1, item, None)], ITEM_SCHEMA))
    assert collect_multiset(result, "leaks[0].score") == {(1.0,): 200}
    assert "Exchange" not in get_physical_plan(result)


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(
        make_documents_df(spark, []),
        create_df(spark, [(1, random_text(1, 20), None)], ITEM_SCHEMA),
    ).isEmpty()
    assert collect_multiset(
        find_leaks(
            make_documents_df(spark, [(1, "a")]), create_df(spark, [], ITEM_SCHEMA)
        ),
        "contaminated",
    ) == {(False,): 1}


def test_query_flags_sample_documents_containing_benchmark_text(spark, samples):
    folder = samples / "sf0.01"
    items = [
        split_words(text)
        for text in pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    ]
    halves = [
        " ".join(half)
        for words in items
        for half in (words[: len(words) // 2], words[len(words) // 2 :])
    ]
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: " ".join(split_words(row["text"])) for row in rows}
    expected = {
        doc_id: any(half in text for half in halves) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        lookup(benchmark_leaks(spark, str(folder)), "doc_id", "contaminated")
        == expected
    )
