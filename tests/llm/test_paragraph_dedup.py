"""Test paragraph clustering against all-pairs comparison, and deduplication of injected passages."""

import random
import textwrap
from collections import Counter

import pytest

from quayside.llm import similar_texts
from quayside.llm.paragraph_dedup import deduplicate_paragraphs, tune_lsh_bands
from quayside.llm.queries import repeated_paragraphs
from quayside.llm.similar_texts import SimilarityConfig, find_similar_components
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    reference_components,
    random_text,
    split_words,
)
from tests.support import collect_multiset, create_df, lookup


def shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def are_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99), (0.9, 0.999), (0.3, 0.99), (1, 0.99)]
)
def test_lsh_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, hashes_per_band = tune_lsh_bands(threshold, recall)
    assert (
        1 - (1 - threshold**hashes_per_band) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**hashes_per_band) ** bands
    )


@pytest.mark.parametrize("tile_texts", [8, 1000])
def test_large_bucket_components_match_brute_force(spark, monkeypatch, tile_texts):
    monkeypatch.setattr(similar_texts, "_LINKS_AT_ONCE", 10 * tile_texts)
    rng, texts = random.Random(0), [random_text(seed, 50) for seed in range(3)]
    for index in range(200):
        variant = replace_words(
            rng.choice(texts),
            *rng.sample(range(50), rng.choice([1, 1, 2])),
            mark=index % 7,
        )
        texts.append(" ".join(split_words(variant)[: rng.choice([46, 50, 50])]))
    texts = sorted(set(texts))
    rows = [(0, bytes([node]), text.encode(), 1) for node, text in enumerate(texts)]
    members = create_df(
        spark, rows, "bucket long, node binary, text binary, copies long"
    )
    actual = find_similar_components(
        members.drop("text"), members["node", "text"], SimilarityConfig(), tile_texts
    )

    components = reference_components(list(map(shingles, texts)), are_similar)
    expected = {
        bytes([node]): bytes([min(component)])
        for node, component in enumerate(components)
        if min(component) != node
    }
    assert len(set(expected.values())) > 10
    assert lookup(actual, "node", "root") == expected


@pytest.fixture(scope="module")
def corpus():
    boilerplate = random_text("boiler", 30)
    passage = random_text("passage", 51)
    rows = {
        1: f"short line\n{random_text(1, 30)}\n{boilerplate}",
        2: f"short line\n{boilerplate.upper().replace('É', 'é')}\n{random_text(2, 30)}\n{random_text(2, 30)}",
        3: replace_words(boilerplate, 15),
        4: None,
        5: "",
        6: f"{random_text('long', 200_000)}\n{boilerplate}",
    }
    rows |= {
        100
        + seed: f"{random_text(100 + seed, 90 + seed)} {passage} {random_text(-100.5 - seed, 200)}"
        for seed in range(40)
    }
    rows[200] = textwrap.fill(
        f"{random_text(200, 40)} {passage} {random_text(201, 40)}"
    )
    rows |= {
        210: f"{passage} {random_text(210, 90)}",
        211: f"{random_text(211, 90)} {passage}",
    }
    rows[212] = "\t\r\n".join(split_words(passage.upper().replace("É", "é")))
    for doc_id, (line_above, line_below) in enumerate(
        [("a b c d e f", "u v w x y z"), ("one d e f", "u v two")], 300
    ):
        rows[doc_id] = f"{line_above}\n{random_text(300, 26)}\n{line_below}"
    rows[302] = f"three b c d e f\n{random_text(300, 26)}\nu v w x y four"
    for doc_id in (*range(3049, 3110), *range(4049, 4110)):
        duplicate_passage = random_text(f"pasted {doc_id % 1000}", doc_id % 1000)
        rows[doc_id] = (
            f"{random_text(doc_id, 60)} {duplicate_passage} {random_text(doc_id + 0.5, 60)}"
        )
    for seed in range(1000, 1400, 2):
        rows |= {
            seed: random_text(seed, 49),
            seed + 1: replace_words(random_text(seed, 49), 24),
        }
    return rows | {duplicate_id: boilerplate for duplicate_id in range(2000, 3000)}


@pytest.fixture(scope="module")
def cleaned(spark, corpus):
    return lookup(
        deduplicate_paragraphs(make_documents_df(spark, corpus.items())),
        "doc_id",
        "text",
    )


def test_keeps_first_occurrence_and_dissimilar_or_short_paragraphs(corpus, cleaned):
    assert [cleaned[doc_id] for doc_id in (1, 3, 4, 5)] == [
        corpus[1],
        corpus[3],
        "",
        "",
    ]
    assert cleaned[2] == f"short line\n{random_text(2, 30)}\n"
    assert cleaned[6] == corpus[6].removesuffix(random_text("boiler", 30))
    assert {cleaned[duplicate_id] for duplicate_id in range(2000, 3000)} == {""}


def test_meets_target_recall_for_pairs_at_similarity_threshold(corpus, cleaned):
    assert all(cleaned[seed] == corpus[seed] for seed in range(1000, 1400, 2))
    assert sum(cleaned[seed] == "" for seed in range(1001, 1400, 2)) >= 195


def test_keeps_only_first_occurrence_of_passage_in_dissimilar_paragraphs(
    corpus, cleaned
):
    assert cleaned[100] == corpus[100]
    for doc_id in range(101, 140):
        before, after = corpus[doc_id].split(random_text("passage", 51))
        assert cleaned[doc_id] == before + after.lstrip()


def test_removes_passage_spanning_many_short_lines(corpus, cleaned):
    assert split_words(cleaned[200]) == split_words(
        f"{random_text(200, 40)} {random_text(201, 40)}"
    )


def test_removes_passage_at_text_boundaries_and_ignores_case_and_whitespace(cleaned):
    assert [cleaned[doc_id] for doc_id in (210, 211, 212)] == [
        random_text(210, 90),
        f"{random_text(211, 90)} ",
        "",
    ]


def test_fully_removes_passages_at_least_two_excerpts_long(corpus, cleaned):
    for n_words in range(49, 110):
        assert cleaned[3000 + n_words] == corpus[3000 + n_words]
        assert cleaned[4000 + n_words] == corpus[4000 + n_words].replace(
            f"{random_text(f'pasted {n_words}', n_words)} ", ""
        )


def test_removes_only_full_shingles_from_lines_adjacent_to_duplicate_paragraph(cleaned):
    assert cleaned[301] == "one d e f\nu v two"
    assert cleaned[302] == "three \nfour"


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    result = deduplicate_paragraphs(
        make_documents_df(
            spark, [(None, text_a), (7, text_a), (7, text_a), (7, text_b), (None, None)]
        )
    )
    assert collect_multiset(result, "doc_id", "text") == Counter(
        [(None, ""), (7, text_a), (7, text_a), (7, text_b), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(make_documents_df(spark, [])).isEmpty()


def test_query_removes_near_duplicate_paragraphs_from_sample_data(spark, samples):
    rows = repeated_paragraphs(spark, str(samples / "sf0.001")).collect()
    paragraphs = [
        shingles(line)
        for row in rows
        for line in row.text.split("\n")
        if len(split_words(line)) >= 50
    ]
    assert max(map(len, reference_components(paragraphs, are_similar))) == 1
    assert 0 < sum(row.n_removed > 0 for row in rows) < 0.4 * len(rows)
