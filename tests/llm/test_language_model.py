"""Test the forward-backward algorithm against brute force, counts against SQL, and the model on held-out text."""

import zlib
from collections import Counter
from itertools import pairwise, product
from math import isfinite, log10, prod

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.hidden_markov import HiddenMarkovModel
from quayside.llm.language_model import (
    END_SYMBOL,
    train_language_model,
    compute_word_classes,
)
from quayside.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    random_text,
    with_edge_case_rows,
    split_words,
)

SEQUENCES = [[0, 3, 3], [2], [1, 0, 2, 2, 3], [3, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def state_path_probabilities(chain, sequence):
    return {
        states: chain.initial[states[0]]
        * prod(chain.transitions[transition] for transition in pairwise(states))
        * prod(chain.emissions[sequence, states])
        for states in product(range(3), repeat=len(sequence))
    }


def reference_score(model, word_counts, text):
    """Score ``text`` with the forward algorithm one token at a time, deriving emissions from the corpus counts."""
    frequent_words = model.lookup.words[: model.lookup.n_frequent].tolist()
    symbol_by_word = {
        word: symbol for symbol, word in enumerate(frequent_words, start=END_SYMBOL + 1)
    }
    words = split_words(lower_ascii(text))
    rare_words = [word for word in {*word_counts, *words} if word not in symbol_by_word]
    class_by_word = dict(
        zip(
            rare_words,
            compute_word_classes(pa.array(rare_words, pa.string())),
            strict=True,
        )
    )
    class_totals = np.full(END_SYMBOL, 0.5)
    for word in word_counts.keys() - symbol_by_word.keys():
        class_totals[class_by_word[word]] += word_counts[word] + 0.5

    def get_emission_probs(word):
        if word in symbol_by_word:
            return model.chain.emissions[symbol_by_word[word]]
        return (
            model.chain.emissions[class_by_word[word]]
            * (word_counts[word] + 0.5)
            / class_totals[class_by_word[word]]
        )

    state_probs, score = model.chain.initial, 0
    for likelihood in [
        *map(get_emission_probs, words),
        model.chain.emissions[END_SYMBOL],
    ]:
        state_probs = state_probs * likelihood
        score += log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ model.chain.transitions
    return score


def test_likelihoods_match_sum_over_all_paths(chain):
    expected = [
        log10(sum(state_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_match_weighted_sum_over_all_paths(chain):
    expected = HiddenMarkovModel(*map(np.zeros_like, chain))
    for sequence in SEQUENCES:
        weights = state_path_probabilities(chain, sequence)
        for states, weight in weights.items():
            posterior = weight / sum(weights.values())
            expected.initial[states[0]] += posterior
            np.add.at(
                expected.transitions, (list(states[:-1]), list(states[1:])), posterior
            )
            np.add.at(expected.emissions, (sequence, list(states)), posterior)
    assert np.vstack(chain.expected_counts(SYMBOLS, LENGTHS)) == pytest.approx(
        np.vstack(expected)
    )


def test_scores_match_reference_for_edge_case_rows_and_words_missing_from_lookup(spark):
    training_rows = with_edge_case_rows(
        [f"{random_text(seed % 3, 30)} {random_text(seed, 20)}" for seed in range(40)]
    )
    model = train_language_model(
        make_documents_df(spark, training_rows), iterations=2, lookup_words=100
    )
    word_counts = Counter(
        word for _, text in training_rows for word in split_words(lower_ascii(text))
    )
    assert 0 < len(model.lookup.words) <= 100 < len(word_counts)

    rows = [
        *training_rows,
        (500, f"{random_text(1, 30)} {random_text('unseen', 20_000)}"),
    ]
    expected = [
        (
            reference_score(model, word_counts, text),
            doc_id,
            1 + sum(word in word_counts for word in split_words(lower_ascii(text))),
        )
        for doc_id, text in rows
    ]
    actual = (
        model.score(make_documents_df(spark, rows))
        .select("score", "doc_id", "n_known")
        .collect()
    )
    assert Counter(row[1:] for row in actual) == Counter(row[1:] for row in expected)
    assert sorted(row[0] for row in actual) == pytest.approx(
        sorted(row[0] for row in expected), rel=1e-9
    )


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_language_model(make_documents_df(spark, []), iterations=1)
    (row,) = model.score(make_documents_df(spark, [(1, "never seen")])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0)
    assert isfinite(row.score) and row.base_score == pytest.approx(0)
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(spark, samples):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = sorted(conn.execute(UNIGRAM_SCORES_SQL).fetchall())
    actual = sorted(language_model_scores(spark, str(samples / "sf0.01")).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
