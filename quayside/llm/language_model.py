"""A word-level hidden Markov language model, trained on a full corpus with the Baum-Welch algorithm.

A text is tokenized into ASCII-lowercased words plus one end token. Each state emits a *symbol*: the end token, a
frequent word, or a suffix-based class of the remaining words. A class emits each of its words in proportion to the
smoothed count, with one extra pseudocount for unseen words. This bounds the size of the broadcast matrices, while every
word in the corpus keeps its own probability in a distributed vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from quayside.llm.arrays import (
    sliding_eight_byte_view,
    expand_counts,
    flatten_bytes,
    mix64,
    split_words,
)
from quayside.llm.documents import with_row_key
from quayside.llm.hidden_markov import HiddenMarkovModel
from quayside.llm.tasks import (
    chunk_slices,
    map_chunks,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.operators.joins import skew_join
from quayside.storage.scratch import release

# Additive smoothing pseudocount for each token. All unseen words share a single pseudocount.
SMOOTHING = 0.5

# Symbol id order: word classes, the end token, then frequent words.
N_CLASSES = 1024
END_SYMBOL = N_CLASSES
_MAX_SYMBOLS = 2**14
_MIN_SYMBOL_COUNT = 8

_MAX_LOOKUP_WORD_BYTES = 32
# Weight, in tokens, of the prior that shrinks each state's emissions towards the corpus frequencies.
_PRIOR_TOKENS = 2000
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class WordLookup:
    """Broadcast lookup of the most common ``words`` and their ``counts``. The first ``n_frequent`` are symbols."""

    words: pa.Array
    counts: np.ndarray
    n_frequent: int

    def tokenize(self, texts: pa.Array) -> "Tokens":
        """Tokenize the texts and map each token to its symbol id."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = END_SYMBOL + 1 + rank
        is_infrequent = rank >= self.n_frequent
        symbols[is_infrequent] = compute_word_classes(words.filter(is_infrequent))
        n_words = np.bincount(text_indices, minlength=len(texts))
        return Tokens(
            words,
            text_indices,
            rank,
            np.insert(symbols, np.cumsum(n_words), END_SYMBOL).astype(np.uint16),
            n_words + 1,
        )


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts.

    Each word has a text index (``owner``) and a ``rank`` in the ``WordLookup``. ``symbols`` holds the symbol ids and
    ``lengths`` the token count per text, both including end tokens.
    """

    words: pa.Array
    owner: np.ndarray
    rank: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds each ``word`` and its ``count``; the totals include the end token."""

    chain: HiddenMarkovModel
    lookup: WordLookup
    class_mass: np.ndarray
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` and log10 probability (``score``).

        ``base_score`` is the log10 probability under a smoothed unigram model. A null or empty text is a single end
        token, and a long text is scored as one sequence. Returns one row per input row, including those with null or
        duplicate ids; other columns are ignored. Only words missing from the lookup are joined with the vocabulary.
        """
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.chain, self.lookup, self.class_mass)
        )
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
        partial_scores = map_chunks(
            with_row_key(documents)["doc_id", "text"],
            "text",
            partial(_score_documents, model_broadcast),
            schema,
            _CHUNK_BYTES,
        )
        partial_scores = materialize_with_shuffle_cleanup(
            partial_scores.withColumn("row_no", monotonically_increasing_id())
        )

        rare_words = skew_join(
            partial_scores.select("row_no", explode("rare").alias("word")),
            self.vocabulary,
            "word",
        )
        # Correct for rare words having been scored as unseen. Sum as decimals so the result is order-independent.
        correction = F.sum(
            F.log10(col("count") / SMOOTHING + 1).cast("decimal(18, 15)")
        ).cast("double")
        corrections = rare_words.groupBy("row_no").agg(
            count("*").alias("n_found"), correction.alias("gain")
        )
        log_normalizer = log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        base_score = (
            col("log_counts")
            + log10(self.n_texts + SMOOTHING)
            - col("n_tokens") * log_normalizer
        )
        return (
            partial_scores.join(corrections, "row_no", "left")
            .fillna(0, ["n_found", "gain"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("n_found") + int(self.n_texts > 0)).alias(
                    "n_known"
                ),
                (base_score + col("gain")).alias("base_score"),
                (col("score") + col("gain")).alias("score"),
            )
        )


def train_language_model(
    documents: DataFrame,
    n_states: int = 8,
    iterations: int = 6,
    sequence_tokens: int = 256,
    lookup_words: int = 2**18,
    seed: int = 0,
) -> LanguageModel:
    """Build the corpus vocabulary, then fit the HMM in ``iterations`` passes over all tokens.

    Training texts are split into sequences of at most ``sequence_tokens`` to bound memory use in the backward pass.
    ``lookup_words`` limits the size of the broadcast lookup. Duplicate rows are all counted, and null texts are treated
    as empty. An empty corpus produces a model with an empty vocabulary that still returns finite scores.
    """
    texts = with_row_key(documents).select("text")
    word_counts = map_chunks(
        texts, "text", _count_words, "word string, class int, count long", _CHUNK_BYTES
    )
    vocabulary = materialize_with_shuffle_cleanup(
        word_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    lookup = _build_word_lookup(vocabulary, lookup_words)

    lookup_broadcast = documents.sparkSession.sparkContext.broadcast(lookup)
    encode = partial(_encode_sequences, lookup_broadcast, sequence_tokens)
    sequences = materialize_with_shuffle_cleanup(
        map_chunks(texts, "text", encode, "symbols binary", _CHUNK_BYTES)
    )

    n_texts, (n_words, n_distinct) = texts.count(), _compute_class_totals(vocabulary)
    frequent_mass = lookup.counts[: lookup.n_frequent] + SMOOTHING
    frequent_mass_by_class = np.bincount(
        compute_word_classes(lookup.words[: lookup.n_frequent]),
        frequent_mass,
        N_CLASSES,
    )
    class_mass = n_words + SMOOTHING * (n_distinct + 1) - frequent_mass_by_class
    symbol_mass = np.concatenate([class_mass, [n_texts + SMOOTHING], frequent_mass])

    hmm = baum_welch(
        sequences, symbol_mass / symbol_mass.sum(), n_states, iterations, seed
    )
    release(sequences)
    totals = (
        n_texts,
        int(n_words.sum()) + n_texts,
        int(n_distinct.sum()) + (n_texts > 0),
    )
    return LanguageModel(hmm, lookup, class_mass, vocabulary.drop("class"), *totals)


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit an HMM to sequences of 16-bit ``symbols``, aggregating expected counts per partition and then globally.

    Emissions are initialized by randomly perturbing the symbol ``frequencies``. Self-transition probabilities start
    high so that states can converge on languages and topics within a few iterations.
    """
    noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), n_states))
    hmm = _build_normalised_hmm(
        np.ones(n_states),
        1 + 30 * n_states * np.eye(n_states),
        frequencies[:, None] * noise,
    )
    states = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["event int", *(f"{state} double" for state in states)])
    for _ in range(iterations):
        hmm_broadcast = sequences.sparkSession.sparkContext.broadcast(
            [params.astype(np.float32) for params in hmm]
        )
        partition_counts = map_partitions(
            sequences, partial(_compute_expected_counts, hmm_broadcast, states), schema
        )
        total_counts = (
            partition_counts.groupBy("event")
            .agg(*[F.sum(state).alias(state) for state in states])
            .toArrow()
        )
        hmm_broadcast.unpersist()
        counts = np.zeros((1 + n_states + len(frequencies), n_states))
        counts[total_counts["event"].to_numpy()] = np.column_stack(
            [total_counts[state].to_numpy() for state in states]
        )
        initial, transitions, emissions = np.split(counts, [1, 1 + n_states])
        hmm = _build_normalised_hmm(
            initial[0] + 1,
            transitions + 1,
            emissions + _PRIOR_TOKENS * frequencies[:, None],
        )
    return hmm


def compute_word_classes(words: pa.Array) -> np.ndarray:
    """Assign each word to a class by hashing its last three bytes."""
    data, offsets = flatten_bytes(words)
    suffix_lengths = np.minimum(np.diff(offsets), 3)
    suffixes = sliding_eight_byte_view(data)[offsets[1:] - suffix_lengths] & (
        (1 << 8 * suffix_lengths) - 1
    ).view(np.uint64)
    return (mix64(suffixes) % N_CLASSES).astype(np.int32)


def _build_normalised_hmm(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _build_word_lookup(vocabulary: DataFrame, limit: int) -> WordLookup:
    """Build a lookup of up to ``limit`` of the most common short words. Tied words are included only if all fit."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_LOOKUP_WORD_BYTES)
    histogram = (
        short_words.groupBy(col("count").alias("level"))
        .count()
        .orderBy(desc("level"))
        .limit(limit)
        .toArrow()
    )
    eligible_counts = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    table = short_words.filter(
        col("count") >= int(eligible_counts[-1]) if len(eligible_counts) else lit(False)
    ).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    counts = table["count"].to_numpy()
    n_frequent = min(
        int((counts >= _MIN_SYMBOL_COUNT).sum()), _MAX_SYMBOLS - END_SYMBOL - 1
    )
    return WordLookup(table["word"].combine_chunks(), counts, n_frequent)


def _compute_class_totals(vocabulary: DataFrame) -> np.ndarray:
    """Count the tokens and distinct words in each class."""
    totals = np.zeros((2, N_CLASSES), np.int64)
    for word_class, *counts in (
        vocabulary.groupBy("class").agg(F.sum("count"), count("*")).collect()
    ):
        totals[:, word_class] = counts
    return totals


def _count_words(texts: pa.RecordBatch) -> dict:
    words, counts = (
        split_words(pc.ascii_lower(texts["text"]))[0].value_counts().flatten()
    )
    return {"word": words, "class": compute_word_classes(words), "count": counts}


def _encode_sequences(lookup: Broadcast, limit: int, texts: pa.RecordBatch) -> dict:
    tokens = lookup.value.tokenize(texts["text"])
    sequence_starts = np.flatnonzero(expand_counts(tokens.lengths)[1] % limit == 0)
    return {
        "symbols": [
            sequence.tobytes()
            for sequence in np.split(tokens.symbols, sequence_starts[1:])
        ]
    }


def _compute_expected_counts(
    shared: Broadcast, states: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield a partition's expected initial, transition and emission counts, with one row per observed event."""
    hmm = HiddenMarkovModel(*shared.value)
    counts = np.zeros(np.vstack(hmm).shape)
    for batch in batches:
        for chunk in chunk_slices(batch["symbols"]):
            data, offsets = flatten_bytes(batch["symbols"][chunk])
            counts += np.vstack(
                hmm.expected_counts(data.view(np.uint16), np.diff(offsets) // 2)
            )
    events = np.flatnonzero(counts.any(axis=1))
    yield {"event": events, **dict(zip(states, counts[events].T, strict=True))}


def _score_documents(shared: Broadcast, documents: pa.RecordBatch) -> dict:
    """Score texts, treating words missing from the lookup as unseen and returning them in ``rare``."""
    hmm, lookup, class_mass = shared.value
    tokens = lookup.tokenize(documents["text"])

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owner, values, documents.num_rows)

    log_counts = np.log10(np.append(lookup.counts, 0) + SMOOTHING)[tokens.rank]
    log_class_mass = np.log10(class_mass).take(
        tokens.symbols[tokens.symbols != END_SYMBOL], mode="clip"
    )
    log_prob_in_class = np.where(
        tokens.rank >= lookup.n_frequent, log_counts - log_class_mass, 0
    )
    is_rare = tokens.rank == len(lookup.words)
    n_rare = np.bincount(tokens.owner[is_rare], minlength=documents.num_rows)
    return {
        "doc_id": documents["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": tokens.lengths - 1 - n_rare,
        "log_counts": sum_per_text(log_counts),
        "score": hmm.log10_likelihoods(tokens.symbols, tokens.lengths)
        + sum_per_text(log_prob_in_class),
        "rare": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_rare)), tokens.words.filter(is_rare)
        ),
    }
