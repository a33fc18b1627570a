"""Detect test items in training documents by querying a BM25 index of the items with each passage and verifying hits.

Items are split into index entries of at most ``ENTRY_WORDS`` words. Passages overlap by the same amount, so a copied
entry is fully contained in at least one passage and gets the maximum score. Words are lowercased alphanumeric runs.
The index terms are word bigrams; a clean passage shares too few of them to pass the first score bound.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from quayside.llm.arrays import expand_counts, find_words, flatten_bytes, window_hashes
from quayside.llm.bm25 import InvertedIndex
from quayside.llm.documents import with_row_key
from quayside.llm.tasks import chunk_udf, materialize_with_shuffle_cleanup
from quayside.storage.scratch import release

ENTRY_WORDS = 64
PASSAGE_STRIDE = 96

# A question or answer shorter than this would match by chance, so the two are indexed together.
_MIN_SEPARATE_WORDS = 16
_PASSAGE_BATCH_SIZE = 4096

_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a test item.

    Attributes:
        min_score: fraction of an entry's BM25 self-score that a passage must reach for the item to be a candidate.
        ngram_words: n-gram size. A word in the item overlaps if it is in an n-gram that also occurs in the document.
        min_overlap: minimum fraction of overlapping words in the item, or in a long question or answer on its own.
        min_words: minimum number of overlapping words. Shorter items could match by chance and are never reported.
    """

    min_score: float = 0.3
    ngram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = 2**23,
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, ``leaks`` and original row as ``document``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Each leak holds the item id, the best passage
    ``score``, and ``question_overlap`` and ``answer_overlap`` (null if that part has no words). Null texts are treated
    as empty and long texts are not truncated. Returns one row per input document, regardless of its id or other
    columns. Duplicate items are reported once, identical items with different ids are reported separately, and null
    item ids are preserved. If ``items`` is empty, no document is flagged.

    The search requires no shuffle. The total item size is computed first, and items are indexed in shards of about
    ``max_index_bytes``. Each additional shard costs another pass over the documents.
    """
    text_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("question", "answer")
    ]
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()
    n_shards = ceil((total_bytes or 0) / max_index_bytes)

    result_df = with_row_key(documents).select(
        "doc_id", "text", "document", array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    materialized_df = None
    for shard in range(n_shards):
        if shard:
            previous_df = materialized_df
            materialized_df = materialize_with_shuffle_cleanup(result_df)
            release(previous_df)
            result_df = materialized_df
        shard_leaks = _build_leaks_column(
            items.filter(pmod(xxhash64(*items.columns), lit(n_shards)) == shard), rule
        )
        result_df = result_df.withColumn("leaks", concat("leaks", shard_leaks))
    contaminated = (size("leaks") > 0).alias("contaminated")
    return result_df.select(
        "doc_id", contaminated, sort_array("leaks").alias("leaks"), "document"
    )


def _build_leaks_column(items: DataFrame, rule: LeakRule) -> Column:
    finder = items.sparkSession.sparkContext.broadcast(
        _LeakFinder(items.toArrow(), rule)
    )
    return chunk_udf(
        items.sparkSession, lambda texts: finder.value.leaks(texts), _LEAKS_SCHEMA
    )("text")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text within it."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # Treat non-ASCII spaces and punctuation in U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F as delimiters.
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    in_word[
        np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))[:, None]
        + np.arange(3)
    ] = False
    words = find_words(data, offsets, in_word)
    return words.hashes, np.searchsorted(words.starts, offsets)


class _LeakFinder:
    """Detects leaks for one shard of test items using a BM25 index."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        qa_pairs = zip(
            items["question"].to_pylist(), items["answer"].to_pylist(), strict=True
        )
        self._words, self._bounds = _words(
            pa.array([part for pair in qa_pairs for part in pair], pa.large_string())
        )
        entries = [
            (item_idx, entry)
            for item_idx in range(items.num_rows)
            for entry in self._entries(item_idx)
        ]
        self._item_of_entry = np.array([item_idx for item_idx, _ in entries], np.int64)
        self._index = (
            InvertedIndex([entry for _, entry in entries]) if entries else None
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the verified leaks for each text."""
        words, offsets = _words(texts)
        best_scores: dict[int, dict[int, float]] = defaultdict(dict)
        for text_idx, item_idx, score in (
            self._retrieve(words, offsets) if self._index else ()
        ):
            best_scores[text_idx][item_idx] = max(
                score, best_scores[text_idx].get(item_idx, 0)
            )
        leaks = [[] for _ in range(len(texts))]
        for text_idx, candidates in best_scores.items():
            ngrams = _Ngrams(words[offsets[text_idx] : offsets[text_idx + 1]])
            for item_idx, score in candidates.items():
                if overlaps := self._verify(item_idx, ngrams):
                    leaks[text_idx].append(
                        {
                            "item_id": self._item_ids[item_idx],
                            "score": score,
                            **overlaps,
                        }
                    )
        return leaks

    def _parts(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start, answer_start, end = self._bounds[2 * item_idx : 2 * item_idx + 3]
        return self._words[start:answer_start], self._words[answer_start:end]

    def _entries(self, item_idx: int) -> Iterator[np.ndarray]:
        parts: Sequence[np.ndarray] = self._parts(item_idx)
        if min(map(len, parts)) < _MIN_SEPARATE_WORDS:
            parts = [np.concatenate(parts)]
        for part in parts:
            if len(part) >= max(self._rule.min_words, 2):
                yield from (
                    window_hashes(entry, 2)
                    for entry in np.array_split(part, ceil(len(part) / ENTRY_WORDS))
                )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, score) for each passage-entry pair that meets the score threshold."""
        term_ids = self._index.term_ids(window_hashes(words, 2))
        text_idx, passage_idx = expand_counts(
            np.maximum(-((ENTRY_WORDS - np.diff(offsets)) // PASSAGE_STRIDE), 1)
        )
        starts = offsets[text_idx] + passage_idx * PASSAGE_STRIDE
        stops = np.clip(
            offsets[text_idx + 1] - 1, starts, starts + PASSAGE_STRIDE + ENTRY_WORDS - 1
        )
        indexed = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[indexed]
        starts = np.searchsorted(indexed, starts)
        stops = np.searchsorted(indexed, stops)
        for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            query_idx, positions = expand_counts(stops[batch] - starts[batch])
            terms = term_ids[starts[batch][query_idx] + positions]
            query_idx, entry_idx, scores = self._index.search(
                query_idx, terms, self._rule.min_score
            )
            columns = text_idx[batch][query_idx], self._item_of_entry[entry_idx], scores
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _verify(
        self, item_idx: int, ngrams: "_Ngrams"
    ) -> dict[str, float | None] | None:
        """Return the item's question and answer overlap ratios, or None if it does not meet the leak thresholds."""
        rule, (question, answer) = self._rule, self._parts(item_idx)
        overlap_mask = ngrams.cover(
            np.concatenate([question, answer]), rule.ngram_words
        )
        question_mask, answer_mask = (
            overlap_mask[: len(question)],
            overlap_mask[len(question) :],
        )
        masks = [
            overlap_mask,
            *(
                mask
                for mask in (question_mask, answer_mask)
                if len(mask) >= _MIN_SEPARATE_WORDS
            ),
        ]
        if not any(
            mask.sum() >= max(rule.min_words, rule.min_overlap * len(mask))
            for mask in masks
        ):
            return None
        # Also match the answer on its own, since a short answer may not directly follow its question.
        answer_mask = answer_mask | ngrams.cover(answer, rule.ngram_words)
        ratios = (
            float(mask.mean()) if len(mask) else None
            for mask in (question_mask, answer_mask)
        )
        return dict(zip(("question_overlap", "answer_overlap"), ratios, strict=True))


class _Ngrams:
    """Word n-gram hashes for one document, computed lazily and cached per n-gram size."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._by_length: dict[int, set[int]] = {}

    def cover(self, words: np.ndarray, n: int) -> np.ndarray:
        """Return a mask of the ``words`` in n-grams shared with the document. ``n`` is capped at ``len(words)``."""
        if not (n := min(n, len(words))):
            return np.zeros(0, bool)
        if n not in self._by_length:
            self._by_length[n] = set(window_hashes(self._words, n).tolist())
        is_shared = list(
            map(self._by_length[n].__contains__, window_hashes(words, n).tolist())
        )
        return np.convolve(is_shared, np.ones(n, bool))
