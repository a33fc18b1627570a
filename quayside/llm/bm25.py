"""A BM25 inverted index that answers threshold queries using block-max WAND (Ding and Suel, 2011).

Queries are processed as a batch, so each step of the algorithm is vectorised over all of their cursors.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import expand_counts, run_starts

# Fixed-point scale for impact scores. Impacts are rounded up to integers, so sums and bounds are exact.
_SCORE_SCALE = 2**24


class InvertedIndex:
    """An inverted index over documents, each a non-empty sequence of 64-bit terms.

    A query is a set of terms. Its BM25 score for a document is normalised by the score of the document's own terms,
    so that the same threshold works for short and long documents.
    """

    def __init__(
        self,
        documents: Sequence[np.ndarray],
        k1: float = 1.2,
        b: float = 0.75,
        block_postings: int = 8,
    ):
        self._n_entries = n_docs = len(documents)
        lengths = np.array([len(doc) for doc in documents])
        self._vocabulary, terms = np.unique(
            np.concatenate(documents), return_inverse=True
        )
        postings, tf = np.unique(
            self._key(terms, expand_counts(lengths)[0]), return_counts=True
        )
        term_id, doc_id = np.divmod(postings, n_docs + 1)

        doc_freq = np.bincount(term_id)
        idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        weight = (
            idf[term_id]
            * tf
            * (k1 + 1)
            / (tf + k1 * (1 - b + b * lengths[doc_id] / lengths.mean()))
        )
        impact = np.ceil(
            weight / np.bincount(doc_id, weight)[doc_id] * _SCORE_SCALE
        ).astype(np.int64)

        # Terminate each posting list with a zero-impact sentinel past the last document, where exhausted cursors stop.
        ends = np.cumsum(doc_freq)
        self._postings = np.insert(
            postings, ends, self._key(np.arange(len(ends)), n_docs)
        )
        self._impacts = np.insert(impact, ends, 0)
        term_id, position = expand_counts(doc_freq + 1)
        self._first_entry = self._postings[position == 0] % (n_docs + 1)
        self._term_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(position == 0)
        )
        block_starts = run_starts(
            term_id, position // block_postings, self._impacts == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = self._postings[np.append(block_starts[1:], len(term_id)) - 1]

    def term_ids(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(pa.array(terms), pa.array(self._vocabulary))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def search(
        self, query_id: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, document IDs and scores of all matches that score at least ``threshold``.

        ``query_id`` and ``term_ids`` are parallel arrays with one element per query term.
        """
        min_score = max(int(threshold * _SCORE_SCALE), 1)
        matches = [(np.zeros(0, np.int64),) * 3]
        query_id, doc_id, term_id = self._in_order(
            query_id, self._first_entry[term_ids], term_ids
        )
        distinct = run_starts(query_id, term_id)
        query_id, doc_id, term_id = (
            query_id[distinct],
            doc_id[distinct],
            term_id[distinct],
        )
        while len(query_id):
            # The pivot is the first document at which the cursors' cumulative upper bound reaches the threshold.
            starts = run_starts(query_id)
            n_cursors = np.diff(starts, append=len(query_id))
            upper_bounds = np.append(0, np.cumsum(self._term_max[term_id]))
            pivot_cursor = (
                np.searchsorted(upper_bounds, upper_bounds[starts] + min_score) - 1
            )
            has_pivot = pivot_cursor < starts + n_cursors
            if not has_pivot.any():
                break
            pivots = np.repeat(
                np.where(has_pivot, doc_id.take(pivot_cursor, mode="clip"), -1),
                n_cursors,
            )
            leading = np.flatnonzero(doc_id <= pivots)
            leading_starts = run_starts(query_id[leading])
            n_leading = np.diff(leading_starts, append=len(leading))
            pivot, base_keys = pivots[leading[leading_starts]], self._key(
                term_id[leading], 0
            )

            # If the block-max bound at the pivot is below the threshold, skip to the next block boundary or cursor.
            block_idx = np.searchsorted(self._block_last, base_keys + pivots[leading])
            is_candidate = (
                np.add.reduceat(self._block_max[block_idx], leading_starts) >= min_score
            )
            next_block_doc = (
                np.minimum.reduceat(
                    self._block_last[block_idx] - base_keys, leading_starts
                )
                + 1
            )
            next_cursor_doc = doc_id.take(starts[has_pivot] + n_leading, mode="clip")
            next_cursor_doc[n_leading == n_cursors[has_pivot]] = self._n_entries
            target_doc = np.where(
                is_candidate, pivot, np.minimum(next_block_doc, next_cursor_doc)
            )

            posting_idx = np.searchsorted(
                self._postings, base_keys + np.repeat(target_doc, n_leading)
            )
            at_pivot = self._postings[posting_idx] - base_keys == pivots[leading]
            score = np.add.reduceat(
                self._impacts[posting_idx] * at_pivot, leading_starts
            )
            matches.append(
                tuple(
                    column[score >= min_score]
                    for column in (query_id[leading[leading_starts]], pivot, score)
                )
            )

            doc_id[leading] = self._postings[posting_idx + at_pivot] - base_keys
            active = np.flatnonzero((pivots >= 0) & (doc_id < self._n_entries))
            query_id, doc_id, term_id = self._in_order(
                query_id[active], doc_id[active], term_id[active]
            )
        matched_queries, matched_docs, scores = map(
            np.concatenate, zip(*matches, strict=True)
        )
        return matched_queries, matched_docs, np.minimum(scores / _SCORE_SCALE, 1)

    def _key(self, term_id: np.ndarray, doc_id: np.ndarray | int) -> np.ndarray:
        return term_id * (self._n_entries + 1) + doc_id

    def _in_order(
        self, query_id: np.ndarray, doc_id: np.ndarray, term_id: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort cursors by query, document and term ID, packing each into a single integer sort key."""
        doc_bits = self._n_entries.bit_length()
        term_bits = len(self._vocabulary).bit_length()
        if int(query_id.max(initial=0)).bit_length() + doc_bits + term_bits > 63:
            raise ValueError("too many queries at once for an index of this size")
        packed = np.sort((query_id << doc_bits | doc_id) << term_bits | term_id)
        return (
            packed >> doc_bits + term_bits,
            packed >> term_bits & 2**doc_bits - 1,
            packed & 2**term_bits - 1,
        )
