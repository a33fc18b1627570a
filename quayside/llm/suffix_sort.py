"""Suffix array construction for one block of text within a task, by the two-stage method of Itoh and Tanaka (1999)."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import sliding_eight_byte_view, run_starts

_PAIR_BATCH_SIZE = 8192


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``text``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. The position of each L-type
    suffix is induced from its successor, which a left-to-right scan has already visited.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    s_type_mask = _is_s_type(text)
    return _induced_sort(
        text, s_type_mask, _sort_directly(text, np.flatnonzero(s_type_mask), depth)
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of ``suffixes``, up to ``depth`` bytes."""
    prefixes = _prefix_view(text, depth)
    lengths = np.empty(max(len(suffixes) - 1, 0), np.int64)
    for start in range(0, len(lengths), _PAIR_BATCH_SIZE):
        rows = prefixes[suffixes[start : start + _PAIR_BATCH_SIZE + 1]]
        mismatches = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[:-1], rows[1:], out=mismatches[:, :depth])
        lengths[start : start + _PAIR_BATCH_SIZE] = mismatches.argmax(axis=1)
    return np.minimum(lengths, len(text) - np.maximum(suffixes[:-1], suffixes[1:]))


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Within a run of equal bytes, the byte after the run determines the type."""
    starts = run_starts(text)
    run_values = text[starts]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False),
        np.diff(starts, append=len(text)),
    )


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, breaking ties by the first ``depth`` bytes, then shortest first."""
    prefixes = sliding_eight_byte_view(text, ">u8")[suffixes].astype(np.uint64)
    order = np.argsort(prefixes)
    suffixes = suffixes[order]
    prefixes = prefixes[order]
    is_tied = np.zeros(len(prefixes), bool)
    is_tied[1:] = prefixes[1:] == prefixes[:-1]
    is_tied[:-1] |= is_tied[1:].copy()
    ties = np.sort(suffixes[is_tied])[::-1]
    width = max(depth, 8)
    keys = pa.py_buffer(_prefix_view(text, width)[ties].ravel())
    suffixes[is_tied] = ties[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(width), len(ties), [None, keys])
        ).to_numpy()
    ]
    return suffixes


def _induced_sort(
    text: np.ndarray, s_type_mask: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in order. In each bucket, induced L-type suffixes precede the sorted S-type ones."""
    follows_l_type = np.append(False, ~s_type_mask[:-1])
    bounds = np.searchsorted(text[sorted_s_suffixes], np.arange(257))
    pending = defaultdict(list, {int(text[-1]): [np.array([len(text) - 1])]})
    scanned = []

    def scan(suffixes: np.ndarray) -> None:
        scanned.append(suffixes)
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        first_bytes = text[predecessors]
        starts = run_starts(first_bytes).tolist()
        for first_byte, start, stop in zip(
            first_bytes[starts].tolist(),
            starts,
            [*starts[1:], len(predecessors)],
            strict=False,
        ):
            pending[first_byte].append(predecessors[start:stop])

    for byte in np.flatnonzero(np.bincount(text)).tolist():
        while byte in pending:
            scan(np.concatenate(pending.pop(byte)))
        scan(sorted_s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(scanned)
