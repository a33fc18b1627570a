"""Vectorised text processing on flat NumPy arrays: bytes, words, hashes and sliding windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Start offset, end offset and hash of each word in a flat byte buffer."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[is_non_empty],
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    """Locate and hash the runs of bytes selected by ``word_mask``. Words never cross text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    n_blocks = (ends - starts + 7) // 8
    word_idx, block_idx = expand_counts(n_blocks)
    block_starts = starts[word_idx] + 8 * block_idx
    remaining = ends[word_idx] - block_starts
    values = (
        sliding_eight_byte_view(data)[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix64(values + remaining.view(np.uint64) * _GOLDEN),
        np.cumsum(n_blocks) - n_blocks,
    )
    return WordSpans(starts, ends, hashes)


def sliding_eight_byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight bytes starting at each offset as a single number, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, window_size: int, stride: int = 1) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` values spaced ``stride`` apart."""
    n_windows = max(len(values) - (window_size - 1) * stride, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for start in range(0, window_size * stride, stride):
        hashes += values[start : start + n_windows]
        hashes *= _GOLDEN
    return hashes


def window_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the upper 32 bits.

    The choice depends only on the window's contents, so identical windows select the same minimizer at any offset.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        shift = min(covered, window_size - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & 0xFFFFFFFF).view(np.int64)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)
