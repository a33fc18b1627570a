"""Exact substring deduplication, using suffix arrays over blocks that Spark partitions by content.

A *window* is a substring of the minimum match length. Its *anchor* is the hash of one of its shorter substrings (a
minimizer), chosen by content alone, so equal windows have equal anchors. Consecutive windows with the same anchor form
a *segment*. All segments of an anchor go to the same block, so per-block suffix arrays find the same repeats as a
corpus-wide one would.

Only hashes are shuffled until an anchor is known to recur, and segments are deduplicated and counted before sorting.
An anchor with too much text for one block is split recursively using longer anchors, up to the full window length.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    substr,
    transform,
)
from xxhash import xxh3_64_intdigest

from quayside.llm.arrays import (
    sliding_eight_byte_view,
    expand_counts,
    flatten_bytes,
    mix64,
    run_starts,
    window_hashes,
    window_minimizers,
)
from quayside.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, with_row_key, remove_spans
from quayside.llm.suffix_sort import build_lcp_array, build_suffix_array
from quayside.llm.tasks import (
    map_chunks,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.operators.joins import skew_join
from quayside.storage.scratch import release

_SEGMENT_KEY = ["anchor", "digest"]
_LOCATION_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, size int, anchor long, digest long, copies long, recurs boolean"

_MAX_SEGMENT_WINDOWS = 512
_WINDOW_BATCH_SIZE = 2**15


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, block_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or are in the same document. Matches never span documents.
    Returns one row per input row, with the columns of ``remove_spans``. Nothing is removed from null, empty or short
    texts; long texts are searched in full. A duplicate row counts as another occurrence of its text. Null ids and other
    columns do not affect matching, and empty input gives empty output. ``block_bytes`` bounds task memory and never
    changes the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    anchor_lengths = sorted(
        {max(min_bytes // 48, 1) * 8, max(min_bytes // 12, 1) * 8, min_bytes}
    )
    content = col("text").cast("binary").alias("content")
    copies = lit(1).cast("long").alias("copies")
    pieces = with_row_key(documents).select(*ROW_KEY, content, copies)
    return remove_spans(
        documents, _find_repeated_spans(pieces, min_bytes, anchor_lengths, block_bytes)
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return the byte ranges covered by repeated windows in ``pieces`` (``ROW_KEY``, ``content``, ``copies``)."""
    anchor_length, *remaining_lengths = anchor_lengths
    locations = _locate_recurring_anchors(pieces, window, anchor_length)
    segments = materialize_with_shuffle_cleanup(
        _deduplicate_segments(pieces, locations)
    )
    is_oversized = (col("anchor_bytes") > block_bytes) & lit(bool(remaining_lengths))

    repeats = _sort_blocks(segments.filter(~is_oversized), window, block_bytes)
    oversized = (
        segments.filter(is_oversized)
        .select(*_SEGMENT_KEY, "content", "copies")
        .toDF(*pieces.columns)
    )
    oversized_spans = (
        None
        if oversized.isEmpty()
        else _find_repeated_spans(oversized, window, remaining_lengths, block_bytes)
    )
    if oversized_spans is not None:
        repeats = repeats.union(_merge_spans(oversized_spans))

    start, end = (col("start") + col(name) for name in ("first", "last"))
    # Hint a sort-merge join: locations of periodic text compress so well that they look small enough to broadcast.
    located_repeats = skew_join(locations.hint("merge"), repeats, _SEGMENT_KEY)
    spans = materialize_with_shuffle_cleanup(
        located_repeats.select(*ROW_KEY, start.alias("start"), end.alias("end"))
    )
    release(locations, segments, oversized_spans)
    return spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per row key, to limit fan-out when a segment's spans are joined to its locations."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("is_new", col("start") > prev_max_end).withColumn(
        "run", count_if("is_new").over(window_spec)
    )
    return (
        runs.groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _locate_recurring_anchors(
    pieces: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    locate = partial(_locate_segments, window=window, anchor_length=anchor_length)
    locations = materialize_with_shuffle_cleanup(
        map_chunks(pieces, "content", locate, _LOCATION_SCHEMA)
    )
    occurrences = F.sum(col("copies") + col("recurs").cast("long"))
    recurring_anchors = (
        locations.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .filter("occurrences > 1")
    )
    recurring_locations = materialize_with_shuffle_cleanup(
        skew_join(locations.drop("recurs"), recurring_anchors, "anchor", "left_semi")
    )
    release(locations)
    return recurring_locations


def _deduplicate_segments(pieces: DataFrame, locations: DataFrame) -> DataFrame:
    """Return distinct segments with ``content`` from their first location, total ``copies`` and ``anchor_bytes``."""
    first_location = F.min(struct(*ROW_KEY, "start", "size")).alias("place")
    segments = (
        locations.groupBy(*_SEGMENT_KEY)
        .agg(F.sum("copies").alias("copies"), first_location)
        .select("*", "place.*")
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("anchor_bytes"))
    segment_list = collect_list(
        struct(*_SEGMENT_KEY, "copies", "anchor_bytes", "start", "size")
    ).alias("wanted")
    segments_by_row = (
        skew_join(segments, anchor_sizes, "anchor").groupBy(*ROW_KEY).agg(segment_list)
    )
    with_content = transform(
        "wanted",
        lambda segment: segment.withField(
            "content", substr("content", segment["start"] + 1, segment["size"])
        ),
    )
    return (
        skew_join(pieces, segments_by_row, ROW_KEY)
        .select(inline(with_content))
        .drop("start", "size")
    )


def _sort_blocks(segments: DataFrame, window: int, block_bytes: int) -> DataFrame:
    by_anchor = (
        segments.drop("anchor_bytes").repartition("anchor").dropDuplicates(_SEGMENT_KEY)
    )
    return map_partitions(
        by_anchor.sortWithinPartitions("anchor"),
        lambda batches: (
            _find_repeats_in_block(block, window)
            for block in _split_into_blocks(batches, block_bytes)
        ),
        "anchor long, digest long, first int, last int",
    )


def _locate_segments(pieces: pa.RecordBatch, window: int, anchor_length: int) -> dict:
    """Group each piece's windows into segments. ``recurs`` is set if the anchor position changes within a segment."""
    data, offsets = flatten_bytes(pieces["content"])
    changes, anchors = _find_anchor_changes(data, window, anchor_length)
    starts = np.union1d(changes, offsets[:-1])
    starts = starts[starts + window <= len(data)]
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[piece_idx + 1]
    starts, piece_idx = starts[in_bounds], piece_idx[in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    runs = run_starts(piece_idx, anchors)
    recurs = np.diff(runs, append=len(starts)) > 1
    starts, piece_idx, anchors = starts[runs], piece_idx[runs], anchors[runs]
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[piece_idx + 1] - window + 1
    )

    run_idx, split_idx = expand_counts(-((starts - stops) // _MAX_SEGMENT_WINDOWS))
    starts, piece_idx = (
        starts[run_idx] + split_idx * _MAX_SEGMENT_WINDOWS,
        piece_idx[run_idx],
    )
    ends = np.minimum(starts + _MAX_SEGMENT_WINDOWS, stops[run_idx]) + window - 1
    content = memoryview(data)
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return {
        **{name: pieces[name].take(piece_idx) for name in (*ROW_KEY, "copies")},
        "start": starts - offsets[piece_idx],
        "size": ends - starts,
        "anchor": anchors[run_idx].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "recurs": recurs[run_idx],
    }


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        eight_byte_hashes = mix64(
            sliding_eight_byte_view(
                data[start : start + _WINDOW_BATCH_SIZE + window - 1]
            )[:-7].copy()
        )
        hashes = window_hashes(eight_byte_hashes, anchor_length // 8, stride=8)
        if anchor_length % 8:
            hashes = (
                hashes[: -(anchor_length % 8)] + eight_byte_hashes[anchor_length - 8 :]
            )
        minimizer_idx = window_minimizers(hashes, window - anchor_length + 1)
        change_idx = np.flatnonzero(
            np.diff(minimizer_idx, prepend=prev_position - start)
        )
        changes.append(change_idx + start)
        anchors.append(hashes[minimizer_idx[change_idx]])
        prev_position = minimizer_idx[-1] + start
    return np.concatenate(changes), np.concatenate(anchors)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split segments already sorted by anchor into blocks, only at anchor boundaries."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_starts(batch["anchor"].to_numpy())
        boundaries = group_starts[
            run_starts(flatten_bytes(batch["content"])[1][group_starts] // block_bytes)
        ].tolist()
        yield from (
            batch[start:stop]
            for start, stop in zip(boundaries, boundaries[1:], strict=False)
        )
        remainder = batch[boundaries[-1] :]
    if remainder is not None:
        yield remainder


def _find_repeats_in_block(segments: pa.RecordBatch, window: int) -> dict:
    """Return each segment's byte ranges covered by windows that occur more than once, counting segment copies."""
    text, offsets = flatten_bytes(segments["content"])
    segment_idx, position = expand_counts(np.diff(offsets))
    suffixes = build_suffix_array(text, window)
    suffixes = suffixes[(position + window <= np.diff(offsets)[segment_idx])[suffixes]]

    window_ids = np.append(
        0, np.cumsum(build_lcp_array(text, suffixes, window) < window)
    )
    occurrences = np.bincount(
        window_ids, segments["copies"].to_numpy()[segment_idx[suffixes]]
    )
    is_repeated = np.zeros(len(text), np.int8)
    is_repeated[suffixes[occurrences[window_ids] > 1]] = 1

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    return {
        **{name: segments[name].take(segment_idx[starts]) for name in _SEGMENT_KEY},
        "first": position[starts],
        "last": position[starts] + (stops - starts) + window - 1,
    }
