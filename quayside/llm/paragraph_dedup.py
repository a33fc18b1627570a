"""Exact and near-duplicate paragraph removal using MinHash LSH and exact verification.

A paragraph is a single line. Paragraph matching misses passages that are embedded in other text or span several short
lines, so each text also contributes *excerpts*: word windows with content-defined start positions. Paragraphs and
excerpts are collectively called *units*. Excerpts skip LSH and only match exactly: one changed word would put most of
them below the similarity threshold, while two overlapping excerpts of a duplicate-free text could exceed it.
"""

from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    substr,
    transform,
)

from quayside.llm.arrays import (
    find_words,
    flatten_bytes,
    is_non_whitespace,
    mix64,
    run_starts,
    window_hashes,
    window_minimizers,
)
from quayside.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, with_row_key, remove_spans
from quayside.llm.passage_ends import (
    RANGE_COLUMNS,
    find_duplicate_margins,
    find_run_boundaries,
)
from quayside.llm.similar_texts import SimilarityConfig, find_similar_components
from quayside.llm.tasks import map_chunks, materialize_with_shuffle_cleanup
from quayside.operators.joins import skew_join
from quayside.storage.scratch import release

_UNIT_SCHEMA = f"nameless boolean, {ROW_KEY_SCHEMA}, start int, end int, lead int, trail int, node binary, buckets array<long>"
_LOCATION_COLUMNS = ["nameless", *RANGE_COLUMNS, "lead", "trail"]


def tune_lsh_bands(
    threshold: float, recall: float, max_bands: int = 8
) -> tuple[int, int]:
    """Return the band count and hashes per band needed for a pair at ``threshold`` to collide with the given ``recall``.

    Longer bands produce fewer false positives but require more bands, each adding one shuffled row per unit. Picks the
    longest bands that ``max_bands`` allows. If even single-hash bands exceed that limit, recall takes priority.
    """
    feasible_sizes = [
        n_hashes
        for n_hashes in range(1, 17)
        if 1 - (1 - threshold**n_hashes) ** max_bands >= recall
    ]
    n_hashes = max(feasible_sizes, default=1)
    return (
        ceil(log(1 - recall, 1 - threshold**n_hashes)) if threshold < 1 else 1
    ), n_hashes


def deduplicate_paragraphs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = 25,
    recall: float = 0.99,
) -> DataFrame:
    """Deduplicate similar units, keeping the first of each cluster by document id and then position.

    Paragraphs shorter than ``min_words`` are not matched on their own. Excerpts are ``min_words`` long and positioned
    so that identical passages of twice that length always share one, regardless of line breaks or surrounding text.
    Exact duplicates are always found; paragraphs at the threshold are found with probability ``recall``. Clusters are
    connected components of exactly verified pairs. Each duplicate span is extended while the surrounding words match
    those of its first occurrence, so the whole passage is removed.

    Returns one row per input row, with the columns of ``remove_spans``. Null and empty texts have nothing removed, and
    long texts are searched in full. Null ids sort last, and ties on id are broken by text hash. Rows with the same id
    and text count as one document and get the same result. Other columns are ignored. Empty input returns no rows.
    """
    if min_words < similarity.shingle_words:
        raise ValueError("min_words must be at least the length of a shingle")
    rows = with_row_key(documents).select(
        *ROW_KEY, isnull("doc_id").alias("nameless"), "text"
    )
    bands = tune_lsh_bands(similarity.threshold, recall)
    compute_signatures = partial(
        _compute_unit_signatures,
        shingle_words=similarity.shingle_words,
        min_words=min_words,
        bands=bands,
    )
    units = materialize_with_shuffle_cleanup(
        map_chunks(rows, "text", compute_signatures, _UNIT_SCHEMA)
    )

    bucket_members = _find_lsh_candidates(units)
    nodes = units.groupBy("node").agg(
        count("*").alias("copies"), F.min(struct(*_LOCATION_COLUMNS)).alias("first")
    )
    candidates = bucket_members.select("node", lit(True).alias("collides")).distinct()
    nodes = materialize_with_shuffle_cleanup(
        nodes.join(candidates, "node", "left").filter("collides OR copies > 1")
    )
    locations = units.select(
        "node",
        struct(*_LOCATION_COLUMNS).alias("place"),
        (size("buckets") > 0).alias("is_paragraph"),
    )
    exact_duplicates = materialize_with_shuffle_cleanup(
        skew_join(locations, nodes.select("node", "first"), "node")
        .filter("place != first")
        .drop("node")
    )
    release(units)

    boundaries = materialize_with_shuffle_cleanup(find_run_boundaries(exact_duplicates))
    candidate_nodes = nodes.filter("collides")
    margins = boundaries.select(inline(array("own", "other")))
    ranges = candidate_nodes.select("node", "first.*").unionByName(
        margins, allowMissingColumns=True
    )
    texts = materialize_with_shuffle_cleanup(_extract_range_texts(ranges, rows))
    components = find_similar_components(
        bucket_members, texts.dropna(subset="node").select("node", "text"), similarity
    )

    clustered = candidate_nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_representatives = skew_join(
        clustered, clustered.groupBy("root").agg(F.min("first").alias("keeper")), "root"
    )
    duplicates = exact_duplicates.select("place.*").union(
        with_representatives.filter("first != keeper").select("first.*")
    )
    duplicate_margins = find_duplicate_margins(
        boundaries, texts.filter("node IS NULL"), similarity.shingle_words
    )
    spans = materialize_with_shuffle_cleanup(
        duplicates.select(*RANGE_COLUMNS).union(duplicate_margins)
    )
    release(exact_duplicates, boundaries, bucket_members, nodes, texts, components)
    return remove_spans(documents, spans)


def _find_lsh_candidates(units: DataFrame) -> DataFrame:
    """Return (``bucket``, ``node``, ``copies``) for LSH buckets that contain more than one distinct node."""
    bucketed = units.select(explode("buckets").alias("bucket"), "node")
    has_multiple_nodes = (F.min(F.hash("node")) != F.max(F.hash("node"))).alias(
        "differ"
    )
    candidate_buckets = materialize_with_shuffle_cleanup(
        bucketed.groupBy("bucket").agg(has_multiple_nodes).filter("differ")
    )
    candidates = skew_join(bucketed, candidate_buckets, "bucket", "left_semi")
    bucket_members = materialize_with_shuffle_cleanup(
        candidates.groupBy("bucket", "node").agg(count("*").alias("copies"))
    )
    release(candidate_buckets)
    return bucket_members


def _extract_range_texts(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """Extract the ``text`` for each distinct ``RANGE_COLUMNS`` and ``node`` (null for margins) in a single pass."""
    ranges_by_document = ranges.groupBy(*ROW_KEY).agg(
        collect_set(struct("node", "start", "end")).alias("wanted")
    )
    contents = rows.select(*ROW_KEY, col("text").cast("binary").alias("content"))
    range_texts = transform(
        "wanted",
        lambda span: span.withField(
            "text", substr("content", span.start + 1, span.end - span.start)
        ),
    )
    return (
        skew_join(contents, ranges_by_document, ROW_KEY)
        .select(*ROW_KEY, inline(range_texts))
        .distinct()
    )


def _compute_unit_signatures(
    rows: pa.RecordBatch, shingle_words: int, min_words: int, bands: tuple[int, int]
) -> dict:
    """Compute each unit's location and 128-bit shingle digest (``node``), plus LSH ``buckets`` for paragraphs."""
    data, offsets = flatten_bytes(pc.ascii_lower(rows["text"]))
    words = find_words(data, offsets, is_non_whitespace(data))
    shingles = mix64(
        window_hashes(
            np.append(words.hashes, np.zeros(shingle_words, np.uint64)), shingle_words
        )
    )

    line_byte_offsets = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
    line_word_offsets = np.searchsorted(words.starts, line_byte_offsets)
    long_lines = np.flatnonzero(np.diff(line_word_offsets) >= min_words)

    # Winnowing: in each window of ``min_words`` valid start positions, start an excerpt at the minimum shingle hash.
    text_word_offsets = np.searchsorted(words.starts, offsets)
    text_end, line_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (text_word_offsets, line_word_offsets)
    )
    valid_windows = np.flatnonzero(
        np.arange(len(text_end)) + 2 * min_words - 1 <= text_end
    )
    excerpt_starts = window_minimizers(shingles, min_words)[valid_windows]
    excerpt_starts = excerpt_starts[run_starts(excerpt_starts)]
    excerpt_stops = excerpt_starts + min_words
    excerpt_byte_ends = np.where(
        excerpt_stops < line_end[excerpt_stops - 1],
        np.append(words.starts, 0)[excerpt_stops],
        words.ends[excerpt_stops - 1],
    )

    start_word = np.concatenate([line_word_offsets[long_lines], excerpt_starts])
    stop_word = np.concatenate([line_word_offsets[long_lines + 1], excerpt_stops])
    starts = np.concatenate(
        [line_byte_offsets[long_lines], words.starts[excerpt_starts]]
    )
    ends = np.concatenate([line_byte_offsets[long_lines + 1], excerpt_byte_ends])
    stop_shingle = stop_word - shingle_words + 1
    prefix_sums = (
        np.append(np.uint64(0), np.cumsum(values))
        for values in (shingles, mix64(shingles))
    )
    digests = np.column_stack(
        [
            prefix_sum[stop_shingle] - prefix_sum[start_word]
            for prefix_sum in prefix_sums
        ]
    )
    buckets = _compute_band_keys(
        shingles,
        np.column_stack([start_word, stop_shingle])[: len(long_lines)].ravel(),
        *bands,
    )
    bucket_offsets = np.minimum(np.arange(len(starts) + 1), len(long_lines)) * bands[0]

    text_indices = np.searchsorted(offsets, starts, "right") - 1
    margin_starts = words.starts[
        np.maximum(start_word - min_words, text_word_offsets[text_indices])
    ]
    margin_ends = words.ends[
        np.minimum(stop_word + min_words, text_word_offsets[text_indices + 1]) - 1
    ]
    return {
        **{name: rows[name].take(text_indices) for name in ("nameless", *ROW_KEY)},
        "start": starts - offsets[text_indices],
        "end": ends - offsets[text_indices],
        "lead": np.maximum(starts - margin_starts, 0),
        "trail": np.maximum(margin_ends - ends, 0),
        "node": pa.Array.from_buffers(
            pa.binary(16), len(starts), [None, pa.py_buffer(digests.ravel())]
        ),
        "buckets": pa.ListArray.from_arrays(
            bucket_offsets, buckets.view(np.int64).ravel()
        ),
    }


def _compute_band_keys(
    shingles: np.ndarray, ranges: np.ndarray, n_bands: int, n_hashes: int
) -> np.ndarray:
    """Compute one key per MinHash band for each shingle range. ``ranges`` holds interleaved start and stop indices."""
    keys = np.zeros((len(ranges) // 2, n_bands), np.uint64)
    for hash_index, multiplier in enumerate(
        mix64(np.arange(1, n_bands * n_hashes + 1, dtype=np.uint64)) | 1
    ):
        band = hash_index // n_hashes
        keys[:, band] = mix64(
            keys[:, band] + np.minimum.reduceat(shingles * multiplier, ranges)[::2]
        )
    return keys
