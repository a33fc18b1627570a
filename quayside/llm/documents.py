"""Shared helpers for document operators: row keys and span removal.

Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and invalid UTF-8 is replaced with
U+FFFD. Ids may be null or non-unique: every row is a document, and rows with the same id and text are duplicates.
Other columns are never inspected. They are passed through in the ``document`` struct to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.operators.joins import skew_join

# Composite key of two non-null integers that matches only for rows with the same id and text.
ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each document's ``ROW_KEY``, ``doc_id`` and ``text``, plus the original row as ``document``."""
    doc_id = col("doc_id").cast("long")
    return documents.select(
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id, "text").alias("row_hash"),
        doc_id.alias("doc_id"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        struct("*").alias("document"),
    )


def remove_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte ranges (``ROW_KEY``, ``start``, ``end``) from the documents.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``spans``, the remaining
    ``kept_bytes``, the remaining ``text`` (excluding partially removed characters) and ``document``.
    """
    content = col("text").cast("binary")
    spans = col("spans")
    kept_bytes, kept_text = (
        when(spans.isNull(), content).otherwise(
            _bytes_outside_spans(content, spans, align_utf8)
        )
        for align_utf8 in (False, True)
    )
    return (
        skew_join(
            with_row_key(documents), _merge_overlapping_spans(spans_df), ROW_KEY, "left"
        )
        .withColumn("kept_bytes", kept_bytes)
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            (octet_length("text") - octet_length("kept_bytes"))
            .cast("long")
            .alias("n_removed"),
            coalesce(spans, array()).alias("spans"),
            "kept_bytes",
            kept_text.cast("string").alias("text"),
            "document",
        )
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``ROW_KEY``.

    With starts and ends sorted independently, a gap occurs exactly where ``starts[i] > ends[i - 1]``.
    """
    grouped_df = spans_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    bounds_df = grouped_df.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return bounds_df.select(
        *ROW_KEY,
        arrays_zip(starts, ends)
        .cast("array<struct<start: int, end: int>>")
        .alias("spans")
    )


def _bytes_outside_spans(content: Column, spans: Column, align_utf8: bool) -> Column:
    """Return the bytes of ``content`` outside the sorted ``spans``, dropping partial characters if ``align_utf8``."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if align_utf8:
                start = _align_to_utf8_boundary(data, start, 1)
                end = _align_to_utf8_boundary(data, end, -1)
            return substr(data, start + 1, end - start).cast("string")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(data))
        return array_join(zip_with(starts, ends, extract_segment), "")

    # Bind the content to a lambda argument so it is evaluated once instead of copied in full for every segment.
    return transform(array(content), concat_segments)[0].cast("binary")


def _align_to_utf8_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to ``offset`` in the given direction."""
    candidates = [offset + direction * distance for distance in range(4)]
    return coalesce(
        *[
            when(~substr(content, pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ]
    )
