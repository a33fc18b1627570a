"""Extend duplicate spans from their matched units to the first and last word of the passage.

Unit boundaries rarely align with those of a copied passage. At both ends of each run of duplicate units, the adjacent
words (the *margin*) are compared with the corresponding margin of the unit's first occurrence. Margins only need to be
as long as an excerpt: a longer match would share another excerpt, which would have extended the run.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from quayside.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from quayside.llm.tasks import iter_rows, batch_rows, map_partitions
from quayside.operators.joins import skew_join

RANGE_COLUMNS = [*ROW_KEY, "start", "end"]

_WORD_AND_SPACES = re.compile(rb"(\S+)(?:[^\S\n]+(?=\S))?")


def find_run_boundaries(duplicates: DataFrame) -> DataFrame:
    """Return the ``own`` and ``other`` margin ranges at each end of a run of duplicates, where both are non-empty.

    Each row of ``duplicates`` has its location (``place``), the location of its ``first`` occurrence, and
    ``is_paragraph``. A location holds ``RANGE_COLUMNS`` plus the ``lead`` and ``trail`` margin sizes in bytes.
    """
    start = col("place.start")
    end = col("place.end")
    preceding_window = Window.partitionBy(
        *[f"place.{name}" for name in ROW_KEY]
    ).rowsBetween(Window.unboundedPreceding, -1)
    is_run_start = coalesce(
        start > F.max(end).over(preceding_window.orderBy(start, end.desc())), lit(True)
    )
    is_run_end = coalesce(
        end < F.min(start).over(preceding_window.orderBy(end.desc(), start)), lit(True)
    )
    flagged = duplicates.distinct().withColumns(
        {"opens": is_run_start, "closes": is_run_end}
    )
    boundaries = flagged.withColumn("backwards", explode(lit([True, False]))).filter(
        "if(backwards, opens, closes)"
    )
    margins = _margin(col("place")).alias("own"), _margin(col("first")).alias("other")
    return boundaries.select("backwards", "is_paragraph", *margins).filter(
        "own.start < own.end AND other.start < other.end"
    )


def find_duplicate_margins(
    boundaries: DataFrame, margins: DataFrame, least_beyond_paragraph: int
) -> DataFrame:
    """Return the range (``RANGE_COLUMNS``) by which a duplicate extends past each run boundary.

    ``boundaries`` comes from ``find_run_boundaries``, and ``margins`` provides the ``text`` of each range. Lines next
    to identical paragraphs can start or end with the same words by chance, so extending past a paragraph requires at
    least ``least_beyond_paragraph`` matching words.
    """
    # Force a sort-merge join: near-duplicate margins compress so well that they look small enough on disk to broadcast.
    texts = margins.select(struct(*RANGE_COLUMNS), "text").hint("merge")
    for side in ("own", "other"):
        boundaries = skew_join(boundaries, texts.toDF(side, f"{side}_text"), side)
    compare = partial(_compare_margins, least_beyond_paragraph=least_beyond_paragraph)
    schema = f"{ROW_KEY_SCHEMA}, start int, end int"
    return map_partitions(
        boundaries.drop("other"), lambda batches: batch_rows(compare(batches)), schema
    )


def _margin(location: Column) -> Column:
    start = when(col("backwards"), location["start"] - location["lead"]).otherwise(
        location["end"]
    )
    end = when(col("backwards"), location["start"]).otherwise(
        location["end"] + location["trail"]
    )
    return struct(
        *[location[name].alias(name) for name in ROW_KEY],
        start.alias("start"),
        end.alias("end"),
    )


def _compare_margins(
    batches: Iterator[pa.RecordBatch], least_beyond_paragraph: int
) -> Iterator[dict]:
    for row in iter_rows(batches):
        own_text, other_text = (
            row[name].lower()[:: -1 if row["backwards"] else 1]
            for name in ("own_text", "other_text")
        )
        word_pairs = zip(
            _WORD_AND_SPACES.finditer(own_text), other_text.split(), strict=False
        )
        matches = [
            word
            for word, _ in takewhile(lambda pair: pair[0][1] == pair[1], word_pairs)
        ]
        if len(matches) < (least_beyond_paragraph if row["is_paragraph"] else 1):
            continue
        margin, last_match = row["own"], matches[-1]
        if row["backwards"]:
            # Preserve the newline when only the end of a line is removed.
            keep_newline = own_text.startswith(
                b"\n"
            ) and last_match.end() > last_match.end(1)
            yield {
                **margin,
                "start": margin["end"] - last_match.end(1),
                "end": margin["end"] - keep_newline,
            }
        else:
            yield {**margin, "end": margin["start"] + last_match.end()}
