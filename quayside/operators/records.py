"""Parse numbered CSV lines into headers, records and fields.

Input rows have ``source_file``, ``line_no`` and ``line_text``. The lowest-numbered line of each file is treated as its
header, regardless of content. No step collects an entire file into a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    nullifzero,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.datasets import Dataset
from quayside.functions import csv_text
from quayside.functions.paths import is_raw_file_path
from quayside.operators.joins import skew_join, union_all
from quayside.operators.sequences import CHUNK_LENGTH, with_running_totals

_RECORD_KEY = ("source_file", "record_no")


def filter_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep only lines from files in the dataset's landing folder."""
    return lines.filter(is_raw_file_path(col("source_file"), dataset.name))


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with ``header_no``, ``header_text`` and ``line_count`` (excluding the header)."""
    return lines.groupBy("source_file").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header_text"),
        (count("*") - 1).alias("line_count"),
    )


def parse_header_fields() -> Column:
    """Split ``header_text`` into fields, returning null if its quoting is malformed."""
    return csv_text.split_fields(csv_text.strip_bom(col("header_text")))


def parse_lines_after(lines: DataFrame, header_no: Column | int) -> DataFrame:
    """Parse the non-blank lines after ``header_no`` into ``fields`` (null if the quoting is malformed)."""
    text = col("line_text")
    is_data = (col("line_no") > header_no) & ~csv_text.is_blank(text)
    return lines.filter(is_data).withColumn("fields", csv_text.split_fields(text))


def parse_data_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse the lines after each file's header using ``parse_lines_after``.

    If ``headers`` (a subset of the ``extract_headers`` output) is given, only those files are parsed and its columns
    are added. Otherwise the join is skipped in the common case where all files start at the same line number.
    """
    if headers is None:
        headers = extract_headers(lines).select("source_file", "header_no")
        min_header_no, max_header_no = headers.agg(
            F.min("header_no"), F.max("header_no")
        ).first()
        if min_header_no == max_header_no:
            return parse_lines_after(lines, lit(min_header_no))
    return parse_lines_after(skew_join(lines, headers, "source_file"), col("header_no"))


def parse_multiline_records(
    lines: DataFrame, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Parse records like ``parse_data_lines``, allowing line breaks inside quoted fields.

    A record continues while its quote count is odd, so lines with an odd quote count alternately open and close
    records, and a running count of them assigns each line to its record. A record takes the ``line_no`` of its first
    line. Only well-formed records are assembled, since one unmatched quote could consume the rest of a file. Malformed
    and unterminated records remain separate lines, each with null ``fields``.
    """
    text, is_odd = col("line_text"), col("is_odd")
    increments = {"lines": lit(1), "odd": is_odd.cast("int")}
    flagged_df = lines.withColumn("is_odd", csv_text.has_odd_quotes(text))
    numbered_df = with_running_totals(
        flagged_df, "source_file", "line_no", increments, chunk_length
    ).withColumns(
        {
            "starts_inside": col("odd_before").bitwiseAND(1) == 1,
            "record_no": shiftright("odd_before", 1),
        }
    )
    is_multiline = col("starts_inside") | is_odd
    fragments = _with_well_formed_flag(numbered_df.filter(is_multiline))
    records = (
        union_all(
            [
                numbered_df.filter(~is_multiline),
                _assemble_records(fragments.filter("is_sound")),
            ]
        )
        .filter((col("lines_before") > 0) & ~csv_text.is_blank(text))
        .withColumn("fields", csv_text.split_fields(text))
    )
    return union_all([records, fragments.filter("NOT is_sound")]).select(
        "source_file", "line_no", "line_text", "fields"
    )


def _with_well_formed_flag(fragments: DataFrame) -> DataFrame:
    """Add ``is_sound``: whether the line's record is terminated and all its lines are validly quoted in context."""
    starts_inside = col("starts_inside")
    is_odd = col("is_odd")
    ends_inside = starts_inside != is_odd
    balanced = concat_ws(
        "",
        when(starts_inside, csv_text.QUOTE),
        "line_text",
        when(ends_inside, csv_text.QUOTE),
    )
    is_well_formed = bool_and(csv_text.has_valid_quoting(balanced)) & (
        count_if(is_odd) == 2
    )
    return skew_join(
        fragments,
        fragments.groupBy(*_RECORD_KEY).agg(is_well_formed.alias("is_sound")),
        _RECORD_KEY,
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return fragments.groupBy(*_RECORD_KEY).agg(
        F.min("line_no").alias("line_no"),
        F.min("lines_before").alias("lines_before"),
        array_join(sorted_lines["line_text"], "\n").alias("line_text"),
    )


def map_fields_by_position(dataset: Dataset) -> list[Column]:
    """Map ``fields`` to the dataset's columns by position. Missing fields are null and extra fields are dropped."""
    return [
        csv_text.field_at(col("fields"), index).alias(name)
        for index, name in enumerate(dataset.fields)
    ]


def resolve_header_positions(lines: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Extend ``extract_headers`` with a ``position`` struct giving the first header index of each column in ``names``.

    Positions are zero-based, and null if the name is missing or the header is malformed.
    """
    parsed_names = transform(
        parse_header_fields(),
        lambda field: csv_text.header_name(csv_text.unwrap(field)),
    )
    positions = [
        (nullifzero(array_position("found", name)) - 1).cast("int").alias(column)
        for column, name in names.items()
    ]
    return (
        extract_headers(lines)
        .withColumn("found", parsed_names)
        .withColumn("position", struct(*positions))
        .drop("found")
    )


def map_fields_by_header(names: Mapping[str, str]) -> list[Column]:
    """Map ``fields`` to the columns in ``names`` using the positions from ``resolve_header_positions``."""
    return [
        csv_text.field_at(col("fields"), col("position")[column]).alias(column)
        for column in names
    ]
