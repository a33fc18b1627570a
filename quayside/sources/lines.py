"""Read text files as numbered lines, processing blocks in parallel regardless of file size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from quayside.storage.scratch import materialize

LINE_SCHEMA = "source_file string, line_no bigint, line_text string"


def source_file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    path = col("_metadata.file_path")
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Read the files at ``paths`` as ``LINE_SCHEMA`` rows, with lines numbered from 1 within each file.

    If ``line_sep`` is omitted, all standard line separators are accepted. With ``in_parts``, each logical file is a
    folder of numbered part files that are concatenated in order.
    """
    # Row IDs are consecutive within a block. Materialize them so that both uses below see the same IDs.
    lines = materialize(
        spark.read.text(list(paths), lineSep=line_sep).select(
            source_file_path().alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("source_file").orderBy(
        length("path"), "path", "block"
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        lines.groupBy("path", "block")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("lines"))
        .withColumn(
            "source_file",
            regexp_replace("path", r"/[^/]*\z", "") if in_parts else col("path"),
        )
        .withColumn(
            "lines_before", coalesce(F.sum("lines").over(preceding_window), lit(0))
        )
    )
    line_no = col("lines_before") + col("row_id") - col("first_id") + 1
    return lines.join(block_offsets, ["path", "block"]).select(
        "source_file", line_no.alias("line_no"), "line_text"
    )
