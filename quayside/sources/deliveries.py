"""CSV readers that produce delivery rows. Fields are mapped by position unless a reader states otherwise."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    unix_millis,
    when,
)

from quayside.datasets import BATCH, Dataset
from quayside.functions import csv_text
from quayside.operators import records
from quayside.operators.joins import create_lookup_df, skew_join
from quayside.sources.lines import read_lines, source_file_path
from quayside.storage import files
from quayside.storage.files import FileInfo

Reader = Callable[[SparkSession, Sequence[str], Dataset, int], DataFrame]
"""Reads the given paths as a dataset's deliveries. The int is the default batch number for files without one."""

# CSV with a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The dialect this library writes. It round-trips any text, including every kind of line break.
LOSSLESS_CSV = {**CSV_DIALECT, "lineSep": "\n", "multiLine": True}


def _with_lineage(df: DataFrame, batch_no: Column | int) -> DataFrame:
    return df.withColumns({"source_file": source_file_path(), BATCH: lit(batch_no)})


def read_exports(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
) -> DataFrame:
    """Read standard CSV exports, allowing line breaks in quoted fields. Malformed quoting is parsed best-effort.

    Spark can only split a large file if each line is a row, so the text is first scanned for files where one line
    opens a quoted field and another closes one. Each such file is read by a single task.
    """
    lines = spark.read.text(list(paths))
    line = col("value")
    quote = lit(csv_text.QUOTE)
    opens, closes = (
        bool_or(csv_text.has_valid_quoting(concat(*pair)))
        for pair in ((line, quote), (quote, line))
    )
    by_file = lines.filter(
        line.contains(quote) & csv_text.has_odd_quotes(line)
    ).groupBy(source_file_path().alias("path"))
    multiline_flags = by_file.agg(
        (opens & closes & (count("*") > 1)).alias("has_breaks")
    )
    multiline_paths = {
        row.path for row in multiline_flags.filter("has_breaks").collect()
    }

    def read_csv(csv_paths: Sequence[str], **options: bool) -> DataFrame:
        return _with_lineage(
            spark.read.csv(
                list(csv_paths), dataset.file_schema, **CSV_DIALECT, **options
            ),
            batch_no,
        )

    if not multiline_paths:
        return read_csv(paths)
    splittable_paths = {
        unquote(path).replace(":///", ":/", 1) for path in lines.inputFiles()
    } - multiline_paths
    return read_csv([*map(files.literal, splittable_paths)]).union(
        read_csv([*map(files.literal, multiline_paths)], multiLine=True)
    )


def read_as_arrived(
    spark: SparkSession, arrived: Sequence[FileInfo], dataset: Dataset, reader: Reader
) -> DataFrame:
    """Read files, treating each one without a batch number as its own batch, numbered by arrival time."""
    deliveries = reader(
        spark, [files.literal(file.path) for file in arrived], dataset, 0
    )
    if not arrived:
        return deliveries
    paths, _, arrival_times = zip(*arrived, strict=True)
    arrival_table = pa.table({"source_file": paths, "arrival": arrival_times})
    joined = skew_join(
        deliveries, create_lookup_df(spark, arrival_table), "source_file", "left"
    )
    return joined.withColumn(BATCH, coalesce("arrival", BATCH)).select(
        *deliveries.columns
    )


def read_multiline_exports(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
) -> DataFrame:
    """Read strictly quoted files whose quoted fields may contain line breaks. Large files remain splittable."""
    return as_deliveries(
        records.parse_multiline_records(read_lines(spark, paths)), dataset, batch_no
    )


def read_strict_exports(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
) -> DataFrame:
    """Read files with one row per line. Lines with malformed quoting are rejected rather than parsed best-effort."""
    return as_deliveries(
        records.parse_lines_after(read_lines(spark, paths), header_no=1),
        dataset,
        batch_no,
    )


def read_exports_by_header(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
) -> DataFrame:
    """Read files by header name, tolerating added, dropped or reordered columns.

    Lines under a header that lacks the key column are treated as malformed.
    """
    lines = read_lines(spark, paths)
    header_names = dict(zip(dataset.fields, dataset.header, strict=True))
    parsed = records.parse_data_lines(
        lines, records.resolve_header_positions(lines, header_names)
    )
    fields = when(col("position")[dataset.key_field].isNotNull(), col("fields"))
    return as_deliveries(
        parsed.withColumn("fields", fields),
        dataset,
        batch_no,
        records.map_fields_by_header(header_names),
    )


def read_relayed(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset, batch_no: int
) -> DataFrame:
    """Read exports repackaged by a relay, which appends the original source file and batch number to each row."""
    df = spark.read.csv(list(paths), dataset.delivery_schema, **LOSSLESS_CSV)
    return df.fillna({"source_file": ""}).withColumn(
        BATCH, coalesce(BATCH, lit(batch_no))
    )


def as_deliveries(
    parsed: DataFrame, dataset: Dataset, batch_no: int, fields: Sequence[Column] = ()
) -> DataFrame:
    """Map parsed lines to the dataset's fields, by position unless ``fields`` is given.

    A malformed line has no key and will be rejected. Its raw text goes in the last field so the rejected row keeps it.
    """
    last_field = dataset.fields[-1]
    fields = fields or records.map_fields_by_position(dataset)
    mapped = parsed.select(
        *fields, "source_file", "line_text", isnull("fields").alias("broken")
    )
    last_field_value = when(col("broken"), col("line_text")).otherwise(col(last_field))
    return mapped.withColumns(
        {last_field: last_field_value, BATCH: lit(batch_no)}
    ).drop("line_text", "broken")


def stream_exports(
    spark: SparkSession, folder: str, dataset: Dataset, max_bytes: int | None = None
) -> DataFrame:
    """Stream CSV exports. Each file is its own batch and is read by one task, so fields may contain line breaks."""
    reader = spark.readStream.options(
        **CSV_DIALECT, **_trigger_limit_options(max_bytes), multiLine=True
    )
    return _with_lineage(
        reader.csv(folder, dataset.file_schema),
        unix_millis("_metadata.file_modification_time"),
    )


def stream_relayed(
    spark: SparkSession, folder: str, dataset: Dataset, max_bytes: int | None = None
) -> DataFrame:
    """Stream relayed files. See ``read_relayed`` for the format."""
    reader = spark.readStream.options(
        **LOSSLESS_CSV, **_trigger_limit_options(max_bytes)
    )
    return reader.csv(folder, dataset.delivery_schema).fillna(
        {"source_file": "", BATCH: 0}
    )


def _trigger_limit_options(max_bytes: int | None) -> dict[str, int]:
    return {"maxBytesPerTrigger": max_bytes} if max_bytes else {}


READERS: dict[str, Reader] = {
    "export": read_exports,
    "strict": read_strict_exports,
    "multiline": read_multiline_exports,
    "by-header": read_exports_by_header,
    "relayed": read_relayed,
}
