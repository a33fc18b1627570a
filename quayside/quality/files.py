"""Quality checks on the raw text of landed files, given as DataFrames of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bit_and,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from quayside.datasets import Dataset, TableColumn
from quayside.functions import csv_text
from quayside.functions.conversions import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ISO_TIME_PATTERN,
    ISO_DATE_PATTERN,
    is_full_match,
)
from quayside.functions.paths import get_dataset_from_path
from quayside.operators import records
from quayside.operators.joins import skew_join, union_all
from quayside.operators.sequences import with_running_totals
from quayside.operators.validation import get_typed_columns
from quayside.storage.scratch import materialize

# Candidate types for schema inference, narrowest first. Each maps to one bit in the bitmasks below.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")

# Two files match on these columns exactly when they have the same lines.
FINGERPRINT_COLUMNS = ["fingerprint", "line_count"]


def _with_dataset(df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Add a ``dataset`` column derived from ``source_file``, dropping rows that belong to none of ``datasets``."""
    dataset_name = get_dataset_from_path(
        col("source_file"), [dataset.name for dataset in datasets]
    )
    return df.withColumn("dataset", dataset_name).filter(isnotnull("dataset"))


def _expected_header(datasets: Sequence[Dataset]) -> Column:
    return coalesce(
        *[
            when(col("dataset") == dataset.name, lit(list(dataset.header)))
            for dataset in datasets
        ]
    )


def find_malformed_lines(lines_df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return the data lines that violate their dataset's declared layout, each with the first matching ``problem``."""
    lines_df = _with_dataset(lines_df, datasets)
    field_count = array_size("fields")
    expected_count = size(_expected_header(datasets))
    problem = (
        when(col("line_text") == col("header_text"), "repeated_header")
        .when(isnull("field_count"), "broken_quotes")
        .when(col("field_count") < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        records.parse_data_lines(lines_df, records.extract_headers(lines_df))
        .withColumn("field_count", field_count)
        .filter(
            (col("line_text") == col("header_text"))
            | ~col("field_count").eqNullSafe(expected_count)
        )
        .select(
            "source_file",
            "line_no",
            problem.alias("problem"),
            "field_count",
            "line_text",
        )
    )


def find_header_drift(lines_df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Compare each file's header with the declared header.

    The result has a status of ``same``, ``reordered`` or ``changed``, and lists any missing or extra columns.
    """
    unquoted_header = replace(
        csv_text.strip_bom(col("header_text")), lit(csv_text.QUOTE)
    )
    headers_df = _with_dataset(records.extract_headers(lines_df), datasets).withColumns(
        {
            "found": transform(split(unquoted_header, ","), csv_text.header_name),
            "expected": _expected_header(datasets),
        }
    )
    status = (
        when(col("found") == col("expected"), "same")
        .when(sort_array("found") == sort_array("expected"), "reordered")
        .otherwise("changed")
    )

    def format_difference(left_col: str, right_col: str) -> Column:
        return concat_ws(
            ",", F.filter(left_col, lambda name: ~array_contains(right_col, name))
        )

    return headers_df.select(
        "source_file",
        "dataset",
        status.alias("status"),
        format_difference("expected", "found").alias("missing_columns"),
        format_difference("found", "expected").alias("extra_columns"),
        "line_count",
    )


def _type_mask(*types: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in types)


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent the value."""
    bigint_value = value.try_cast("bigint")
    is_valid_timestamp = value.try_cast("timestamp_ntz").isNotNull()
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        when(is_full_match(value, INTEGER_PATTERN), integer_mask)
        .when(is_full_match(value, DECIMAL_PATTERN), _type_mask("double"))
        .when(
            is_full_match(value, ISO_DATE_PATTERN) & is_valid_timestamp,
            _type_mask("date", "timestamp"),
        )
        .when(
            is_full_match(value, f"{ISO_DATE_PATTERN}[T ]{ISO_TIME_PATTERN}")
            & is_valid_timestamp,
            _type_mask("timestamp"),
        )
        .when(is_full_match(value, "(?i)true|false"), _type_mask("boolean"))
        .otherwise(_type_mask())
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its name and the narrowest type that fits all of its values."""
    column_stats_df = (
        records.parse_data_lines(lines_df)
        .select("source_file", posexplode("fields").alias("index", "field"))
        .withColumn("value", csv_text.unwrap(col("field")))
        .filter(isnotnull("value"))
        .groupBy("source_file", "index")
        .agg(
            bit_and(_compatible_types_mask(col("value"))).alias("fits"),
            count("*").alias("value_count"),
        )
    )
    header_fields = posexplode(records.parse_header_fields()).alias("index", "field")
    columns_df = records.extract_headers(lines_df).select("source_file", header_fields)
    candidate_types = [
        when(col("fits").bitwiseAND(_type_mask(name)) != 0, name)
        for name in INFERRED_TYPES
    ]
    return columns_df.join(column_stats_df, ["source_file", "index"], "left").select(
        "source_file",
        (col("index") + 1).alias("column_no"),
        csv_text.unwrap(col("field")).alias("column_name"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def find_type_drift(lines_df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Find the typed columns in each file with values that the load's type conversion turns into null.

    The ``effect`` is ``rejected`` if the row then fails validation, and ``lost`` if it is stored without the value.
    """
    typed_datasets = [dataset for dataset in datasets if get_typed_columns(dataset)]

    def build_parse_check(dataset: Dataset, column: TableColumn) -> Column:
        index = dataset.fields.index(column.field)
        value = csv_text.field_at(col("fields"), index)
        is_mandatory = column.name in (dataset.event_time, *dataset.required)
        return struct(
            lit(index + 1).alias("column_no"),
            lit(column.name).alias("column_name"),
            lit(column.kind).alias("declared_type"),
            lit("rejected" if is_mandatory else "lost").alias("effect"),
            when(value.isNotNull(), column.convert(value).isNull()).alias(
                "is_unreadable"
            ),
        )

    parse_checks = [
        when(
            col("dataset") == dataset.name,
            array(
                *[
                    build_parse_check(dataset, column)
                    for column in get_typed_columns(dataset)
                ]
            ),
        )
        for dataset in typed_datasets
    ]
    return (
        records.parse_data_lines(_with_dataset(lines_df, typed_datasets))
        .select("source_file", "dataset", inline(coalesce(*parse_checks)))
        .groupBy(
            "source_file",
            "dataset",
            "column_no",
            "column_name",
            "declared_type",
            "effect",
        )
        .agg(
            count("is_unreadable").alias("value_count"),
            count_if("is_unreadable").alias("unreadable_count"),
        )
        .filter("unreadable_count > 0")
    )


def fingerprint_files(lines_df: DataFrame) -> DataFrame:
    """Compute the ``FINGERPRINT_COLUMNS`` for each ``source_file``.

    The fingerprint sums 180 bits of the SHA-256 hash of each line and its position. Sums are order-independent and
    support partial aggregation, so files are never reassembled or compared pairwise.
    """
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    ]
    fingerprint = concat_ws(
        ":", *[F.sum(chunk.cast("decimal(28,0)")) for chunk in digest_chunks]
    )
    return materialize(
        _with_lines_before(lines_df)
        .withColumn("digest", sha2(concat_ws(":", "lines_before", "line_text"), 256))
        .groupBy("source_file")
        .agg(fingerprint.alias("fingerprint"), count("*").alias("line_count"))
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """For each file, return the number of files with the same sequence of lines and the smallest path among them."""
    fingerprints_df = fingerprint_files(lines_df)
    groups_df = fingerprints_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("source_file").alias("first_file"), count("*").alias("copies")
    )
    is_duplicate = col("source_file") != col("first_file")
    return skew_join(fingerprints_df, groups_df, FINGERPRINT_COLUMNS).select(
        "source_file",
        "first_file",
        "copies",
        is_duplicate.alias("is_resend"),
        "line_count",
    )


def _with_lines_before(lines_df: DataFrame) -> DataFrame:
    """Add each line's zero-based position in its file. Only files not numbered 1 to n need a shuffle for this."""
    numbering_df = lines_df.groupBy("source_file").agg(
        ((F.min("line_no") == 1) & (F.max("line_no") == count("*"))).alias("is_regular")
    )
    irregular_files_df = materialize(numbering_df.filter("NOT is_regular"))
    indexed_df = lines_df.withColumn("lines_before", col("line_no") - 1)
    if irregular_files_df.isEmpty():
        return indexed_df
    irregular_lines_df = skew_join(
        lines_df, irregular_files_df, "source_file", "left_semi"
    )
    reindexed_df = with_running_totals(
        irregular_lines_df, "source_file", "line_no", {"lines": lit(1)}
    )
    return union_all(
        [
            skew_join(indexed_df, irregular_files_df, "source_file", "left_anti"),
            reindexed_df,
        ]
    )
