"""Column expressions for parsing CSV with strict quoting.

A field either contains no double quotes or is enclosed in them, with inner quotes doubled. Backslashes are literal.
Spark's CSV reader parses malformed quoting on a best-effort basis; these expressions detect it so it can be rejected.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from quayside.functions.conversions import is_full_match, to_text

QUOTE = '"'

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return trim(line) == ""


def has_valid_quoting(line: Column) -> Column:
    """Return whether every field in the line either has no quotes or is correctly quoted."""
    return ~line.contains(QUOTE) | is_full_match(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )


def has_odd_quotes(line: Column) -> Column:
    """Return whether the line has an odd number of quotes, as when it opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit(QUOTE)))).bitwiseAND(
        1
    ) == 1


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    return when(~line.contains(QUOTE), split(line, ",")).when(
        has_valid_quoting(line),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unwrap(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Return null if it is empty."""
    unquoted = replace(
        field.substr(lit(2), length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    return when(field.startswith(QUOTE), to_text(unquoted)).otherwise(to_text(field))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is missing or empty."""
    return unwrap(get(fields, index))


def strip_bom(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some exporters write at the start of a file."""
    return regexp_replace(line, "\\A\ufeff", "")


def header_name(name: Column) -> Column:
    """Normalise a header name for comparison by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)
