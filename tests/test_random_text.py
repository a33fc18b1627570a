"""Fuzz tests comparing type conversions and CSV splitting with pure Python reference implementations."""

import csv
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform

from quayside.functions import conversions, csv_text
from tests.support import create_df

TIMESTAMPS = [
    *[
        "2024",
        "2024-2",
        "2024-02-29",
        "2024-2-1 9:5",
        "2024-12-31T23:59:59",
        "1969-12-31T23:59:59.123456789012",
    ],
    *["2024-03-10T02:30:00Z", "2024-01-01 00:10:00.5+05:30", "2024-1-1T1:2:3-11:00"],
]
NUMBERS = [
    "0",
    "1",
    "-0.5",
    "+1.005",
    "12.345",
    "99999999.994",
    "2147483647",
    "0" * 45 + "1",
    "0." + "9" * 45,
]
CSV_LINES = ['a,"b,""c""",,""', '"",a\\,"\\"', "a b, c ,"]

TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)?)?)?)?",
    re.ASCII,
)
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)", re.ASCII)


def loose_time(text):
    if not (
        match := TIMESTAMP_PATTERN.fullmatch(text.strip(conversions.ASCII_WHITESPACE))
    ):
        return None
    (
        year,
        month,
        day,
        hour,
        minute,
        second,
        fraction,
        sign,
        offset_hours,
        offset_minutes,
    ) = match.groups("")
    time_parts = [
        int(part or 0) for part in (hour, minute, second, fraction.ljust(6, "0")[:6])
    ]
    offset = timedelta(hours=int(offset_hours or 0), minutes=int(offset_minutes or 0))
    try:
        timestamp = datetime(
            int(year), int(month or 1), int(day or 1), *time_parts, tzinfo=UTC
        )
    except ValueError:
        return None
    return (
        timestamp - offset * int(f"{sign}1") if offset <= timedelta(hours=18) else None
    )


def exact_time(text):
    return (
        loose_time(text)
        if re.sub("[0-9]", "0", text) == "0000-00-00T00:00:00"
        else None
    )


def amount(text):
    if NUMBER_PATTERN.fullmatch(text) and Decimal(text).copy_abs() < Decimal(
        "99999999.995"
    ):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def flag(text):
    number = text.strip(conversions.ASCII_WHITESPACE).replace(".", ".0")
    return (
        {0: False, 1: True}.get(int(Decimal(number)))
        if NUMBER_PATTERN.fullmatch(number)
        else None
    )


def fields(line):
    if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', f"{line},"):
        return [field or None for field in next(csv.reader([line])) or [""]]
    return None


def split_and_unwrap(line):
    return transform(csv_text.split_fields(line), csv_text.unwrap)


def mutate_strings(texts, alphabet):
    """Return distinct variants of ``texts`` with up to three characters randomly inserted, replaced or deleted."""
    rng, variants = random.Random(3), set()
    for _ in range(20_000):
        text = rng.choice(texts)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


@pytest.mark.parametrize(
    ("convert", "in_python", "texts", "alphabet"),
    [
        (conversions.to_loose_time, loose_time, TIMESTAMPS, "01234569 T:-+.Z\t\v\xa0٣"),
        (conversions.to_exact_time, exact_time, TIMESTAMPS[4:5], "01234569 T:-.Z\n"),
        (conversions.to_amount, amount, NUMBERS, "01459.+-e \n٣"),
        (conversions.to_integer, integer, NUMBERS, "01489.+-L \n٣"),
        (conversions.to_flag, flag, NUMBERS, "012.+-e \t\v\xa0"),
        (split_and_unwrap, fields, CSV_LINES, '",a \\'),
    ],
)
def test_spark_matches_python_reference(spark, convert, in_python, texts, alphabet):
    input_df = create_df(
        spark, [(text,) for text in mutate_strings(texts, alphabet)], "text string"
    )
    rows = input_df.withColumn("value", convert(col("text"))).toArrow().to_pylist()
    assert sum(row["value"] is not None for row in rows) > 100
    assert [row for row in rows if row["value"] != in_python(row["text"])] == []
