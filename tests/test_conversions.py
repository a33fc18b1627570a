"""Test that raw strings convert to typed values or null in any session time zone and ANSI mode. Data is synthetic."""

import pytest
from pyspark.sql.functions import col

from quayside.functions import conversions, paths
from tests.support import create_df, settings

AMOUNTS = {
    "251.90": ["251.9", "+251.90", "0251.904"],
    "12.35": ["12.345"],
    "-12.35": ["-12.345"],
    "0.50": [".5"],
    "5.00": ["5."],
    "99999999.99": ["99999999.994"],
    None: [
        None,
        "",
        ".",
        "abc",
        "1e2",
        " 5",
        "5\n",
        "1,5",
        "NaN",
        "５",
        "99999999.995",
        "9" * 60,
    ],
}
INTEGERS = {
    "2": ["2", "+2", "002"],
    "-2147483648": ["-2147483648"],
    None: [None, "", "2.0", " 2", "2147483648", "one"],
}
FLAGS = {
    "True": ["1", " 1 ", "\t1", "1.0", "1.7", "1.", "+1", "01"],
    "False": ["0", "0.4", "-0.4", " 0.9", ".4", ".", "+.5", "-.5"],
    None: [
        None,
        "",
        " ",
        "true",
        "2",
        "10",
        "-1",
        "1e0",
        "1L",
        "99999999999",
        "-",
        "+",
    ],
}
STRICT_TIMESTAMPS = {
    "2024-03-10 02:30:00+00:00": ["2024-03-10T02:30:00"],
    "1969-12-31 23:59:59+00:00": ["1969-12-31T23:59:59"],
    None: [
        *[
            None,
            "",
            "2024-03-10 02:30:00",
            "2024-03-10T02:30",
            "2024-03-10T02:30:00.1",
            "2024-03-10T02:30:00Z",
        ],
        *[
            "2024-13-01T00:00:00",
            "2023-02-29T00:00:00",
            "2024-03-10T24:00:00",
            " 2024-03-10T02:30:00",
        ],
    ],
}
LENIENT_TIMESTAMPS = {
    "2024-01-01 00:00:00+00:00": ["2024", "2024-1", "2024-1-1", " 2024-01-01\t"],
    "2024-01-01 09:05:00+00:00": [
        "2024-01-01 09:05:00",
        "2024-1-1T9:5",
        "2024-01-01T09:05:00Z",
    ],
    "2024-01-01 09:05:00.123456+00:00": ["2024-01-01T09:05:00.1234569"],
    "2023-12-31 20:00:00+00:00": ["2024-01-01T01:00:00+05:00"],
    None: [
        None,
        "",
        "bad",
        "12:00:00",
        "2024-01-01T09",
        "2024-01-01T99:00:00",
        "2024-01-01 09:05:00 UTC",
    ],
}
LOCAL_DATES = {
    "2024-01-01": ["2024", "2024-01-01T01:00:00+05:00"],
    None: ["2024-01-01T99:00:00"],
}
UTC_DATES = {
    "2023-12-31": ["2024-01-01T01:00:00+05:00"],
    "1969-12-31": ["1969-12-31 23:59:59.5"],
}
BUCKETS = {
    "shop": ["s3://shop/raw/a.csv", "s3://shop"],
    None: ["", "/raw/a.csv", "s3:///raw/a.csv"],
}
FILE_NAMES = {
    "a b%20.csv": ["s3://shop/raw/a b%20.csv", "a b%20.csv"],
    None: ["", "s3://shop/raw/"],
}


@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/New_York", "false")]
)
@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (conversions.to_amount, AMOUNTS),
        (conversions.to_integer, INTEGERS),
        (conversions.to_flag, FLAGS),
        (conversions.to_exact_time, STRICT_TIMESTAMPS),
        (conversions.to_loose_time, LENIENT_TIMESTAMPS),
        (conversions.to_written_day, LOCAL_DATES),
        (conversions.to_loose_day, UTC_DATES),
        (paths.bucket_of, BUCKETS),
        (paths.file_name_of, FILE_NAMES),
    ],
)
def test_conversion(spark, convert, cases, zone, ansi):
    expected = {text: value for value, texts in cases.items() for text in texts}
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        input_df = create_df(spark, [(text,) for text in expected], "text string")
        rows = input_df.withColumn("value", convert(col("text"))).toArrow().to_pylist()
    assert {
        row["text"]: None if row["value"] is None else str(row["value"]) for row in rows
    } == expected
