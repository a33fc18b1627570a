"""Tests for the CSV readers, using synthetic data that is sometimes deliberately malformed."""

import csv
import random
from collections import Counter

import pytest

from quayside.datasets import ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.operators import records
from quayside.quality.files import find_duplicate_files, find_type_drift
from quayside.replay.text_store import TextStore
from quayside.sources.deliveries import (
    read_exports,
    read_exports_by_header,
    read_multiline_exports,
    read_strict_exports,
)
from quayside.sources.lines import LINE_SCHEMA, read_lines
from tests.support import collect_multiset, create_df, lookup, settings

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "500"}


@pytest.mark.parametrize(
    "reader", [read_exports, read_strict_exports, read_multiline_exports]
)
def test_maps_fields_by_position_and_preserves_whitespace(spark, tmp_path, reader):
    path = tmp_path / "a b+c.csv"
    path.write_bytes(b'some,other,names\r\n1, 7 ,u,time,"1,5",day,extra\r\n\r\n2,"",u')
    df = reader(spark, [str(path)], ORDERS, 4)
    assert collect_multiset(df, *ORDERS.delivery_schema.names) == {
        ("1", " 7 ", "u", "time", "1,5", "day", f"file:{path}", 4): 1,
        ("2", None, "u", None, None, None, f"file:{path}", 4): 1,
    }


def test_line_with_malformed_quoting_has_null_key_and_preserves_raw_text(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'header\n1,2,food,"Nuts, ""big"""\n3,2,food,12" pizza\n'
    )
    df = read_strict_exports(spark, [str(tmp_path)], PRODUCTS, 1)
    assert lookup(df, "product_id", "product_name") == {
        "1": 'Nuts, "big"',
        None: '3,2,food,12" pizza',
    }


def test_maps_fields_by_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "\ufeffProduct_Name,colour, product_id\nmilk,white,1\n", encoding="utf-8"
    )
    (tmp_path / "keyless.csv").write_text("product_name,colour\nbread,brown\n")
    df = read_exports_by_header(spark, [str(tmp_path)], PRODUCTS, 1)
    assert collect_multiset(df, *PRODUCTS.fields) == {
        ("1", None, None, "milk"): 1,
        (None, None, None, "bread,brown"): 1,
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{name}{number}\n" for number in range(1, 401))
        )
    with settings(spark, SMALL_PARTITIONS_CONF):
        line_numbers = lookup(
            read_lines(spark, [str(tmp_path)]), "line_text", "line_no"
        )
    assert line_numbers == {
        f"{name}{number}": number for name in "ab" for number in range(1, 401)
    }


def test_multiline_records_round_trip_through_standard_csv_writer(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "".join(rng.choices('ab ,"\n\\é', k=rng.randint(1, 12))) for _ in range(200)
    ]
    rows = [
        (str(number), "1", rng.choice(names), name) for number, name in enumerate(names)
    ]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([PRODUCTS.header, *rows])
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert collect_multiset(
            read_multiline_exports(spark, [str(tmp_path)], PRODUCTS, 1),
            *PRODUCTS.fields,
        ) == Counter(rows)


def test_unbalanced_quote_affects_only_its_own_line_in_default_reader(spark, tmp_path):
    (tmp_path / "stray [1].csv").write_text(
        'header\n1,2,food,"open\n2,2,food,fine\n3,2,food,12" pizza x\n'
    )
    (tmp_path / "with breaks.csv").write_text('header\n4,2,food,"Nuts\nbig, salted"\n')
    names = lookup(
        read_exports(spark, [str(tmp_path)], PRODUCTS, 1), "product_id", "product_name"
    )
    assert (names.keys(), names["2"], names["4"]) == (
        set("1234"),
        "fine",
        "Nuts\nbig, salted",
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_bom_in_data_line_is_preserved_regardless_of_partitioning(
    spark, tmp_path, partitions
):
    lines = ["header", *(f'\ufeff"{number}",1,food,name' for number in range(400))]
    lines_df = create_df(
        spark,
        [("s3://b/raw/products/a.csv", *line) for line in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        store = TextStore(lines_df, str(tmp_path), chunk_length=16)
    assert len(list(tmp_path.rglob("*.txt"))) == partitions
    assert collect_multiset(
        store.read(spark, [store.pattern("products")], PRODUCTS, 1),
        "product_id",
        "product_name",
    ) == {(None, text): 1 for text in lines[1:]}


def test_type_drift_reports_only_lost_or_rejected_values(spark):
    files = {
        "orders/spaced and huge": "1,a,u,2024-02-05 10:00:00,123456789012,",
        "order_items/two": "i,a,u,p,1,2,2024-02-05T10:00:00,",
        "order_items/odd but readable": "i,a,u,p,, 1 ,2024-02-05T10:00:00Z,",
    }
    rows = [
        (f"s3://b/raw/{name}.csv", *line)
        for name, text in files.items()
        for line in ((1, "header"), (2, text))
    ]
    drift_df = find_type_drift(create_df(spark, rows, LINE_SCHEMA), SHOP_DATASETS)
    assert collect_multiset(
        drift_df,
        "substring_index(source_file, '/', -1)",
        "column_name",
        "effect",
        "unreadable_count",
    ).keys() == {
        ("spaced and huge.csv", "order_timestamp", "rejected", 1),
        ("spaced and huge.csv", "total_amount", "lost", 1),
        ("two.csv", "reordered", "lost", 1),
    }


def test_malformed_and_unterminated_records_are_not_reassembled(spark):
    lines = [
        "header",
        '1,"two',
        "",
        'lines"',
        '2,bro"ken',
        'end"x',
        "3,fine",
        '4,"open',
        "5,swallowed",
    ]
    lines_df = create_df(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )
    parsed_df = records.parse_multiline_records(lines_df, chunk_length=2)
    assert lookup(parsed_df, "line_no", "fields") == {
        2: ["1", '"two\n\nlines"'],
        7: ["3", "fine"],
        **dict.fromkeys([5, 6, 8, 9]),
    }


def test_detects_duplicate_files_regardless_of_line_numbering(spark):
    files = {
        "a": ([1, 2, 3], "xyx"),
        "gaps": ([4, 9, 10**6], "xyx"),
        "turned": ([1, 2, 3], "xxy"),
        "cut": ([1], "x"),
    }
    rows = [
        (name, *line)
        for name, file in files.items()
        for line in zip(*file, strict=True)
    ]
    originals = lookup(
        find_duplicate_files(create_df(spark, rows, LINE_SCHEMA)),
        "source_file",
        "first_file",
    )
    assert originals == {"a": "a", "gaps": "a", "turned": "turned", "cut": "cut"}
