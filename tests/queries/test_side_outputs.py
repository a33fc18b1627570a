"""Test the side outputs that queries write. File contents are synthetic, and some are deliberately malformed."""

import pytest

from quayside.datasets import ORDER_ITEMS
from quayside.plans.load import WriteMode
from quayside.plans.resends import DuplicateFileFilter
from quayside.queries.analytics import build_order_lines
from quayside.queries.landed_files import (
    read_order_files,
    read_orders_by_header,
    read_quoted_product_files,
)
from quayside.sinks.table import Table
from quayside.sources.lines import LINE_SCHEMA
from tests.queries.odd_shop import write_data_folder
from tests.support import collect_multiset, create_df, create_target

FILES = {
    "s3://b/raw/orders/a.csv": ["order_num,order_id", "1,a", '2,b"c'],
    "s3://b/raw/orders/keyless.csv": ["order_num,user_id", "1,u"],
    "s3://b/raw/products/a.csv": [
        "header",
        '1,2,food,"two',
        'lines"',
        '2,2,food,"open',
    ],
}


def enumerate_file_lines(lines_by_path):
    return [
        (path, *numbered_line)
        for path, lines in lines_by_path.items()
        for numbered_line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(
    ("read", "table", "expected"),
    [
        (read_order_files, "broken_orders", ("s3://b/raw/orders/a.csv", 3, '2,b"c')),
        (
            read_quoted_product_files,
            "broken_products",
            ("s3://b/raw/products/a.csv", 4, '2,2,food,"open'),
        ),
        (
            read_orders_by_header,
            "unreadable_headers",
            ("s3://b/raw/orders/keyless.csv", 1, "order_num,user_id", 1),
        ),
    ],
)
def test_reader_quarantines_malformed_input(spark, tmp_path, read, table, expected):
    read(
        spark,
        str(write_data_folder(tmp_path, {"landed_lines": enumerate_file_lines(FILES)})),
        str(tmp_path / "out"),
    )
    assert collect_multiset(
        Table(spark, str(tmp_path / "out" / "processed" / table)).read()
    ) == {expected: 1}


def test_order_lines_table_is_registered_in_catalog(spark, samples):
    result_rows = collect_multiset(build_order_lines(spark, str(samples / "sf0.001")))
    assert (
        result_rows
        and collect_multiset(spark.table("order_linesdb.order_lines")) == result_rows
    )


def test_duplicate_file_is_recorded_and_retry_is_idempotent(spark, tmp_path):
    lines = ["header", "i,o,u,p,1,0,2024-03-01T10:00:00,", ",rejected"]
    target = create_target(spark, tmp_path, ORDER_ITEMS, mode=WriteMode.APPEND)
    for batch_no, file_names in ((1, "bc"), (1, "bc"), (2, "a")):
        duplicate_filter = DuplicateFileFilter(Table(spark, str(tmp_path / "ledger")))
        duplicate_filter.load(
            create_df(
                spark,
                enumerate_file_lines(dict.fromkeys(file_names, lines)),
                LINE_SCHEMA,
            ),
            target,
            batch_no,
        )
    assert collect_multiset(duplicate_filter.skipped()) == {
        ("c", 1, "b"): 1,
        ("a", 2, "b"): 1,
    }
    assert (
        collect_multiset(target.table.read(), "_source_file"),
        target.rejects.read().count(),
    ) == ({("b",): 1}, 1)
