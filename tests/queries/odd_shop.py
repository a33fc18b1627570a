"""Generate a small shop dataset of mostly edge-case rows. All text is synthetic and deliberately corrupted."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from quayside.datasets import SHOP_DATASETS
from quayside.sources.tables import SCHEMAS
from tests.support import create_arrow_table

LAKE_URI = "s3://example-shop-lake"

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "7",
        "007",
        " 7",
        "7 ",
        "a",
        "A",
        "null",
        "#1",
        "\t",
        "é",
        "e\u0301",
        "\uffee",
        "\U0001f6d2",
    ],
    *['"', '""', 'x"y', "x,y", "x\ny", "x\r\ny", "x\r", "\\", '\\"', "\ufeff1", "x\0y"],
]
TIMESTAMPS = [
    *[
        "2024-02-01T10:00:00",
        "2024-02-01T11:00:00",
        "2024-02-01T11:00:01",
        "2024-02-11T23:30:00",
    ],
    *[
        "2024-02-12T00:15:00",
        "2024-01-28T23:59:59",
        "2042-02-01T00:00:00",
        "1969-12-31T23:59:59",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        " ",
        "junk",
        "2024",
        "2024-2",
        "2024-2-1",
        "2024-02-01 10:00:00",
        " 2024-02-01T10:00:00\t",
    ],
    *[
        "2024-2-1T9:5",
        "2024-02-01T10:00:00.1234567",
        "2024-02-01T10:00:00Z",
        "2024-02-12T01:00:00+05:30",
    ],
    *[
        "2024-02-30T10:00:00",
        "2024-02-01T24:00:00",
        "2024-02-01T10:00:60",
        "2024-02-01T10",
        "10:00:00",
    ],
    *[
        "2024-02-01T10:00Z",
        "2024-02-01T10:00:00 UTC",
        "2024-02-01T10:00:00\n",
        "1582-10-10T00:00:00",
    ],
    *[
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
        "2029-12-31T23:59:59",
        "2030-01-01T00:00:00",
    ],
]
AMOUNTS = [
    *[
        None,
        "",
        " ",
        "10",
        "10.00",
        "12.345",
        "-12.345",
        "+.5",
        "5.",
        ".",
        "0",
        "0.004",
        "2000",
        "2000.01",
    ],
    *["99999999.99", "99999999.995", "1e2", " 5", "1,5", "NaN", "\uff15"],
]
CART_POSITIONS = [
    None,
    "",
    "1",
    "2",
    "3",
    "+2",
    "02",
    "2.0",
    " 2",
    "0",
    "-1",
    "201",
    "2147483647",
    "2147483648",
    "one",
]
FLAGS = [
    None,
    "",
    " ",
    "1",
    "0",
    "1.0",
    " 1 ",
    "1.7",
    ".4",
    ".",
    "-0.4",
    "-1",
    "+1",
    "01",
    "2",
    "true",
    "1e0",
    "-",
]
ORDER_GAP_DAYS = [
    None,
    "",
    "0",
    "0.0",
    "1",
    "3",
    "3.0",
    "03",
    "+3",
    "365",
    "365.004",
    "366",
    "-1",
    "junk",
]
DEPARTMENTS = [None, "", "dairy", "Dairy", " dairy ", "bakery", "produce"]
STORED_AMOUNTS = [
    None,
    *map(Decimal, ["10.00", "12.35", "0.00", "-5.00", "99999999.99"]),
]
STORED_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (1970, 1, 1),
        (2024, 1, 22, 9),
        (2024, 1, 28, 23, 59, 59),
        (2024, 1, 29),
        (2024, 2, 1, 10),
    ]
]
EDGE_CASE_CSV_LINES = [
    *[
        "",
        "  ",
        "\t",
        ",",
        ",,,,,",
        ",,,,,,,",
        '""',
        '"',
        '"open',
        'closed"',
        'closed",x',
        'a"b"c,d',
        '"a"b,c',
    ],
    *[
        '"a""b","c,d",,""',
        "a;b;c",
        "a\\,b",
        "a\rb,c",
        '1,2,dairy,"first',
        'second ""big""',
        'last"',
        "\ufeff",
    ],
]
EDGE_CASE_PATHS = [
    *[
        "",
        "plain.csv",
        "s3://",
        "s3:///x/",
        f"{LAKE_URI}/raw/orders/sub/a.csv",
        f"{LAKE_URI}/raw/orders/a.CSV",
    ],
    *[
        f"{LAKE_URI}/RAW/orders/a.csv",
        f"{LAKE_URI}/raw/a.csv",
        "s3://other/raw/raw/orders/.csv",
    ],
]


def write_data_folder(folder, rows_by_table):
    """Write one Parquet file per table to ``folder``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return folder


def generate_edge_case_tables(seed=0):
    """Generate edge-case rows for every table in a data folder, keyed by table name."""
    generator = _EdgeCaseShopGenerator(seed)
    return {
        "raw_orders": generator.deliveries("orders", generator.order),
        "raw_orders_v2": generator.deliveries("orders", generator.newer_order),
        "raw_order_items": generator.deliveries("order_items", generator.item),
        "raw_products": generator.deliveries("products", generator.product),
        "lake_orders": [
            generator.stored_order(key) for key in generator.stored_keys(30)
        ],
        "lake_order_items": [
            generator.stored_item(key) for key in generator.stored_keys(400)
        ],
        "lake_products": [
            generator.stored_product(key) for key in generator.stored_keys(8)
        ],
        "landed_lines": generator.landed_lines(),
        "landing_events": generator.notices(),
        "landed_files": [
            *zip(_build_raw_paths("order_items"), [2, 2, -1]),
            ("s3://other/raw/order_items/again.csv", 1),
        ],
    }


def _build_raw_paths(folder):
    return [
        f"{LAKE_URI}/raw/{folder}/{name}.csv" for name in ("a", "b", "a b [1]+%20", "É")
    ]


class _EdgeCaseShopGenerator(random.Random):
    def mostly(self, common_values, edge_cases):
        return self.choice(common_values if self.random() < 0.75 else edge_cases)

    def key(self, count=40):
        return self.mostly(
            [str(number) for number in range(count)], [None, None, *EDGE_CASE_STRINGS]
        )

    def stored_keys(self, count):
        return sorted({*map(str, range(count)), *self.sample(EDGE_CASE_STRINGS, 15)})

    def deliveries(self, folder, make_row):
        sources = [
            (path, self.choice([-1, 2, 5]))
            for path in [*_build_raw_paths(folder) * 6, *EDGE_CASE_PATHS]
        ]
        rows = [(*make_row(), *self.choice(sources)) for _ in range(250)]
        redelivered_rows = [(*row[:-2], *self.choice(sources)) for row in rows[:40]]
        return rows + redelivered_rows + self.choices(rows, k=60)

    def order(self):
        timestamp = self.mostly(TIMESTAMPS, EDGE_CASE_TIMESTAMPS)
        order_date = self.choice([None, "", "2024-02-01", "2024-2-1"])
        return (
            self.key(2),
            self.key(),
            self.key(5),
            timestamp,
            self.choice(AMOUNTS),
            order_date,
        )

    def newer_order(self):
        return (
            *self.order(),
            self.choice([None, "", "web", "Web"]),
            self.key(2),
            self.choice(AMOUNTS),
        )

    def item(self):
        keys = self.key(90), self.key(), self.key(5), self.key(10)
        return (
            *keys,
            self.choice(CART_POSITIONS),
            self.choice(FLAGS),
            self.mostly(TIMESTAMPS, EDGE_CASE_TIMESTAMPS),
            self.choice(ORDER_GAP_DAYS),
        )

    def product(self):
        return self.key(), self.key(1), self.choice(DEPARTMENTS), self.key(2)

    def audit_columns(self):
        return self.choice(STORED_TIMESTAMPS), self.mostly(
            _build_raw_paths("order_items"), EDGE_CASE_PATHS
        )

    def stored_order(self, key):
        timestamp = self.choice(STORED_TIMESTAMPS)
        amount = self.choice(STORED_AMOUNTS)
        return (
            self.key(9),
            key,
            self.key(8) or "",
            amount,
            timestamp,
            timestamp.date(),
            *self.audit_columns(),
        )

    def stored_item(self, key):
        timestamp = self.choice(STORED_TIMESTAMPS)
        keys = key, self.key() or "", self.key(8), self.key(10)
        cart_fields = self.choice(
            [None, -1, 0, 1, 1, 2, 3, 70_000, 2**31 - 1]
        ), self.choice([None, True, False])
        order_date = self.mostly([timestamp.date()], [None, date(2024, 1, 28)])
        return (
            *keys,
            *cart_fields,
            timestamp,
            order_date,
            self.choice(ORDER_GAP_DAYS),
            *self.audit_columns(),
        )

    def stored_product(self, key):
        name = self.mostly(["whole milk", "rye bread"], [None, *EDGE_CASE_STRINGS])
        return key, self.key(1), self.choice(DEPARTMENTS), name, *self.audit_columns()

    def csv_line(self, fields):
        def format_field(field):
            text = (field or "").replace("\n", "")
            return '"' + text.replace('"', '""') + '"' if self.random() < 0.2 else text

        return ",".join(map(format_field, fields))

    def header(self, columns):
        variants = [
            columns,
            columns[1:],
            [*columns, "Channel ", columns[1], ""],
            self.sample(columns, len(columns)),
        ]
        line = self.csv_line(self.choice(variants))
        return self.mostly([line, line.upper(), f"\ufeff{line}"], EDGE_CASE_CSV_LINES)

    def landed_lines(self):
        lines_by_path = {}
        for dataset, make_row in zip(
            SHOP_DATASETS, (self.order, self.item, self.product)
        ):
            for path in [
                *_build_raw_paths(dataset.name),
                *self.sample(EDGE_CASE_PATHS, 3),
            ]:
                header = self.header(dataset.header)
                line_count = self.choice([0, 2, 30, 30])
                body = [
                    self.mostly(
                        [self.csv_line(make_row())], [header, *EDGE_CASE_CSV_LINES]
                    )
                    for _ in range(line_count)
                ]
                lines_by_path[path] = [header, *body]
            original_lines = lines_by_path[_build_raw_paths(dataset.name)[0]]
            lines_by_path[f"s3://other/raw/{dataset.name}/again.csv"] = original_lines
            lines_by_path[f"s3://other/raw/{dataset.name}/reversed.csv"] = [
                original_lines[0],
                *reversed(original_lines[1:]),
            ]
        return [
            (path, line_number, text)
            for path, lines in lines_by_path.items()
            for line_number, text in zip(
                sorted(self.sample(range(-1_000, 300_000), len(lines))), lines
            )
        ]

    def notices(self):
        object_keys = [
            path.removeprefix(f"{LAKE_URI}/")
            for dataset in SHOP_DATASETS
            for path in _build_raw_paths(dataset.name)[1:]
        ]
        edge_case_keys = [
            None,
            "",
            "raw/",
            "raw//a",
            "raw/a.csv",
            "raw/orders/lost.csv",
            "raw/orders/sub/a.csv",
            "RAW/x",
        ]

        def make_event(event_id):
            delay = timedelta(
                minutes=15 * self.randrange(30), microseconds=self.choice([0, 0, 1])
            )
            bucket = self.mostly(
                [{"name": "example-shop-lake"}],
                [None, {"name": None}, {"name": "other"}],
            )
            s3_object = {
                "key": self.mostly(object_keys, edge_case_keys),
                "size": self.choice([None, 0, 2**40]),
            }
            source_and_type = self.mostly(["aws.s3"], ["AWS.S3"]), self.mostly(
                ["Object Created"], [None, "Object Deleted"]
            )
            detail = self.mostly([{"bucket": bucket, "object": s3_object}], [None])
            return event_id, STORED_TIMESTAMPS[-1] + delay, *source_and_type, detail

        rows = [make_event(event_id) for event_id in range(200)]
        return rows + self.choices(rows, k=50)
