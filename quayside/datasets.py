"""Source file and target table schemas for each dataset.

Throughout the library, *deliveries* are raw rows with a dataset's ``fields`` as unparsed strings, followed by
``source_file`` (the path of the row's file) and ``batch_no`` (the batch the file arrived in; higher is later).
For files without a batch number, every entry point uses the arrival time in milliseconds instead.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, isnull, unix_micros
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quayside.functions import conversions

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingestion_timestamp_utc"
BATCH = "batch_no"


@dataclass(frozen=True)
class TableColumn:
    """A target table column, converted from the source field of the same name or from ``delivered_as``."""

    name: str
    kind: str = "string"
    convert: Callable[[Column], Column] = conversions.to_text
    delivered_as: str | None = None

    @property
    def field(self) -> str:
        """The name of the column's source field."""
        return self.delivered_as or self.name

    @cached_property
    def converted(self) -> Column:
        """The expression that converts the source field to this column."""
        return self.convert(col(self.field)).alias(self.name)


@dataclass(frozen=True)
class Dataset:
    """A CSV feed and its target table.

    Attributes:
        fields: the source fields in file order. CSV columns are mapped to them by position.
        header: the expected header names for those fields.
        columns: the table's columns.
        key: the table's primary key column.
        required: the required columns. Rows missing any of them are rejected.
        event_time: a timestamp column that must parse; for duplicate keys within a batch, the latest row is kept.
        partition_by: the date column used to partition the table.
        added_columns: columns introduced by a newer export. Tables that lack them gain them through schema evolution.
    """

    name: str
    fields: tuple[str, ...]
    header: tuple[str, ...]
    columns: tuple[TableColumn, ...]
    key: str
    required: tuple[str, ...]
    event_time: str | None = None
    partition_by: str | None = None
    added_columns: tuple[TableColumn, ...] = ()

    def __post_init__(self) -> None:
        referenced = {self.key, *self.required, self.event_time, self.partition_by} - {
            None
        }
        unknown = (referenced - set(self.column_names)) | (
            {column.field for column in self.all_columns} - set(self.fields)
        )
        if unknown:
            raise ValueError(f"dataset {self.name} does not define {sorted(unknown)}")
        if self.key not in self.required:
            raise ValueError(f"dataset {self.name} must require its key {self.key}")

    @property
    def all_columns(self) -> tuple[TableColumn, ...]:
        """The original columns followed by the added columns."""
        return self.columns + self.added_columns

    @property
    def column_names(self) -> list[str]:
        """The names of ``all_columns``."""
        return [column.name for column in self.all_columns]

    @property
    def published_names(self) -> list[str]:
        """The names of the columns derived solely from deliveries, in table order."""
        return [
            *(column.name for column in self.columns),
            SOURCE_FILE,
            *(column.name for column in self.added_columns),
        ]

    @property
    def key_field(self) -> str:
        """The name of the primary key's source field."""
        return next(
            column.field for column in self.all_columns if column.name == self.key
        )

    @property
    def table_name(self) -> str:
        """The table's qualified name in the catalog."""
        return f"{self.name}db.{self.name}"

    @property
    def file_schema(self) -> StructType:
        """The source file schema. Fields are read as strings so that rejected rows keep their raw values."""
        return StructType([StructField(field, StringType()) for field in self.fields])

    @property
    def delivery_schema(self) -> StructType:
        """The source file schema plus ``source_file`` and ``batch_no``."""
        return self.file_schema.add("source_file", StringType()).add(
            BATCH, IntegerType()
        )

    def precedence(self, equal_columns: Collection[str] = ()) -> list[Column]:
        """Return ascending sort keys for deduplication: latest batch, latest event time, then smallest values.

        Nulls sort last. Every column is a tiebreaker except the key and ``equal_columns``, which are known to be
        equal, so the selected row does not depend on input order or partitioning.
        """
        return [
            key
            for name, keys in self._sort_keys.items()
            if name not in (self.key, *equal_columns)
            for key in keys
        ]

    @cached_property
    def _sort_keys(self) -> dict[str, tuple[Column, Column]]:
        """The (is null, value) sort keys per column, in precedence order. Descending columns are bitwise inverted."""
        inverted = {BATCH: bitwise_not(BATCH)}
        if self.event_time:
            inverted[self.event_time] = bitwise_not(unix_micros(self.event_time))
        return {
            name: (isnull(name), inverted.get(name, col(name)))
            for name in [*inverted, *self.published_names]
        }


# Schemas of the shop's three exports.
ORDERS = Dataset(
    name="orders",
    fields=(
        "order_num",
        "order_id",
        "user_id",
        "order_timestamp_str",
        "total_amount",
        "date_str",
    ),
    header=(
        "order_num",
        "order_id",
        "user_id",
        "order_timestamp",
        "total_amount",
        "date",
    ),
    columns=(
        TableColumn("order_num"),
        TableColumn("order_id"),
        TableColumn("user_id"),
        TableColumn("total_amount", "decimal", conversions.to_amount),
        TableColumn(
            "order_timestamp",
            "timestamp",
            conversions.to_exact_time,
            "order_timestamp_str",
        ),
        TableColumn(
            "order_date", "date", conversions.to_exact_day, "order_timestamp_str"
        ),
    ),
    key="order_id",
    required=("order_id", "user_id"),
    event_time="order_timestamp",
    partition_by="order_date",
)

_ITEM_FIELDS = (
    "id",
    "order_id",
    "user_id",
    "product_id",
    "add_to_cart_order",
    "reordered",
    "order_timestamp",
    "days_since_prior_order",
)
ORDER_ITEMS = Dataset(
    name="order_items",
    fields=_ITEM_FIELDS,
    header=_ITEM_FIELDS,
    columns=(
        TableColumn("order_item_id", delivered_as="id"),
        TableColumn("order_id"),
        TableColumn("user_id"),
        TableColumn("product_id"),
        TableColumn("add_to_cart_order", "int", conversions.to_integer),
        TableColumn("reordered", "boolean", conversions.to_flag),
        TableColumn("order_timestamp", "timestamp", conversions.to_loose_time),
        TableColumn(
            "order_date", "date", conversions.to_written_day, "order_timestamp"
        ),
        TableColumn("days_since_prior_order"),
    ),
    key="order_item_id",
    required=("order_item_id", "order_id"),
    event_time="order_timestamp",
    partition_by="order_date",
)

_PRODUCT_FIELDS = ("product_id", "department_id", "department", "product_name")
PRODUCTS = Dataset(
    name="products",
    fields=_PRODUCT_FIELDS,
    header=_PRODUCT_FIELDS,
    columns=tuple(TableColumn(field) for field in _PRODUCT_FIELDS),
    key="product_id",
    required=("product_id",),
)

# Version 2 of the order export, which loads into the same table.
_ADDED_ORDER_FIELDS = ("channel", "coupon_code", "shipping_fee")
ORDERS_V2 = replace(
    ORDERS,
    fields=ORDERS.fields + _ADDED_ORDER_FIELDS,
    header=ORDERS.header + _ADDED_ORDER_FIELDS,
    added_columns=(
        TableColumn("channel"),
        TableColumn("coupon_code"),
        TableColumn("shipping_fee", "decimal", conversions.to_amount),
    ),
)

# Listed in load order for a full run.
SHOP_DATASETS = (ORDERS, ORDER_ITEMS, PRODUCTS)
SHOP_NAMES = tuple(dataset.name for dataset in SHOP_DATASETS)

DATASET_TYPES = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "orders_v2": ORDERS_V2,
}


def get_dataset(dataset_type: str) -> Dataset:
    """Look up the dataset definition for a job's ``dataset_type``."""
    if dataset_type not in DATASET_TYPES:
        raise ValueError(
            f"no dataset is called {dataset_type!r}; choose from {', '.join(DATASET_TYPES)}"
        )
    return DATASET_TYPES[dataset_type]
