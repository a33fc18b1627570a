"""Tests for the shop's dataset definitions."""

from dataclasses import replace

import pytest

from quayside.datasets import (
    ORDER_ITEMS,
    ORDERS,
    ORDERS_V2,
    PRODUCTS,
    TableColumn,
    get_dataset,
)


@pytest.mark.parametrize(
    ("dataset", "key", "required", "partition_by", "table_name"),
    [
        (ORDERS, "order_id", ("order_id", "user_id"), "order_date", "ordersdb.orders"),
        (
            ORDER_ITEMS,
            "order_item_id",
            ("order_item_id", "order_id"),
            "order_date",
            "order_itemsdb.order_items",
        ),
        (PRODUCTS, "product_id", ("product_id",), None, "productsdb.products"),
    ],
)
def test_keys_partitions_and_names(dataset, key, required, partition_by, table_name):
    assert get_dataset(dataset.name) is dataset
    assert (dataset.key, dataset.required) == (key, required)
    assert (dataset.partition_by, dataset.table_name) == (partition_by, table_name)


def test_orders_v2_targets_same_table_and_appends_new_columns():
    assert ORDERS_V2.table_name == ORDERS.table_name
    assert ORDERS_V2.published_names == [
        *ORDERS.published_names,
        "channel",
        "coupon_code",
        "shipping_fee",
    ]


def test_unknown_dataset_raises():
    with pytest.raises(ValueError, match="no dataset is called 'returns'"):
        get_dataset("returns")


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"partition_by": "day"}, "does not define"),
        ({"added_columns": (TableColumn("channel"),)}, "does not define"),
        ({"required": ("user_id",)}, "must require its key"),
    ],
)
def test_inconsistent_dataset_definition_raises(change, message):
    with pytest.raises(ValueError, match=message):
        replace(ORDERS, **change)
