"""Helpers for building small inputs and reading results."""

import csv
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.datasets import ORDERS
from quayside.plans.load import LoadTarget
from quayside.sinks.rejects import RejectStore
from quayside.sinks.table import Table


def create_arrow_table(rows, schema):
    """Create an Arrow table from tuples and a Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting ``columns`` first."""
    return Counter(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def lookup(df, key_col, value_col):
    """Collect two DataFrame columns into a dict, asserting that the keys are unique."""
    pairs = df.selectExpr(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df):
    """Return the formatted physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_broadcast_row_counts(df):
    """Return the row count of each broadcast executed by an action on ``df``."""
    return _get_operator_metrics(df, "BroadcastExchange", "numOutputRows")


def get_shuffle_write_bytes(df):
    """Return the total shuffle bytes written by an action on ``df``."""
    return sum(_get_operator_metrics(df, "Exchange", "shuffleBytesWritten"))


def get_scan_row_counts(df):
    """Return the row count of each Parquet scan executed by an action on ``df``."""
    return _get_operator_metrics(df, "Scan parquet", "numOutputRows")


def _get_operator_metrics(df, operator, metric_name):
    metric_values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().strip() == operator:
            metric_values.append(node.metrics().apply(metric_name).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return metric_values


def order(order_id, day=1, amount="10", user="u", batch=1, file="a.csv", time=None):
    """Build a raw order row dated on the given day of March 2024, unless ``time`` is set."""
    return (
        "1",
        order_id,
        user,
        time or f"2024-03-{day:02}T10:00:00",
        amount,
        None,
        file,
        batch,
    )


def item(
    item_id,
    order_id="o",
    product="p",
    time="2024-03-01T10:00:00",
    batch=1,
    file="a.csv",
):
    """Build a raw order item row."""
    return (item_id, order_id, "u", product, "1", "0", time, None, file, batch)


def deliveries(spark, *rows, dataset=ORDERS):
    return create_df(spark, rows, dataset.delivery_schema)


def create_target(spark, folder, dataset=ORDERS, audit=None, **options):
    """Create a load target with a table and a reject store under ``folder``."""
    table = Table(spark, str(folder / "table"), dataset.partition_by, audit=audit)
    return LoadTarget(
        dataset, table, RejectStore(spark, str(folder / "rejected"), dataset), **options
    )


def write_export(path, *rows, dataset=ORDERS, second=None):
    """Write raw rows as a shop CSV export without the file and batch columns, optionally setting the file's mtime."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [dataset.header, *(row[: len(dataset.fields)] for row in rows)]
        )
    if second is not None:
        os.utime(path, (1_709_251_200 + second,) * 2)


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*_):
    raise Stopped


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
