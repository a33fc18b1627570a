"""Helpers for processing deliveries that contain multiple batches."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.datasets import BATCH
from quayside.plans.load import LoadReport, WriteMode, LoadTarget, load
from quayside.session import run_concurrently
from quayside.sinks.versions import LoadId


def split_by_batch(deliveries: DataFrame) -> dict[int, DataFrame]:
    """Return one DataFrame per batch, oldest first. Each batch is one run, so there are few at any data volume."""
    batch_numbers = sorted(
        number for (number,) in deliveries.select(BATCH).distinct().collect()
    )
    return {number: deliveries.filter(col(BATCH) == number) for number in batch_numbers}


def get_latest_batch_number(deliveries: DataFrame) -> int | None:
    """Return the highest batch number, or None if there are no rows."""
    return deliveries.agg(F.max(BATCH)).first()[0]


def get_latest_batch(deliveries: DataFrame) -> DataFrame:
    """Return the rows of the latest batch. The batch number is collected first to allow predicate pushdown."""
    return deliveries.filter(col(BATCH) == lit(get_latest_batch_number(deliveries)))


def append_batches(deliveries: DataFrame, target: LoadTarget) -> list[LoadReport]:
    """Append each batch as a separate load, skipping batches already committed to the table.

    Appends are independent, so the loads run concurrently and batches may arrive in any order.
    """
    append_target = replace(target, mode=WriteMode.APPEND)
    load_tasks = [
        partial(load, df, append_target, LoadId(f"batch{number}", 1))
        for number, df in split_by_batch(deliveries).items()
    ]
    return run_concurrently(target.table.spark, *load_tasks)
