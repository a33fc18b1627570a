"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.session import is_local
from quayside.storage import files

_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_steps: ContextVar[list[DataFrame]] = ContextVar("steps_of_block")


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access and that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, _shared_folder(spark), f"quayside-{label}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared Parquet files and read them back, in ``spark`` if given or else their own session.

    This truncates lineage in a way that survives executor loss, and gives the planner an accurate size for later joins.
    """
    spark = spark or rows.sparkSession
    folder = new_folder(spark, "step")
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(
        files.literal(f"{folder}/rows")
    )
    _step_folders[materialized_df] = folder
    _scoped_steps.get([]).append(materialized_df)
    return materialized_df


def release(*steps: DataFrame | None) -> None:
    """Delete the files backing DataFrames that will not be read again. Ignores any not returned by ``materialize``."""
    for step in steps:
        if step is not None and step in _step_folders:
            files.remove_temporary_folder(step.sparkSession, _step_folders.pop(step))


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, ``release`` every DataFrame that the current thread materialized inside the block."""
    steps: list[DataFrame] = []
    token = _scoped_steps.set(steps)
    try:
        yield
    finally:
        _scoped_steps.reset(token)
        release(*steps)
