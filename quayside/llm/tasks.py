"""Helpers for running Arrow and NumPy code on chunks of bounded size inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from quayside.session import overridden
from quayside.storage import files
from quayside.storage.scratch import materialize, new_folder

# Bytes of text processed per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2**20

_MATERIALIZE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each has several off-heap copies, and Python processes it in chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately, so later steps can reuse the disk space."""
    with overridden(df.sparkSession, _MATERIALIZE_SPARK_CONF):
        return materialize(df)


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes over a string or binary array. Individual values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict | list[dict]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch of ``schema`` as a dict of columns or list of rows."""
    _distribute_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in function(batch for batch in batches if batch.num_rows):
            build_batch = (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield build_batch(result, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows with about ``limit`` bytes in ``column`` to any number of rows of ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            function(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch[column], limit)
        )

    return map_partitions(df, process_partition, schema)


def chunk_udf(
    spark: SparkSession,
    function: Callable[..., Iterable],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes its input in chunks of about ``limit`` bytes of the first argument.

    ``function`` returns one value of ``return_type`` per row; for a struct, it may return a dict of columns.
    """
    _distribute_package(spark.sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_arrow_array(result: Iterable) -> pa.Array:
        if isinstance(result, dict):
            return pa.RecordBatch.from_pydict(
                result, pa.schema(arrow_type)
            ).to_struct_array()
        return pa.array(result, arrow_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], limit)
        return pa.concat_arrays(
            [
                to_arrow_array(function(*(column[chunk] for column in columns)))
                for chunk in chunks
            ]
        )

    # Mark as nondeterministic, or a filter on the result is pushed below the projection and the UDF runs twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def iter_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int = 256
) -> Iterator[dict]:
    """Yield the rows of the batches as dicts, converting ``batch_size`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield from batch.slice(start, batch_size).to_pylist()


def batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into batches of about ``CHUNK_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            32 + (len(value) if isinstance(value, str | bytes) else 0)
            for value in row.values()
        )
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


@cache
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors. If it was loaded from an archive, it has already been shipped."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    spark = SparkSession.builder.getOrCreate()
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = f"{new_folder(spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
