"""Find document boundaries in unindexed flat token files by scanning for the end-of-document token id."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from quayside.llm.binary_files import open_file
from quayside.llm.tasks import (
    iter_rows,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.session import get_shuffle_partitions

_BLOCK_SCHEMA = "path string, first long, stop long, file_tokens long, separators array<int>, found long, last_end long"


def count_tokens(
    token_files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in ``token_files`` (``path``, ``size`` in bytes), reading ids as ``token_type``.

    Output columns: ``path``, ``position`` (zero-based document index within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (whether the document ends with a separator). Tokens after
    a file's last separator form an unterminated document, and consecutive separators produce an empty document.
    Trailing partial ids, empty files, null paths or sizes, and extra columns are ignored. Paths are deduplicated.

    Blocks are scanned independently, so neither a file nor a document has to fit in one task. A prefix scan over the
    block summaries then gives each block its count of preceding documents and the start offset of its first document.
    """
    file_sizes = (
        token_files.select("path", "size")
        .dropna()
        .groupBy("path")
        .agg(F.max("size").alias("size"))
    )
    blocks = (
        file_sizes.selectExpr(
            "path", f"size DIV {np.dtype(token_type).itemsize} AS file_tokens"
        )
        .filter("file_tokens > 0")
        .withColumn(
            "first", expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))")
        )
        .withColumn("stop", least(col("first") + block_tokens, "file_tokens"))
        .repartition(get_shuffle_partitions(token_files.sparkSession))
    )
    scan_partition = partial(
        _scan_blocks, separator=separator, token_type=np.dtype(token_type)
    )
    scanned_blocks = materialize_with_shuffle_cleanup(
        map_partitions(blocks, scan_partition, _BLOCK_SCHEMA)
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.drop("separators").withColumns(
        {
            "documents_before": coalesce(F.sum("found").over(preceding_window), lit(0)),
            "open_start": coalesce(F.max("last_end").over(preceding_window), lit(0)),
        }
    )
    bounds_expr = """transform(separators, (at, i) -> struct(
        documents_before + i AS position,
        if(i = 0, open_start, first + separators[i - 1] + 1) AS start,
        first + at AS end,
        true AS terminated))"""
    block_separators = scanned_blocks.select("path", "first", "separators").join(
        block_offsets, ["path", "first"]
    )
    unterminated_documents = block_offsets.filter(
        "stop = file_tokens AND NOT last_end <=> file_tokens"
    ).selectExpr(
        "path",
        "documents_before + found",
        "coalesce(last_end, open_start)",
        "file_tokens",
        "false",
    )
    documents = block_separators.selectExpr("path", f"inline({bounds_expr})").union(
        unterminated_documents
    )
    return documents.selectExpr(
        "path", "position", "start", "end - start AS n_tokens", "terminated"
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, token_type: np.dtype
) -> Iterator[list[dict]]:
    for block in iter_rows(batches):
        with open_file(block["path"]) as stream:
            token_bytes = token_type.itemsize
            content = stream.read_at(
                (block["stop"] - block["first"]) * token_bytes,
                block["first"] * token_bytes,
            )
        separators = np.flatnonzero(
            np.frombuffer(content, token_type) == separator
        ).astype(np.int32)
        last_end = block["first"] + int(separators[-1]) + 1 if len(separators) else None
        yield [
            {
                **block,
                "separators": separators,
                "found": len(separators),
                "last_end": last_end,
            }
        ]
