"""Readers for the corpus tables, stored at ``<data_dir>/<name>.parquet``, and the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, left, lit, nullif, regexp_extract, substr

from quayside.llm.bpe import Vocabulary
from quayside.session import tune_session

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_SMALL_TABLE_BYTES = 2**25
_MIN_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return repartition_small_table(
        tune_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table stored in few files. It may be a single row group, which would run as a single task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    n_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < n_partitions
        else df
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` items, splitting each into ``answer`` (the last sentence) and ``question`` (the rest)."""
    question = regexp_extract("text", r"(?s)\A.*[.?!]\s+(?=\S)", 0)
    length = coalesce(nullif(F.length(question), lit(0)), F.length("text"))
    return read_corpus_table(spark, data_dir, "benchmark").select(
        "item_id",
        left("text", length).alias("question"),
        substr("text", length + 1).alias("answer"),
    )


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(Path(folder, VOCABULARY_FILE))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
