"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Handling of null ids and texts, duplicate rows and empty tables
is defined by the stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quayside.llm import bpe
from quayside.llm.decontamination import find_leaks
from quayside.llm.quality_rules import learn_quality_rules
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.suffix_dedup import remove_repeated_substrings
from quayside.llm.tables import read_corpus_table, read_benchmark_items, read_vocabulary
from quayside.llm.tasks import materialize_with_shuffle_cleanup
from quayside.storage.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules learned from ``labels``. Null, short and repetitive texts are always dropped."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return rules.judge(docs).filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicates share a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings from ``text``, updating ``n_chars`` in modified rows. Keeps every row."""
    is_modified = col("n_removed") > 0
    document = col("document").withField(
        "text", when(is_modified, col("text")).otherwise(col("document.text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_modified, length).otherwise(col("document.n_chars"))
        )
    return (
        remove_repeated_substrings(docs, min_bytes=200)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_test_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return (
        find_leaks(docs, read_benchmark_items(spark, sf_dir))
        .filter("NOT contaminated")
        .select("document.*")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, digests of the token ids and decoded text, and packed ids."""
    return bpe.compute_round_trip_digests(docs, read_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_substrings),
    ("benchmark_decontamination", drop_test_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
        release(previous)
    return docs
