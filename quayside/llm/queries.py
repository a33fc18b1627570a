"""Predefined queries that run each operator with production settings on a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, lower, lpad, sha2, size

from quayside.llm import bpe, warc
from quayside.llm.decontamination import find_leaks
from quayside.llm.language_model import train_language_model
from quayside.llm.paragraph_dedup import deduplicate_paragraphs
from quayside.llm.quality_rules import learn_quality_rules
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.suffix_dedup import remove_repeated_substrings
from quayside.llm.tables import read_corpus_table, read_benchmark_items, read_vocabulary
from quayside.storage.scratch import new_folder

# Equivalent DuckDB queries for the result columns that can be expressed in SQL.
TEXT_COUNTS_SQL = (
    files(__package__).joinpath("sql/text_counts.sql").read_text(encoding="utf-8")
)
UNIGRAM_SCORES_SQL = (
    files(__package__).joinpath("sql/unigram_scores.sql").read_text(encoding="utf-8")
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the rules learned from ``labels``, and any rejecting rule."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = learn_quality_rules(documents, labels).judge(documents)
    return results.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document fall in duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each page's record with any validation error."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    records = warc.read_archives(archives, with_payloads=False).drop("fields", "url")
    resolved = warc.resolve_revisits(records)
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the corpus and return each document's log10 probability and whether it was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(documents.filter(~held_out))
    scores = model.score(documents).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating paragraphs and passages, and the number of bytes removed."""
    deduplicated = deduplicate_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, ``benchmark`` match count, and first match with score and overlaps."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_benchmark_items(spark, data_dir),
    )
    with_first_leak = leaks.withColumn("first", get("leaks", 0))
    return with_first_leak.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_items"), "first.*"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return bpe.compute_round_trip_digests(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary()
    ).drop("token_ids")
