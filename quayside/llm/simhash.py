"""SimHash near-duplicate detection: fingerprints close in Hamming distance match on a shared bit-flip variant."""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from quayside.llm.documents import ROW_KEY, with_row_key
from quayside.llm.tasks import chunk_udf, materialize_with_shuffle_cleanup
from quayside.operators.graphs import connected_components
from quayside.operators.joins import skew_join
from quayside.session import get_shuffle_partitions
from quayside.storage.scratch import release

SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased shingles,
    including duplicates. A text shorter than ``shingle_words`` is one shingle; null and blank texts have fingerprint 0.
    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Returns one row per input
    row, including duplicates; other columns are ignored. Rows with null ids are grouped but never supply the group id.
    """
    fingerprinted, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    return skew_join(fingerprinted, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return exactly one unchanged row per group from ``find_near_duplicate_groups``.

    Keeps the row with the smallest id, nulls last. Ties on id are broken by text hash.
    """
    _, groups = _group_by_fingerprint(documents, shingle_words, max_distance)
    representatives = groups.select(
        *[col("keeper")[name].alias(name) for name in ROW_KEY]
    )
    rows = with_row_key(documents).select(*ROW_KEY, "document").dropDuplicates(ROW_KEY)
    return rows.join(representatives.distinct(), ROW_KEY, "left_semi").select(
        "document.*"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints within Hamming distance ``max_distance``.

    The edges form the same connected components as the full set of such pairs. Each fingerprint emits its variants
    within half the distance, rounded up (65 for a distance of 2). That count also bounds the fingerprints per variant,
    regardless of data skew. Each is paired with the fingerprint nearest to the variant, whose distance through that
    variant is no greater than that of any other candidate.
    """
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(64), n_flips)
    ]
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    with_masks = repartitioned.withColumn(
        "mask", explode(lit(np.array(masks, np.uint64).view(np.int64)))
    )
    variants = with_masks.select(
        col("fingerprint").bitwiseXOR(col("mask")).alias("variant"), "mask"
    )
    nearest_mask = first("mask").over(
        Window.partitionBy("variant")
        .orderBy(bit_count("mask"), "mask")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = variants.withColumn("nearest", nearest_mask).filter("mask != nearest")
    pairs = candidates.selectExpr("variant ^ mask AS a", "variant ^ nearest AS b")
    distinct_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return distinct_pairs.filter(
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints and a mapping from fingerprint to its group's ``keeper`` and ``component_id``."""
    fingerprint_udf = chunk_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprinted = materialize_with_shuffle_cleanup(
        with_row_key(documents).select(
            *ROW_KEY, "doc_id", fingerprint_udf("text").alias("fingerprint")
        )
    )
    min_row_key = F.min(struct(isnull("doc_id").alias("nameless"), *ROW_KEY))
    distinct_fingerprints = materialize_with_shuffle_cleanup(
        fingerprinted.groupBy("fingerprint").agg(min_row_key.alias("first"))
    )

    edges = materialize_with_shuffle_cleanup(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    release(edges)
    clustered = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    representatives = clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    component_id = when(~col("keeper.nameless"), col("keeper.row_id")).alias(
        "component_id"
    )
    return fingerprinted, skew_join(clustered, representatives, "root").select(
        "fingerprint", "keeper", component_id
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes = [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(
        np.int64
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
