"""Connected components of similar texts within candidate buckets, without materializing all pairs of a bucket.

1. Compare each bucket member with the bucket's leader. This resolves large groups of near-duplicates in linear time.
2. Keep only buckets that still contain multiple components. Split large ones using the prefix and positional filters
   of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), which have no false negatives.
3. Compare the remaining candidates in tiles of bounded size, skipping pairs in the same component.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from quayside.llm.tasks import (
    iter_rows,
    batch_rows,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.operators.graphs import connected_components
from quayside.operators.joins import skew_join
from quayside.storage.scratch import release

_EPSILON = 1e-6
_SAMPLES_PER_LARGE_BUCKET = 4
_LINKS_AT_ONCE = 2**17
_EDGE_SCHEMA = "a binary, b binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard index of their ASCII-lowercased word shingles is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct shingles of a text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(words[start:] for start in range(self.shingle_words)),
                    strict=False,
                ),
            )
        )


def find_similar_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int = 128,
) -> DataFrame:
    """Return the ``connected_components`` of all similar node pairs that share a bucket.

    ``members`` has one row per binary ``node`` and ``bucket``, with the node's number of ``copies``. ``texts`` has each
    node's ``text`` as bytes. The member with the most copies is the bucket's leader, as the most likely original.
    """
    leaders = members.groupBy("bucket").agg(
        F.max(struct("copies", "node"))["node"].alias("leader")
    )
    followers = materialize_with_shuffle_cleanup(
        skew_join(members, leaders, "bucket").filter("node != leader")
    )
    leader_pairs = followers.select("node", "leader").distinct()
    for side in ("node", "leader"):
        entry = struct(lit(0).alias("tile"), col("node").alias("component"), "text")
        leader_pairs = skew_join(
            leader_pairs, texts.select("node", entry).toDF(side, f"{side}_entry"), side
        )
    pairs = leader_pairs.select(array("node_entry", "leader_entry").alias("entries"))
    initial_components = _compute_components(_verify_candidate_edges(pairs, similarity))

    labelled = followers.join(initial_components, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    unresolved = materialize_with_shuffle_cleanup(
        _filter_multi_component_buckets(
            labelled.select("bucket", "leader", "node", "component")
        )
    )
    oversized = unresolved.filter(col("n_members") > tile_size)
    candidates = unresolved.filter(col("n_members") <= tile_size)
    rebucketed = None
    if not oversized.isEmpty():
        oversized_members = oversized.select("leader", "node", "component").distinct()
        rebucketed = _rebucket_by_rare_shingles(
            oversized_members.join(texts, "node"), similarity
        )
        candidates = candidates.drop("leader").unionByName(
            _filter_multi_component_buckets(rebucketed)
        )

    tile_edges = _verify_candidate_edges(
        _build_tile_pairs(candidates.join(texts, "node"), tile_size), similarity
    )
    merged_components = _compute_components(tile_edges)
    remapped = skew_join(
        initial_components, merged_components.toDF("root", "new_root"), "root", "left"
    )
    components = materialize_with_shuffle_cleanup(
        merged_components.union(remapped.select("node", coalesce("new_root", "root")))
    )
    release(followers, initial_components, unresolved, rebucketed, merged_components)
    return components


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple components, adding ``n_members`` and the ``largest`` component."""
    sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = sizes.agg(
        F.sum("count").alias("n_members"),
        F.max(struct("count", "component")).alias("largest"),
    )
    return skew_join(members, buckets.filter("n_members > largest.count"), "bucket")


def _rebucket_by_rare_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket by ``leader`` and shingle, so two similar members land in the bucket of their rarest shared shingle.

    With shingles sorted rarest first, the overlap is at most the number remaining from the first shared one. This
    bounds the size of a matching text (``reach``), so outliers are pruned from the buckets of a group's common shingles.
    No ordering causes false negatives, so a small sample (``examples``) per group suffices to estimate frequencies.
    """
    samples = array(
        *[
            min_by("text", xxhash64("node", lit(seed)))
            for seed in range(_SAMPLES_PER_LARGE_BUCKET)
        ]
    )
    with_samples = skew_join(
        members, members.groupBy("leader").agg(samples.alias("examples")), "leader"
    )
    schema = "bucket long, node binary, component binary, size int, reach double"
    prefixes = materialize_with_shuffle_cleanup(
        map_partitions(
            with_samples,
            lambda batches: batch_rows(_generate_prefix_shingles(batches, similarity)),
            schema,
        )
    )
    bounds = prefixes.groupBy("bucket").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidates = skew_join(prefixes, bounds, "bucket").filter(
        "least_size <= reach AND size <= most_reach"
    )
    rebucketed = materialize_with_shuffle_cleanup(
        candidates.select("bucket", "node", "component")
    )
    release(prefixes)
    return rebucketed


def _generate_prefix_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Yield a bucket row per member and shingle, rarest first, while the similarity threshold is still attainable."""
    for (leader, samples), members in groupby(
        iter_rows(batches, 32), itemgetter("leader", "examples")
    ):
        frequencies = Counter(chain.from_iterable(map(similarity.shingles, samples)))
        for member in members:
            shingles = sorted(
                similarity.shingles(member["text"]),
                key=lambda shingle: (frequencies[shingle], shingle),
            )
            member_fields = {
                "node": member["node"],
                "component": member["component"],
                "size": len(shingles),
            }
            for position, shingle in enumerate(shingles):
                max_match_size = (
                    (len(shingles) - position) * (1 + 1 / similarity.threshold)
                    - len(shingles)
                    + _EPSILON
                )
                if max_match_size < similarity.threshold * len(shingles):
                    break
                yield {
                    "bucket": xxh3_64_intdigest(leader + shingle) >> 1,
                    "reach": max_match_size,
                    **member_fields,
                }


def _build_tile_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Collect the ``entries`` of each tile pair in a bucket, skipping tile pairs within its largest component."""
    n_isolated = when(col("n_members") > tile_size, col("largest.count")).otherwise(0)
    is_isolated = (n_isolated > 0) & (col("component") == col("largest.component"))
    n_mixed_tiles = ceil((col("n_members") - n_isolated) / tile_size)
    n_isolated_tiles = ceil(n_isolated / tile_size)
    node_hash = xxhash64("node")
    tiled = members.withColumns(
        {
            "tile": when(
                is_isolated, n_mixed_tiles + pmod(node_hash, n_isolated_tiles)
            ).otherwise(pmod(node_hash, n_mixed_tiles)),
            "other": explode(
                sequence(
                    lit(0),
                    n_mixed_tiles
                    + when(is_isolated, 0).otherwise(n_isolated_tiles)
                    - 1,
                )
            ),
        }
    )
    pairs = tiled.groupBy("bucket", least("tile", "other"), greatest("tile", "other"))
    return pairs.agg(
        sort_array(collect_list(struct("tile", "component", "text"))).alias("entries")
    )


def _verify_candidate_edges(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    find_edges = partial(_find_edges_in_group, similarity=similarity)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        return batch_rows(
            chain.from_iterable(
                find_edges(row["entries"]) for row in iter_rows(batches, 32)
            )
        )

    return map_partitions(groups.select("entries"), verify_partition, _EDGE_SCHEMA)


def _find_edges_in_group(
    entries: list[dict], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Compare entries by exact Jaccard index and yield an edge for each match that merges two components."""
    shingle_sets = [similarity.shingles(entry["text"]) for entry in entries]
    is_single_tile = len({entry["tile"] for entry in entries}) == 1
    components = [entry["component"] for entry in entries]
    for left, right in combinations(range(len(entries)), 2):
        a, b = components[left], components[right]
        if a != b and (
            is_single_tile or entries[left]["tile"] != entries[right]["tile"]
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if overlap + _EPSILON >= similarity.threshold * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                components = [
                    a if component == b else component for component in components
                ]
                yield {"a": a, "b": b}


def _compute_components(links: DataFrame) -> DataFrame:
    """Run ``connected_components``, first contracting bounded batches of edges to reduce its iterations."""
    edges = materialize_with_shuffle_cleanup(links)
    coalesced = edges.coalesce(edges.count() // _LINKS_AT_ONCE + 1)
    star_edges = map_partitions(
        coalesced,
        lambda batches: map(
            _contract_to_star_edges, batched(iter_rows(batches), _LINKS_AT_ONCE)
        ),
        _EDGE_SCHEMA,
    )
    components = connected_components(star_edges)
    release(edges)
    return components


def _contract_to_star_edges(links: Sequence[dict]) -> list[dict]:
    """Use union-find to connect each node directly to the smallest node of its component within ``links``."""
    parent: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for edge in links:
        low, high = sorted(map(find_root, edge.values()))
        if low != high:
            parent[high] = low
    return [{"a": node, "b": find_root(node)} for node in parent]
