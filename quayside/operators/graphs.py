"""Connected components and PageRank over edge tables. Each iteration replaces the previous one in shared storage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quayside.operators.joins import skew_join
from quayside.operators.sequences import CHUNK_LENGTH
from quayside.session import cached, get_shuffle_partitions
from quayside.storage.scratch import materialize, release

_MIN_EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014) until every component is a star. Each step halves long chains, and the edge count never grows.
    """
    directed_edges = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    stars = materialize(directed_edges)
    while not _is_star_forest(stars):
        previous_stars = stars
        stars = materialize(_small_star(_large_star(stars)))
        release(previous_stars)
    return stars


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return skew_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        skew_join(edges, min_neighbours, "node")
        .select(node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    slice_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over weighted edges (``source``, ``target``, ``weight``).

    The edges are partitioned once and cached, so each iteration shuffles only scores. Scores start uniform and always
    sum to 1, so the mass not propagated along edges (teleportation and dangling nodes) is simply the remainder, which
    is redistributed uniformly. It is derived from an ``Observation`` collected while the inflows are written.
    """
    node_count = max(nodes.count(), 1)
    inflows, base_score = None, 1.0 / node_count
    with cached(_partition_edges(edges, damping, slice_length)) as links:
        for _ in range(iterations):
            observation, previous_inflows = Observation(), inflows
            inflow = F.sum(col("inflow") * col("share")) + F.sum("share") * base_score
            inflows = materialize(
                _with_inflow(links, inflows)
                .groupBy(col("target").alias("node"), "target_slices")
                .agg(inflow.alias("inflow"))
                .observe(observation, F.sum("inflow").alias("total"))
                .select(
                    "node",
                    explode(sequence(lit(0), col("target_slices") - 1)).alias("slice"),
                    "inflow",
                )
            )
            release(previous_inflows)
            base_score = (1.0 - (observation.get.get("total") or 0.0)) / node_count
    node_inflows = _with_inflow(nodes.withColumn("slice", lit(0)), inflows)
    return node_inflows.select(
        *nodes.columns, (col("inflow") + base_score).alias("score")
    )


def _partition_edges(edges: DataFrame, damping: float, slice_length: int) -> DataFrame:
    """Partition edges by source ``node`` and ``slice``, adding the damped, normalized edge weight as ``share``.

    Edges of high-degree nodes are salted into slices to spread them across tasks. Each edge stores its target's slice
    count in ``target_slices``, so the target's next score can be replicated to every slice without another join.
    """
    slice_count = ceil(count("*") / slice_length).alias("slices")
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("out_weight"), slice_count
    )
    hubs = (
        sources.filter("slices > 1")
        .select("source", "slices")
        .toDF("target", "target_slices")
    )
    links = skew_join(
        skew_join(edges, sources, "source"), hubs, "target", "left"
    ).select(
        col("source").alias("node"),
        pmod(xxhash64("target"), "slices").alias("slice"),
        "target",
        coalesce("target_slices", lit(1)).alias("target_slices"),
        (col("weight") / col("out_weight") * damping).alias("share"),
    )
    n_partitions = min(
        edges.count() // _MIN_EDGES_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    return links.repartition(n_partitions, "node", "slice").sortWithinPartitions(
        "node", "slice"
    )


def _with_inflow(df: DataFrame, inflows: DataFrame | None) -> DataFrame:
    if inflows is None:
        return df.withColumn("inflow", lit(0.0))
    return df.join(inflows, ["node", "slice"], "left").fillna({"inflow": 0.0})
