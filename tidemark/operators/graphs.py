"""Graph algorithms on edge lists with the columns `source` and `target`.

High-degree nodes are handled with aggregations and skew joins; adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tidemark.operators.skew import skew_join_aggregate
from tidemark.workspace import materialize


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank (`node`, `score`), starting from a uniform distribution.

    The `weight`s of each node's outgoing edges must sum to 1. The teleport mass and the scores of
    dangling nodes are redistributed uniformly, so the scores always sum to 1.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("node", "node", lit(0.0)).toDF(
        "source", "target", "weight"
    )
    edges = materialize(
        edges.select("source", "target", "weight").unionByName(self_loops)
    )
    nodes = edges.select(col("source").alias("node")).distinct()
    node_count = max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(1 / node_count))
    for _ in range(iterations):
        propagated = materialize(_propagate_scores(scores, edges, "source", "target"))
        residual_mass = 1 - damping * propagated.agg(F.sum("score")).scalar()
        scores = propagated.withColumn(
            "score", damping * col("score") + residual_mass / node_count
        )
    return scores


def reach_probability(edges: DataFrame, goal: str, steps: int) -> DataFrame:
    """Compute each node's probability (`node`, `score`) of reaching `goal` within `steps` steps.

    `weight` is an edge's transition probability. Nodes that cannot reach `goal` in that many steps
    are omitted.
    """
    initial_scores = edges.sparkSession.range(1).select(
        lit(goal).alias("node"), lit(1.0).alias("score")
    )
    absorbing_loop = initial_scores.select("node", "node", "score").toDF(
        "source", "target", "weight"
    )
    edges = materialize(
        edges.where(col("source") != goal)
        .select("source", "target", "weight")
        .unionByName(absorbing_loop)
    )
    scores = initial_scores
    for _ in range(steps):
        scores = _propagate_scores(scores, edges, "target", "source")
    return scores


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    return (
        skew_join_aggregate(edges, scores.withColumnRenamed("node", from_col), from_col)
        .groupBy(col(to_col).alias("node"))
        .agg(F.sum(col("score") * col("weight")).alias("score"))
    )


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, given at most one outgoing edge per node.

    Uses pointer jumping: each iteration doubles the distance an edge spans, so a chain of length L
    takes log2(L) iterations. Chains must be acyclic and disjoint.
    """
    visited, edges = start_nodes, materialize(edges)
    while not edges.isEmpty():
        next_nodes = edges.join(visited.toDF("source"), "source", "left_semi").select(
            "target"
        )
        visited = materialize(visited.union(next_nodes))
        two_hop_edges = edges.toDF("source", "via").join(
            edges.toDF("via", "target"), "via"
        )
        edges = materialize(two_hop_edges.drop("via"))
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node in its `component`, ignoring direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node. The
    iteration count is polylogarithmic even for long chains, and the edge count never grows.
    """
    endpoint_cols = "source", "target"
    canonical_edges = materialize(
        edges.where(col("source") != col("target"))
        .select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    return canonical_edges.union(canonical_edges.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if it is smaller."""
    joined = skew_join_aggregate(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(edges, _min_neighbours(edges), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
