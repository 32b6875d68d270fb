"""Join-based graph algorithms that converge in a logarithmic number of iterations.

Edges are materialised to Parquet between iterations. A checkpoint would retain the optimiser's
size estimate, which every join multiplies until the number is so large it takes hours to compute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import checkpoint_rows, materialise_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected ``edges`` (columns ``a`` and ``b``).

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node
    to the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor regardless of topology, and high-degree nodes are only aggregated or joined.
    """
    mappings = []
    remaining = materialise_to_parquet(_normalise_edges(edges), "edges")
    while not remaining.isEmpty():
        mappings.append(
            checkpoint_rows(_lowest_neighbours(remaining, seed=len(mappings)))
        )
        contracted = _relabel(_relabel(remaining, "a", mappings[-1]), "b", mappings[-1])
        remaining = materialise_to_parquet(_normalise_edges(contracted), "edges")
    if not mappings:
        return remaining.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components.select("node", "component")


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them, using pointer jumping.

    ``start_nodes`` has a ``node`` column. ``edges`` has ``node`` and ``next``, and must be acyclic
    with at most one row per node. Each iteration doubles the distance an edge spans and prunes
    edges from nodes that are unvisited and have no incoming edge, as no path can use them any more.
    """
    visited = checkpoint_rows(start_nodes.select("node"))
    edges = checkpoint_rows(edges)
    while not edges.isEmpty():
        frontier = edges.join(visited, "node", "left_semi").select(
            F.col("next").alias("node")
        )
        visited = checkpoint_rows(visited.union(frontier).distinct())
        candidates = visited.union(edges.select("next")).distinct()
        first_hops = edges.join(candidates, "node", "left_semi").withColumnRenamed(
            "next", "stop"
        )
        second_hops = edges.withColumnRenamed("node", "stop")
        two_hop_edges = skew_join(first_hops, second_hops, ["stop"]).drop("stop")
        edges = materialise_to_parquet(two_hop_edges, "links")
    return visited


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node):
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        skew_join(df, labels, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
