"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

To handle skew, each step aggregates the minimum neighbour and joins it back instead of collecting adjacency
lists, so a node with a third of all edges costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.operators.keyed import attach
from rampwise.storage import materialize_with_cleanup, materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("lowest"))
        .toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = attach(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = attach(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return node_stats.filter("links > 1 AND is_high = 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component_id``, the smallest id in its component.

    Root nodes (those with the smallest id) are omitted. Duplicate edges are allowed; self-loops and nulls are ignored.
    """

    def contract_graph() -> DataFrame:
        ordered_edges = edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
        current_edges = materialize(ordered_edges.filter("high > low").distinct())
        while not _has_converged(current_edges):
            current_edges = materialize(_small_star(_large_star(current_edges)))
        return current_edges.toDF("node", "component_id")

    return materialize_with_cleanup(edges.sparkSession, contract_graph)


def add_component_roots(components: DataFrame) -> DataFrame:
    """Add a row for each component's root node to the output of ``connected_components``."""
    return components.union(
        components.select("component_id", "component_id").distinct()
    )
