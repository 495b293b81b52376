"""Iterative graph algorithms: shortest paths and fixed-point value propagation."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.operators.keyed import attach
from rampwise.storage import materialize_with_cleanup, materialize

TOLERANCE = 1e-12
_STEPS_PER_CHECKPOINT = 8


def multi_source_bfs(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from every ``node`` in ``start_nodes`` at once, until the frontier is empty.

    Returns each reachable ``node`` with its minimum ``hops`` and nearest ``start``, taking the smallest on ties.
    ``edges`` has ``source`` and ``target`` columns. It is read once per hop, so it should be materialized.
    """
    visited = materialize(
        start_nodes.select("node", F.lit(0).alias("hops"), F.col("node").alias("start"))
    )
    for hops in count():
        frontier = visited.filter(F.col("hops") == hops)
        if frontier.isEmpty():
            return visited
        next_frontier = (
            edges.join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.min("start").alias("start"))
            .join(visited, "node", "left_anti")
        )
        visited = materialize(
            visited.unionByName(next_frontier.withColumn("hops", F.lit(hops + 1)))
        )


def solve_fixed_point(
    terms: DataFrame, group_col: str, contraction: float
) -> DataFrame:
    """Solve one linear system per group by fixed-point iteration. The ``value`` of a ``node`` is the sum of its terms.

    A term is ``factor`` times the value of the ``source`` node. Each node also has exactly one constant
    term, with a null source. Its other factors must sum to at most ``contraction``, which is below 1 and
    determines the iterations needed to reach ``TOLERANCE``. Each iteration is one join and one aggregation.
    """

    def iterate() -> DataFrame:
        materialized_terms = materialize(
            terms.select(group_col, "node", "source", "factor")
        )
        values = materialized_terms.filter(F.isnull("source")).select(
            group_col, "node", F.col("factor").alias("value")
        )
        for step in range(1, math.ceil(math.log(TOLERANCE, contraction))):
            values = (
                attach(
                    materialized_terms,
                    values.withColumnRenamed("node", "source"),
                    [group_col, "source"],
                )
                .groupBy(group_col, "node")
                .agg(
                    F.sum(F.col("factor") * F.coalesce("value", F.lit(1.0))).alias(
                        "value"
                    )
                )
            )
            if step % _STEPS_PER_CHECKPOINT == 0:
                values = materialize(values)
        return values

    return materialize_with_cleanup(terms.sparkSession, iterate)
