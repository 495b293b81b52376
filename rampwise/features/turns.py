"""Turnaround features: planned ground time compared with the median for similar turnarounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.operators.keyed import attach

# Grouping key for comparable turnarounds. Keys are matched with null-safe equality.
TURN_GROUP = ("aircraft_type", "origin", "dep_hour")


def typical_turns(flights: DataFrame) -> DataFrame:
    """Compute ``flights``, ``known_turns`` and the exact median ground time, ``std_turn_minutes``, per turn group.

    Ground times have low cardinality, so even the largest group reduces to a small frequency table.
    """
    time_col = "actual_ground_time_minutes"
    counts = flights.groupBy(*TURN_GROUP, time_col).agg(
        F.count("*").alias("rows"), F.count(time_col).alias("known")
    )
    return counts.groupBy(*TURN_GROUP).agg(
        F.sum("rows").alias("flights"),
        F.sum("known").alias("known_turns"),
        F.percentile(time_col, 0.5, F.col("known")).alias("std_turn_minutes"),
    )


def with_turn_slack(flights: DataFrame, typical: DataFrame) -> DataFrame:
    """Add ``std_turn_minutes`` from ``typical_turns``, and ``turn_slack``, the planned minus the median turn time."""
    joined = attach(
        flights,
        typical.select(*TURN_GROUP, "std_turn_minutes"),
        TURN_GROUP,
        match_nulls=True,
    )
    return joined.withColumn(
        "turn_slack", F.col("planned_turn_minutes") - F.col("std_turn_minutes")
    )
