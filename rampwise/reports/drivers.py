"""Difficulty drivers: feature correlations by destination and network-wide, with recommended actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import round_for_comparison
from rampwise.operators.ordering import top_n_per_group, top_n_rows
from rampwise.operators.rank_statistics import rank_distinct_values, spearman
from rampwise.reports.destinations import get_top_destinations

# Features evaluated as potential drivers of difficulty.
CANDIDATE_FEATURES = (
    "turn_slack",
    "dep_delay_rate_roll28",
    "arr_delay_rate_roll28",
    "route_delay_rate_roll28",
    "route_cxl_rate_roll28",
    "taxi_out_delta",
    "arrivals_same_hour",
    "ssr_rate",
    "transfer_checked_ratio",
    "special_bag_ratio",
    "is_peak_season",
    "red_eye",
    "bank_window",
    "dep_hub_flag",
    "arr_hub_flag",
    "type_diff_rate",
    "total_seats",
)
ANALYSED_DESTINATIONS = 20
PRIORITY_DESTINATIONS = 10
DRIVERS_PER_PRIORITY = 3
CORRELATION_COLUMN = "spearman_with_difficult"

# Default recommendations for operators without a custom playbook.
DEFAULT_PLAYBOOK = {
    "turn_slack": "Lengthen the shortest planned turns and have the ground crew at the stand on arrival.",
    "dep_delay_rate_roll28": "Roster an extra dispatcher for the departure hours that have been slipping.",
    "arr_delay_rate_roll28": "Warn the destination early, so that it can rebook tight connections.",
    "route_delay_rate_roll28": "Check whether the route's block time still matches what is flown.",
    "route_cxl_rate_roll28": "Keep a reserve crew within reach of this route.",
    "taxi_out_delta": "Ask the airport what has slowed taxiing, and time pushbacks around it.",
    "arrivals_same_hour": "Retime departures out of the hour in which most aircraft come in.",
    "ssr_rate": "Send assistance numbers ahead and begin boarding those passengers sooner.",
    "transfer_checked_ratio": "Sort connecting bags into their own containers at the origin.",
    "special_bag_ratio": "Reserve hold space and a handler for outsize pieces before loading begins.",
    "is_peak_season": "Hire and train seasonal staff before the busy months start.",
    "red_eye": "Make sure that fuelling, catering and maintenance are reachable at night.",
    "dep_hub_flag": "Let the hub's control centre follow these flights from two hours out.",
    "type_diff_rate": "Go through this type's recent faults with engineering.",
    "total_seats": "Board large cabins through two doors.",
}


def default_playbook(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_PLAYBOOK`` as a DataFrame with ``driver`` and ``advice`` columns."""
    return spark.createDataFrame(
        list(DEFAULT_PLAYBOOK.items()), "driver string, advice string"
    )


def _compute_correlations(flights: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation with ``difficult`` per group and feature, ignoring null feature values."""
    feature_columns = [
        F.col(name) if name in flights.columns else F.lit(None)
        for name in CANDIDATE_FEATURES
    ]
    unpivoted_df = flights.select(
        *group_keys,
        "difficult",
        F.posexplode(F.array(*feature_columns).cast("array<double>")).alias(
            "candidate", "value"
        )
    )
    non_null_df = unpivoted_df.withColumn(
        "value", round_for_comparison(F.col("value"))
    ).filter(F.isnotnull("value"))
    return (
        rank_distinct_values(
            non_null_df, [*group_keys, "candidate"], "value", "difficult"
        )
        .groupBy(*group_keys, "candidate")
        .agg(F.sum("rows").alias("flights"), spearman().alias(CORRELATION_COLUMN))
        .select(
            *group_keys,
            F.get(F.lit(list(CANDIDATE_FEATURES)), "candidate").alias("feature"),
            "flights",
            CORRELATION_COLUMN
        )
    )


def drivers_by_destination(
    scored_flights: DataFrame, ranking: DataFrame, top_n: int = ANALYSED_DESTINATIONS
) -> DataFrame:
    """Correlate each candidate feature with difficulty at the top destinations from ``rank_by_consistency``.

    A feature is omitted for a destination if it is missing, constant or non-null for fewer than three flights.
    """
    top_destinations = F.broadcast(
        get_top_destinations(ranking, top_n).select("arr_ap")
    )
    flights = scored_flights.withColumnRenamed("dest", "arr_ap").join(
        top_destinations, "arr_ap", "left_semi"
    )
    return (
        _compute_correlations(flights, ["arr_ap"])
        .dropna(subset=CORRELATION_COLUMN)
        .drop("flights")
    )


def rank_network_drivers(features: DataFrame) -> DataFrame:
    """Rank all candidate features by absolute correlation with difficulty across all flights."""
    feature_names = features.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CANDIDATE_FEATURES))).alias("feature")
    )
    correlations = feature_names.join(
        _compute_correlations(features, []), "feature", "left"
    ).fillna(0, "flights")
    order_by = [
        round_for_comparison(F.abs(CORRELATION_COLUMN)).desc_nulls_last(),
        "feature",
    ]
    return top_n_rows(correlations, order_by, len(CANDIDATE_FEATURES), "strength_rank")


def build_correlation_matrix(
    drivers: DataFrame, ranking: DataFrame, top_n: int = PRIORITY_DESTINATIONS
) -> DataFrame:
    """Pivot ``drivers_by_destination`` for the top destinations to one column per feature, filling nulls with 0."""
    return (
        drivers.join(get_top_destinations(ranking, top_n), "arr_ap", "left_semi")
        .groupBy("arr_ap")
        .pivot("feature", list(CANDIDATE_FEATURES))
        .max(CORRELATION_COLUMN)
        .fillna(0.0)
    )


def recommend_priority_actions(
    drivers: DataFrame,
    ranking: DataFrame,
    playbook: DataFrame,
    by_strength: bool = False,
) -> DataFrame:
    """Return the top drivers for each priority destination, joined with the playbook's advice.

    Drivers are ranked by signed correlation, or by its absolute value if ``by_strength`` is set.
    ``focus`` lists a destination's drivers. A destination with no drivers gets one row with ``driver_rank`` 0.
    """
    sort_key = round_for_comparison(
        F.abs(CORRELATION_COLUMN) if by_strength else F.col(CORRELATION_COLUMN)
    )
    top_drivers = top_n_per_group(
        drivers,
        ["arr_ap"],
        [sort_key.desc(), "feature"],
        DRIVERS_PER_PRIORITY,
        "driver_rank",
    )
    destination_window = (
        Window.partitionBy("arr_ap")
        .orderBy("driver_rank")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top_drivers = top_drivers.withColumn(
        "focus", F.array_join(F.collect_list("feature").over(destination_window), ", ")
    )
    return (
        get_top_destinations(ranking, PRIORITY_DESTINATIONS)
        .join(top_drivers, "arr_ap", "left")
        .join(playbook.withColumnRenamed("driver", "feature"), "feature", "left")
        .fillna({"driver_rank": 0, "focus": ""})
        .select(
            "dest_rank",
            "arr_ap",
            "driver_rank",
            "feature",
            CORRELATION_COLUMN,
            "advice",
            "focus",
        )
    )
