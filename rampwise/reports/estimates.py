"""Single-pass approximate aggregations using mergeable sketches that do not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.features.turns import TURN_GROUP
from rampwise.functions.calendar import year_month
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.totals import TOTAL_LABEL, expand_for_rollup

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def _approx_percentiles(
    column: str, prefix: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    """Return an aggregate expression per percentile, accurate to within ``rank_error`` and sharing one sketch."""
    # Use twice the required accuracy to allow for the error introduced by merging partial sketches.
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], int(2 / rank_error)
    )
    return [
        F.get(quantiles, index).alias(f"{prefix}_p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def score_cutoffs(scored_flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate score percentiles for dated flights per month, plus an ``all`` rollup row."""
    dated_scores = drop_null_rows(
        scored_flights.select(year_month("dep_ts").alias("dep_month"), "fds"),
        ["dep_month"],
    )
    return (
        expand_for_rollup(dated_scores, ["dep_month"])
        .groupBy("dep_month")
        .agg(
            F.count("fds").alias("flights"),
            *_approx_percentiles("fds", "fds", (50, 80, 95), rank_error),
        )
    )


def turn_percentiles(flights: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Estimate p50 and p90 of actual ground time per aircraft type, airport and hour."""
    ground_time_column = "actual_ground_time_minutes"
    return flights.groupBy(*TURN_GROUP).agg(
        F.count(ground_time_column).alias("known_turns"),
        *_approx_percentiles(ground_time_column, "turn", (50, 90), rank_error),
    )


def delay_percentiles(flights: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate p50, p90 and p99 of non-null departure delays per route."""
    delay_column = "actual_departure_delay_minutes"
    return (
        drop_null_rows(flights, [*ROUTE, delay_column])
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("known_delays"),
            *_approx_percentiles(delay_column, "delay", (50, 90, 99), rank_error),
        )
    )


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct bookings per destination and month, plus an ``all`` rollup over months."""
    group_keys = ["dest", "dep_month"]
    monthly_sketches = (
        drop_null_rows(
            bookings.withColumn("dep_month", year_month("service_date")),
            [*group_keys, "record_locator"],
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("record_locator", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "dep_month", F.explode(F.array("dep_month", F.lit(TOTAL_LABEL)))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("pnr_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_bookings"),
        )
    )
