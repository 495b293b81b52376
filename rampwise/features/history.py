"""Rolling-window features by departure slot, arrival slot and route.

Flights are aggregated to one row per group and departure date before window functions are applied.
The windows include the flight's own date and therefore its outcome, so using them for forecasting
would cause target leakage. ``with_prior_history`` excludes that date.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.operators.keyed import attach, drop_null_rows
from rampwise.operators.rolling import Frame
from rampwise.session import get_parallelism, run_concurrently
from rampwise.storage import materialize

DEPARTURE_SLOT = ("origin", "dep_hour")
ARRIVAL_SLOT = ("dest", "arr_hour")

# Window size in dates for each statistic, and the minimum number of dates required for a non-null result.
RATE_DATES, RATE_MIN_DATES = 28, 7
RECENT_TAXI_DATES, RECENT_TAXI_MIN_DATES = 7, 3
USUAL_TAXI_DATES, USUAL_TAXI_MIN_DATES = 90, 30

PRIOR_RATES = {
    "prior_dep_rate": DEPARTURE_SLOT,
    "prior_arr_rate": ARRIVAL_SLOT,
    "prior_route_rate": ROUTE,
}


def aggregate_daily_counts(
    flights: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``flights``, ``difficult_flights`` and ``extra_aggs`` per group and ``dep_date``, skipping null keys."""
    keys = [*group_cols, "dep_date"]
    return (
        drop_null_rows(flights, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            F.sum("difficult").alias("difficult_flights"),
            *extra_aggs
        )
    )


def _repartition_by_group(series: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition by group, since Spark would use too few tasks for a small series with expensive windows."""
    shuffle_partitions = int(
        series.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return series.repartition(
        max(shuffle_partitions, get_parallelism(series)), *group_cols
    )


def _rolling_rate(numerator_col: str, group_cols: Sequence[str]) -> Column:
    return Frame.last_observed(group_cols, "dep_date", RATE_DATES).share(
        numerator_col, "flights", RATE_MIN_DATES
    )


def build_departure_history(flights: DataFrame) -> DataFrame:
    """Compute the rolling difficulty rate and taxi-out time trend per origin, departure hour and date."""
    series = aggregate_daily_counts(
        flights, DEPARTURE_SLOT, F.avg("actual_taxi_out_minutes").alias("taxi_out_avg")
    )
    recent_window = Frame.last_observed(DEPARTURE_SLOT, "dep_date", RECENT_TAXI_DATES)
    baseline_window = Frame.last_observed(DEPARTURE_SLOT, "dep_date", USUAL_TAXI_DATES)
    return (
        _repartition_by_group(series, DEPARTURE_SLOT)
        .withColumns(
            {
                "dep_delay_rate_roll28": _rolling_rate(
                    "difficult_flights", DEPARTURE_SLOT
                ),
                "taxi_out_roll7": recent_window.mean(
                    "taxi_out_avg", RECENT_TAXI_MIN_DATES
                ),
                "taxi_out_long": baseline_window.median(
                    "taxi_out_avg", USUAL_TAXI_MIN_DATES
                ),
            }
        )
        .withColumn("taxi_out_delta", F.col("taxi_out_roll7") - F.col("taxi_out_long"))
    )


def arrival_history(flights: DataFrame) -> DataFrame:
    """Compute the rolling difficulty rate per destination, arrival hour and departure date."""
    series = _repartition_by_group(
        aggregate_daily_counts(flights, ARRIVAL_SLOT), ARRIVAL_SLOT
    )
    return series.withColumn(
        "arr_delay_rate_roll28", _rolling_rate("difficult_flights", ARRIVAL_SLOT)
    )


def aggregate_daily_route_counts(flights: DataFrame) -> DataFrame:
    """Count total, difficult and cancelled flights per route and date."""
    return aggregate_daily_counts(
        flights, ROUTE, F.sum("cancellation_flag").alias("cancelled_flights")
    )


def with_route_rates(series: DataFrame) -> DataFrame:
    """Add rolling difficulty and cancellation rates to the output of ``aggregate_daily_route_counts``."""
    return series.withColumns(
        {
            "route_delay_rate_roll28": _rolling_rate("difficult_flights", ROUTE),
            "route_cxl_rate_roll28": _rolling_rate("cancelled_flights", ROUTE),
        }
    )


def route_history(flights: DataFrame) -> DataFrame:
    """Compute rolling difficulty and cancellation rates per route and date."""
    return with_route_rates(
        _repartition_by_group(aggregate_daily_route_counts(flights), ROUTE)
    )


def join_daily_series(
    flights: DataFrame, series: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left-join a daily series on ``group_cols`` and departure date. Flights with a null join key get nulls."""
    return attach(flights, series, [*group_cols, "dep_date"])


def with_prior_history(flights: DataFrame) -> DataFrame:
    """Add difficulty rates over the calendar days before each flight's departure date, avoiding target leakage."""

    def compute_rates(name: str, keys: Sequence[str]) -> DataFrame:
        rate = Frame.days_before(keys, "dep_date", RATE_DATES).share(
            "difficult_flights", "flights", RATE_MIN_DATES
        )
        series = _repartition_by_group(aggregate_daily_counts(flights, keys), keys)
        return materialize(series.select(*keys, "dep_date", rate.alias(name)))

    lookups = run_concurrently(
        flights.sparkSession,
        *(partial(compute_rates, *spec) for spec in PRIOR_RATES.items())
    )
    enriched = flights
    for rates, group_cols in zip(lookups, PRIOR_RATES.values()):
        enriched = join_daily_series(enriched, rates, group_cols)
    return enriched
