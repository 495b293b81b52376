"""Origin and destination airport features: countries, hubs and congestion."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import indicator, row_count
from rampwise.operators.keyed import attach
from rampwise.operators.percentiles import group_size_distribution, value_at_or_above
from rampwise.storage import materialize

HUB_PERCENTILE = Fraction(95, 100)
# Maps each route endpoint's feature prefix to its airport code column.
ENDPOINT_COLUMNS = {"dep": "origin", "arr": "dest"}


def with_airport_details(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add all standardized airport columns for the origin and destination, prefixed ``dep_`` and ``arr_``.

    Also adds ``intl_flag``, which is 0 only if both country codes are non-null and equal.
    """
    for prefix, airport_col in ENDPOINT_COLUMNS.items():
        column_names = [
            airport_col if name == "airport_iata_code" else f"{prefix}_{name}"
            for name in airports.columns
        ]
        flights = attach(flights, airports.toDF(*column_names), [airport_col])
    is_domestic = F.col("dep_iso_country_code") == F.col("arr_iso_country_code")
    return flights.withColumn("intl_flag", 1 - indicator(is_domestic))


def find_hub_airports(
    flights: DataFrame, quantile: Fraction = HUB_PERCENTILE, weight: str | None = None
) -> DataFrame:
    """Return each ``airport`` whose departure count is at or above the given quantile across all origins.

    For pre-aggregated input, ``weight`` names the column containing each row's flight count.
    """
    by_origin = flights.groupBy(F.col("origin").alias("airport"))
    departure_counts = materialize(
        by_origin.agg(row_count(weight).alias("count"))
    ).dropna()
    (threshold,) = (
        group_size_distribution(departure_counts, "count")
        .agg(value_at_or_above(quantile))
        .first()
    )
    return departure_counts.filter(F.col("count") >= threshold).select("airport")


def with_hub_flags(flights: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add ``dep_hub_flag`` and ``arr_hub_flag``: 1 if the airport is in ``hubs`` (see ``find_hub_airports``)."""
    for prefix, airport_col in ENDPOINT_COLUMNS.items():
        flag = f"{prefix}_hub_flag"
        flights = attach(
            flights, hubs.toDF(airport_col).withColumn(flag, F.lit(1)), [airport_col]
        ).fillna(0, flag)
    return flights


def count_hourly_arrivals(flights: DataFrame) -> DataFrame:
    """Count scheduled arrivals per ``airport``, ``date`` and ``hour`` of day."""
    return (
        flights.groupBy("dest", F.to_date("arr_ts"), "arr_hour")
        .count()
        .toDF("airport", "date", "hour", "arrivals")
    )


def with_congestion(flights: DataFrame, hourly_arrivals: DataFrame) -> DataFrame:
    """Add ``arrivals_same_hour`` from ``count_hourly_arrivals``, joined on origin, departure date and hour."""
    join_keys = ("origin", "dep_date", "dep_hour")
    origin_arrivals = hourly_arrivals.toDF(*join_keys, "arrivals_same_hour")
    return attach(flights, origin_arrivals, join_keys).fillna(0, "arrivals_same_hour")
