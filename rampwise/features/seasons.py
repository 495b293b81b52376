"""Seasonal features by calendar month, aggregated across years.

For pre-aggregated input, ``weight`` names the column containing each row's flight count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import indicator, row_count, weighted_mean
from rampwise.operators.keyed import attach

PEAK_MONTHS = 4
TYPE_MONTH = ("aircraft_type", "dep_month")


def peak_months(
    flights: DataFrame, count: int = PEAK_MONTHS, weight: str | None = None
) -> list[int]:
    """Return the top ``count`` months by number of departures, breaking ties by earliest month."""
    departure_count = F.when(F.isnotnull("dep_month"), row_count(weight))
    monthly_counts = flights.groupBy("dep_month").agg(
        departure_count.alias("dated_flights")
    )
    ranked_months = monthly_counts.filter(F.col("dated_flights") > 0).orderBy(
        F.desc("dated_flights"), "dep_month"
    )
    return [row.dep_month for row in ranked_months.take(count)]


def with_peak_season(flights: DataFrame, peaks: Sequence[int]) -> DataFrame:
    """Add ``is_peak_season``: 1 if the departure month is in ``peaks`` (see ``peak_months``)."""
    return flights.withColumn(
        "is_peak_season", indicator(F.col("dep_month").isin(*peaks))
    )


def type_rates(flights: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the fraction of difficult flights per aircraft type and month."""
    return flights.groupBy(*TYPE_MONTH).agg(
        weighted_mean("difficult", weight).alias("type_diff_rate")
    )


def with_type_rate(flights: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``type_diff_rate`` from ``type_rates``; null if the aircraft type or month is null."""
    return attach(flights, rates, TYPE_MONTH)
