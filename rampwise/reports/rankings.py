"""Daily flight rankings by descending difficulty score. Flights without a departure date are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY, PUBLISHED_NAMES
from rampwise.functions.scores import BUCKETS
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.ordering import sort_with_row_number, top_n_per_group
from rampwise.reports.scores import bucket_counts

TOP_FLIGHTS = 10
_DETAIL_COLUMNS = (*FLIGHT_KEY, "fds", "fds_bucket", "flight_id")


def difficulty_sort_order() -> list[Column]:
    """Return the ranking sort order: score descending, with ties broken by earlier departure, then lower ID."""
    return [F.desc("fds"), F.asc("dep_ts"), F.asc("flight_id")]


def filter_rankable_flights(scored: DataFrame) -> DataFrame:
    """Keep flights that have a score and a departure time, and add ``dep_date``."""
    return drop_null_rows(
        scored.withColumn("dep_date", F.to_date("dep_ts")), ["dep_date", "fds"]
    )


def with_rank_in_day(flights: DataFrame) -> DataFrame:
    """Sort rankable flights by date and add ``rank_in_day``. High-volume days are ranked across multiple tasks."""
    ranked = sort_with_row_number(flights, ["dep_date"], difficulty_sort_order())
    return ranked.withColumn("rank_in_day", F.col("position").cast("int")).drop(
        "position", "group_size"
    )


def _select_published_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "dep_date", "rank_in_day", *_DETAIL_COLUMNS
    ).withColumnsRenamed(PUBLISHED_NAMES)


def daily_rankings(scored: DataFrame) -> DataFrame:
    """Rank flights within each day and return them sorted by date and rank. ``scored`` is read once."""
    return _select_published_columns(
        with_rank_in_day(
            filter_rankable_flights(scored.select("dep_ts", *_DETAIL_COLUMNS))
        )
    )


def top_flights_per_day(scored: DataFrame, count: int = TOP_FLIGHTS) -> DataFrame:
    """Return the top ``count`` flights per day without a full sort."""
    return _select_published_columns(
        top_n_per_group(
            filter_rankable_flights(scored),
            ["dep_date"],
            difficulty_sort_order(),
            count,
            "rank_in_day",
        )
    )


def count_daily_buckets(flights: DataFrame) -> DataFrame:
    """Count rankable or ranked flights per day, with one column per bucket in alphabetical order."""
    return (
        flights.groupBy("dep_date")
        .agg(*bucket_counts())
        .select("dep_date", *sorted(BUCKETS))
    )
