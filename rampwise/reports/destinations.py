"""Rankings of destinations that are consistently difficult to operate across months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.errors import MissingColumnsError
from rampwise.functions.arithmetic import clip, round_for_comparison
from rampwise.functions.calendar import year_month
from rampwise.functions.parsing import as_date
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.ordering import top_n_rows, with_row_number
from rampwise.reports.scores import label_from_bucket, with_label_from_score

DISPLAYED_DESTINATIONS = 15
# Avoids division by zero in the coefficient of variation when a destination's mean is 0.
VARIATION_EPSILON = 1e-6
# Columns used to derive the departure month, in order of preference.
DEPARTURE_COLUMNS = ("dep_ts", "scheduled_departure_date_local", "dep_date")


def with_fallback_label(scored_flights: DataFrame) -> DataFrame:
    """Add the ``difficult`` column if it is missing, derived from the bucket if available or else the score."""
    if "difficult" in scored_flights.columns:
        return scored_flights
    if "fds_bucket" in scored_flights.columns:
        return scored_flights.withColumn("difficult", label_from_bucket())
    return with_label_from_score(scored_flights, "difficult").drop("cutoff")


def _resolve_departure_column(scored_flights: DataFrame) -> Column:
    dtypes = dict(scored_flights.dtypes)
    for name in DEPARTURE_COLUMNS:
        if name in dtypes:
            return as_date(name) if dtypes[name] == "string" else F.col(name)
    raise MissingColumnsError("scores", ["dep_ts"], scored_flights.columns)


def monthly_difficulty(scored_flights: DataFrame) -> DataFrame:
    """Compute flight count, difficulty rate and mean score per destination (``arr_ap``, nullable) and month."""
    flights_with_month = scored_flights.withColumn(
        "dep_month", year_month(_resolve_departure_column(scored_flights))
    )
    return (
        drop_null_rows(flights_with_month, ["dep_month"])
        .groupBy(F.col("dest").alias("arr_ap"), "dep_month")
        .agg(
            F.count("*").alias("flights"),
            F.avg("difficult").alias("pct_difficult"),
            F.avg("fds").alias("mean_fds"),
        )
    )


def _coefficient_of_variation(column: str) -> Column:
    return F.when(
        F.count("*") > 1,
        F.try_divide(F.stddev_pop(column), F.avg(column) + VARIATION_EPSILON),
    )


def rank_by_consistency(monthly_stats: DataFrame) -> DataFrame:
    """Rank the destinations from ``monthly_difficulty``, weighting each month equally.

    ``consistency_score`` is the mean difficulty rate, penalized by its coefficient of variation.
    """
    destination_stats = monthly_stats.groupBy("arr_ap").agg(
        F.sum("flights").alias("flights"),
        F.avg("mean_fds").alias("mean_fds"),
        F.avg("pct_difficult").alias("pct_difficult"),
        F.count("*").alias("mo_count"),
        _coefficient_of_variation("mean_fds").alias("fds_cv"),
        _coefficient_of_variation("pct_difficult").alias("diff_cv"),
    )
    difficulty_rate = F.zeroifnull("pct_difficult")
    scored_destinations = destination_stats.withColumn(
        "consistency_score",
        difficulty_rate * (1 - clip(F.zeroifnull("diff_cv"), 0.0, 1.0)),
    )
    order_by = [
        round_for_comparison(F.col("consistency_score")).desc(),
        round_for_comparison(difficulty_rate).desc(),
        F.desc("flights"),
        F.asc_nulls_last("arr_ap"),
    ]
    return with_row_number(scored_destinations, [], order_by).select(
        *scored_destinations.columns, F.col("position").cast("int").alias("dest_rank")
    )


def get_top_destinations(ranking: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-ranked destinations from ``rank_by_consistency``."""
    return ranking.filter(F.col("dest_rank") <= top_n)


def top_destinations_for_display(
    ranking: DataFrame, top_n: int = DISPLAYED_DESTINATIONS
) -> DataFrame:
    """Return the top-ranked destinations, with a ``display_order`` by ascending difficulty rate."""
    difficulty_rate = F.col("pct_difficult")
    ordered_df = top_n_rows(
        get_top_destinations(ranking, top_n),
        [round_for_comparison(difficulty_rate), "dest_rank"],
        top_n,
        "display_order",
    )
    return ordered_df.select(
        "dest_rank",
        "arr_ap",
        "consistency_score",
        (100 * difficulty_rate).alias("percent_difficult"),
        "display_order",
    )
