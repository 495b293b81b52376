"""Headline metrics on delays, tight turns and bags, for the network and for each station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.features.flights import route_label
from rampwise.functions.arithmetic import round_for_comparison, pearson
from rampwise.functions.calendar import year_month
from rampwise.operators.binning import histogram
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.ordering import top_n_rows
from rampwise.operators.percentiles import MEDIAN, value_distribution, percentile
from rampwise.operators.totals import expand_for_rollup

TIGHT_TURN_MINUTES = 5
TURN_SLACK_BINS = 40
TRANSFER_ROUTES = 10

# Maps each single-row report to its columns from ``compute_headline_metrics``.
HEADLINE_REPORTS = {
    "eda_delay_summary": ("avg_dep_delay_min", "pct_departure_late"),
    "eda_turn_slack_counts": ("turn_slack_lt_0", "turn_slack_le_5", "total_flights"),
    "eda_bag_ratio": ("avg_transfer_to_checked_bag_ratio",),
    "eda_pax_corr": ("corr_pnr_rows_vs_difficult",),
}


def _delay_metrics() -> list[Column]:
    """Return aggregates for mean delay and percent late. The latter's denominator includes null delays."""
    delay = F.col("actual_departure_delay_minutes")
    percent_late = F.try_divide(100.0 * F.count_if(delay > 0), F.count("difficult"))
    return [
        F.avg(delay).alias("avg_dep_delay_min"),
        F.when(F.count(delay) > 0, percent_late).alias("pct_departure_late"),
    ]


def _turn_metrics() -> list[Column]:
    slack = F.col("turn_slack")
    return [
        F.count_if(slack < 0).alias("turn_slack_lt_0"),
        F.count_if(slack <= TIGHT_TURN_MINUTES).alias("turn_slack_le_5"),
    ]


def compute_headline_metrics(features: DataFrame) -> DataFrame:
    """Compute all ``HEADLINE_REPORTS`` metrics as one row, in a single pass over the feature table.

    The bag ratio falls back to the special bag ratio if there is no transfer bag data at all.
    """
    bag_ratio = F.coalesce(F.avg("transfer_checked_ratio"), F.avg("special_bag_ratio"))
    return features.agg(
        *_delay_metrics(),
        *_turn_metrics(),
        F.count("*").alias("total_flights"),
        bag_ratio.alias("avg_transfer_to_checked_bag_ratio"),
        pearson(F.col("pnr_rows"), F.col("difficult")).alias(
            "corr_pnr_rows_vs_difficult"
        ),
    )


def scorecard(flights: DataFrame) -> DataFrame:
    """Aggregate delays, tight turns and scores by origin and month, with ``all`` rollups per origin and overall.

    ``flights`` must be labelled and have ``turn_slack`` and ``fds`` columns, which may be null.
    """
    rollup_cols = ["origin", "dep_month"]
    is_below_minimum = F.col("scheduled_ground_time_minutes") < F.col(
        "minimum_turn_minutes"
    )
    valid_flights = drop_null_rows(
        flights.withColumn("dep_month", year_month("dep_ts")), rollup_cols
    )
    return (
        expand_for_rollup(valid_flights, rollup_cols)
        .groupBy(*rollup_cols)
        .agg(
            F.count("difficult").alias("flights"),
            *_delay_metrics(),
            F.avg("difficult").alias("difficult_share"),
            *_turn_metrics(),
            F.count_if(is_below_minimum).alias("below_minimum_turn"),
            F.avg("fds").alias("mean_fds"),
        )
    )


def build_turn_slack_histogram(
    flights: DataFrame, bins: int = TURN_SLACK_BINS
) -> DataFrame:
    """Build a histogram of ``turn_slack``."""
    return histogram(flights, "turn_slack", bins).withColumnRenamed("rows", "flights")


def transfer_heavy_routes(
    flights: DataFrame, count: int = TRANSFER_ROUTES
) -> DataFrame:
    """Return the top ``count`` routes by median ``transfer_checked_ratio``."""
    medians = (
        value_distribution(flights, ROUTE, "transfer_checked_ratio")
        .groupBy(*ROUTE)
        .agg(F.sum("known").alias("flights"), percentile(MEDIAN).alias("median_ratio"))
        .filter(F.col("flights") > 0)
    )
    top_routes = top_n_rows(
        medians,
        [round_for_comparison(F.col("median_ratio")).desc(), *ROUTE],
        count,
        "route_rank",
    )
    return top_routes.select(
        "route_rank", route_label().alias("route_ab"), "flights", "median_ratio"
    )
