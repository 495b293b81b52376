"""Monitoring reports: score calibration, watch list performance, feature drift and airport disruptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampwise.features.history import aggregate_daily_counts
from rampwise.functions.arithmetic import round_for_comparison
from rampwise.functions.calendar import year_month
from rampwise.operators.ordering import top_n_per_group, with_running_total
from rampwise.reports.rankings import (
    TOP_FLIGHTS,
    difficulty_sort_order,
    filter_rankable_flights,
)

SCORE_BANDS = 10
DRIFT_BINS = 10
RECENT_DAYS = 28
# Additive smoothing for bin counts. Keeps the stability index finite when a bin is empty in one period.
DRIFT_SMOOTHING = 0.5
# Minimum share of difficult flights and minimum number of departures for a day to count as disrupted.
DISRUPTED_SHARE, DISRUPTED_MIN_FLIGHTS = 0.3, 3


def reliability(scored: DataFrame, bands: int = SCORE_BANDS) -> DataFrame:
    """Compute the mean score and the percentage of difficult flights per equal-width score band.

    The two match for calibrated scores, so ``gap`` shows which bands overestimate or underestimate risk.
    """
    band = F.least(1 + F.floor(F.col("fds") * bands / 100), F.lit(bands)).cast("int")
    return (
        scored.groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("flights"),
            F.avg("fds").alias("mean_fds"),
            (100 * F.avg("difficult")).alias("percent_difficult"),
        )
        .withColumn("gap", F.col("mean_fds") - F.col("percent_difficult"))
    )


def compute_watch_list_hit_rate(
    scored: DataFrame, count: int = TOP_FLIGHTS
) -> DataFrame:
    """Compute monthly precision, lift and recall for the watch list of each day's top-scoring flights.

    ``hit_rate`` is the share of watch list flights that were difficult, ``lift`` is its ratio to the
    overall rate, and ``caught_share`` is the share of all difficult flights that were on the watch list.
    """
    flights = filter_rankable_flights(scored).withColumn(
        "dep_month", year_month("dep_date")
    )
    watch_list = top_n_per_group(
        flights, ["dep_date"], difficulty_sort_order(), count, "rank_in_day"
    )

    def count_by_month(df: DataFrame, total_col: str, difficult_col: str) -> DataFrame:
        return df.groupBy("dep_month").agg(
            F.count("*").alias(total_col), F.sum("difficult").alias(difficult_col)
        )

    hit_rate = F.try_divide("hits", "watched_flights")
    return (
        count_by_month(flights, "flights", "difficult_flights")
        .join(count_by_month(watch_list, "watched_flights", "hits"), "dep_month")
        .withColumn("hit_rate", hit_rate)
        .withColumn(
            "lift", F.try_divide(hit_rate, F.try_divide("difficult_flights", "flights"))
        )
        .withColumn("caught_share", F.try_divide("hits", "difficult_flights"))
    )


def _smoothed_share(count: str) -> Column:
    smoothed = F.col(count) + DRIFT_SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("input"))


def compute_input_drift(
    features: DataFrame,
    feature_cols: Sequence[str],
    days: int = RECENT_DAYS,
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for the last ``days`` days.

    All earlier flights form the baseline. Values are binned by its exact quantiles, with a separate bin
    for nulls. A PSI above about 0.25 indicates significant drift for a model trained on the baseline.
    The PSI is null if the baseline is empty. ``features`` is read twice, so it should be materialized.
    """
    (last_date,) = features.agg(F.max("dep_date")).first()
    is_recent = F.date_diff(F.lit(last_date), "dep_date") < days
    counts = (
        features.dropna(subset="dep_date")
        .select(
            "dep_date",
            F.posexplode(F.array(*feature_cols).cast("array<double>")).alias(
                "input", "value"
            ),
        )
        .groupBy("input", round_for_comparison(F.col("value")).alias("value"))
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
        .withColumn("known", F.isnotnull("value"))
    )
    quantile_bin = F.expr(
        f"least(weight_before * {bins} div greatest(group_weight, 1), {bins - 1})"
    )
    baseline_share = _smoothed_share("earlier")
    recent_share = _smoothed_share("recent")
    return (
        with_running_total(counts, ["input", "known"], ["value"], "earlier")
        .groupBy("input", "known", quantile_bin)
        .agg(F.sum("earlier").alias("earlier"), F.sum("recent").alias("recent"))
        .withColumn(
            "shift",
            (recent_share - baseline_share) * F.ln(recent_share / baseline_share),
        )
        .groupBy(F.get(F.lit(list(feature_cols)), "input").alias("feature"))
        .agg(
            F.sum("earlier").alias("earlier_flights"),
            F.sum("recent").alias("recent_flights"),
            F.when(F.sum("earlier") > 0, F.sum("shift")).alias("stability_index"),
        )
    )


def disrupted_spells(
    flights: DataFrame,
    share: float = DISRUPTED_SHARE,
    min_flights: int = DISRUPTED_MIN_FLIGHTS,
) -> DataFrame:
    """Find streaks of consecutive disrupted days per origin, to distinguish sustained from one-off disruption."""
    departures = F.col("flights")
    disrupted_days = aggregate_daily_counts(flights, ["origin"]).filter(
        (departures >= min_flights) & (F.col("difficult_flights") / departures >= share)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = F.unix_date("dep_date") - F.row_number().over(
        Window.partitionBy("origin").orderBy("dep_date")
    )
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("dep_date").alias("first_date"),
            F.max("dep_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("flights").alias("flights"),
            F.sum("difficult_flights").alias("difficult_flights"),
        )
        .drop("spell")
    )
