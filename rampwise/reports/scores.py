"""Derive flight scores from probabilities and report on their distribution and predictive quality."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import indicator, sum_or_zero
from rampwise.functions.calendar import year_month
from rampwise.functions.scores import BUCKETS, HIGH, difficulty_score, score_bucket
from rampwise.operators.binning import histogram
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.percentiles import (
    value_distribution,
    percentile,
    value_at_or_above,
)
from rampwise.operators.rank_statistics import rank_distinct_values, roc_area
from rampwise.operators.totals import expand_for_rollup

SCORE_BINS = 30
FALLBACK_PERCENTILE = Fraction(80, 100)
# Lowercase names of the highest difficulty bucket: the current name and the one in legacy score files.
HARDEST_BUCKET_NAMES = ("high", "difficult")


def compute_risk_scores(risks: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN ``probability`` and add ``fds`` and ``fds_bucket``."""
    return (
        risks.filter(F.isnotnull("probability") & ~F.isnan("probability"))
        .withColumn("fds", difficulty_score(F.col("probability")))
        .withColumn("fds_bucket", score_bucket(F.col("fds")))
    )


def join_risk_scores(
    flights: DataFrame, risks: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Score ``risks`` and join ``probability``, ``fds`` and ``fds_bucket`` to flights on ``flight_id``."""
    scores = compute_risk_scores(risks).select(
        "flight_id", "probability", "fds", "fds_bucket"
    )
    return flights.join(scores, "flight_id", "left" if keep_unscored else "inner")


def build_score_histogram(scored: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Build a histogram of ``fds``."""
    return histogram(scored, "fds", bins).withColumnRenamed("rows", "flights")


def bucket_counts() -> list[Column]:
    """Return one flight count aggregate per bucket, aliased to the bucket name."""
    return [
        F.count_if(F.col("fds_bucket") == bucket).alias(bucket) for bucket in BUCKETS
    ]


def flights_per_bucket(scored: DataFrame) -> DataFrame:
    """Count flights per bucket and add the bucket's 1-based ``severity``."""
    return (
        scored.agg(*bucket_counts())
        .unpivot([], list(BUCKETS), "fds_bucket", "flights")
        .withColumn(
            "severity",
            F.array_position(F.lit(list(BUCKETS)), F.col("fds_bucket")).cast("int"),
        )
        .select("fds_bucket", "severity", "flights")
    )


def label_from_bucket() -> Column:
    """Return a proxy label for unknown outcomes: 1 for flights in the highest difficulty bucket."""
    return indicator(F.lower("fds_bucket").isin(*HARDEST_BUCKET_NAMES))


def with_label_from_score(
    scored: DataFrame, label_col: str, quantile: Fraction = FALLBACK_PERCENTILE
) -> DataFrame:
    """Add ``cutoff``, an exact percentile of ``fds``, and a proxy label that is 1 at or above the cutoff."""
    cutoff, label_threshold = (
        value_distribution(scored, [], "fds")
        .agg(percentile(quantile), value_at_or_above(quantile))
        .first()
    )
    return scored.withColumns(
        {
            "cutoff": F.lit(cutoff).cast("double"),
            label_col: indicator(F.col("fds") >= label_threshold),
        }
    )


def monthly_quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, Brier score and high-bucket precision and recall, per month and for ``all`` dated flights."""
    dated_flights = drop_null_rows(
        scored.select(year_month("dep_ts").alias("dep_month"), "fds", "difficult"),
        ["dep_month"],
    )
    score_counts = rank_distinct_values(
        expand_for_rollup(dated_flights, ["dep_month"]),
        ["dep_month"],
        "fds",
        "difficult",
    )

    row_count = F.col("rows")
    positives = F.col("positives")
    probability = F.col("fds") / 100
    squared_errors = (
        positives * (1 - probability) ** 2 + (row_count - positives) * probability**2
    )
    is_high = score_bucket(F.col("fds")) == HIGH
    true_positives = sum_or_zero(F.when(is_high, positives))
    return score_counts.groupBy("dep_month").agg(
        F.sum(row_count).alias("flights"),
        F.sum(positives).alias("difficult_flights"),
        roc_area().alias("roc_area"),
        F.try_divide(F.sum(squared_errors), F.sum(row_count)).alias("brier_score"),
        F.try_divide(true_positives, F.sum(F.when(is_high, row_count))).alias(
            "high_precision"
        ),
        F.try_divide(true_positives, F.sum(positives)).alias("high_recall"),
    )
