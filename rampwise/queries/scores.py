"""Queries for daily rankings and for scores derived from an external forecaster's probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.plans.rankings import StoredRankings, publish_rankings
from rampwise.plans.scoring import publish_risk_scores
from rampwise.queries import extract
from rampwise.reports import estimates, rankings, scores
from rampwise.sources.score_file import (
    LEADING_COLUMNS,
    read_score_file,
    select_score_columns,
    write_score_file,
)
from rampwise.sources.tables import read_raw_tables
from rampwise.storage import materialize, new_scratch_path


def publish_flight_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the score file with all features, then read back its main columns."""
    output_dir = new_scratch_path(spark, "scores")
    score_path = publish_risk_scores(
        read_raw_tables(spark, folder), extract.risks(spark, folder), output_dir
    )
    return select_score_columns(
        read_score_file(spark, score_path),
        "flight_id",
        "difficult",
        "route_ab",
        "pnr_rows",
        "turn_slack",
    )


def publish_daily_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Write a score file, publish ranking reports from it and return each dated flight's daily rank."""
    output_dir = new_scratch_path(spark, "rankings")
    score_path = write_score_file(
        extract.load_scored_flights(spark, folder).select(
            *LEADING_COLUMNS, "flight_id"
        ),
        output_dir,
    )
    return publish_rankings(spark, score_path, output_dir)


def refresh_daily_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rankings as of the start of the latest departure date, then add later scores incrementally."""
    risk_scores = scores.compute_risk_scores(extract.risks(spark, folder)).select(
        "flight_id", "fds", "received_at"
    )
    scored_flights = materialize(
        extract.flights(spark, folder)
        .select("flight_id", "dep_ts")
        .join(risk_scores, "flight_id")
    )
    (latest_date,) = scored_flights.agg(F.max(F.to_date("dep_ts"))).first()
    in_initial_load = F.to_date("received_at") < latest_date

    stored_rankings = StoredRankings(spark, new_scratch_path(spark, "rankings"))
    stored_rankings.add(scored_flights.filter(in_initial_load))
    stored_rankings.add(scored_flights.filter(~in_initial_load))
    return stored_rankings.read()


def daily_top_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten flights with the highest difficulty scores for each day."""
    return rankings.top_flights_per_day(extract.load_scored_flights(spark, folder))


def daily_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights per day, pivoted to one column per difficulty bucket."""
    return rankings.count_daily_buckets(
        rankings.filter_rankable_flights(extract.load_scored_flights(spark, folder))
    )


def bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flights in each difficulty bucket."""
    return scores.flights_per_bucket(extract.load_scored_flights(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of scores with 30 equal-width bins."""
    return scores.build_score_histogram(extract.load_scored_flights(spark, folder))


def fallback_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Derive two fallback labels from scores alone: one by bucket and one by the 80th percentile cutoff."""
    labelled_flights = scores.with_label_from_score(
        extract.load_scored_flights(spark, folder), "difficult_by_score"
    )
    bucket_label = scores.label_from_bucket().alias("difficult_by_bucket")
    return labelled_flights.select(
        "flight_id", "fds", "cutoff", bucket_label, "difficult_by_score"
    )


def score_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC, Brier score, and precision and recall of the High bucket, per month and overall."""
    return scores.monthly_quality(extract.load_scored_flights(spark, folder))


def approx_score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate 50th, 80th and 95th score percentiles, per month and overall."""
    return estimates.score_cutoffs(extract.load_scored_flights(spark, folder))
