"""Queries for destination difficulty rankings and difficulty drivers."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.plans.insights import publish_insights
from rampwise.plans.scoring import publish_risk_scores
from rampwise.queries import extract
from rampwise.reports import destinations, drivers
from rampwise.reports.scores import join_risk_scores
from rampwise.session import run_concurrently
from rampwise.sources.tables import read_raw_tables, read_table
from rampwise.storage import materialize_with_cleanup, new_scratch_path


def destination_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flight count, difficulty rate and mean score by destination and calendar month."""
    return destinations.monthly_difficulty(extract.load_scored_flights(spark, folder))


def destination_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all destinations by how consistently difficult they are across months."""
    return destinations.rank_by_consistency(destination_monthly(spark, folder))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most consistently difficult destinations, ordered for display by difficulty rate."""
    return destinations.top_destinations_for_display(
        destination_consistency(spark, folder)
    )


def _compute_drivers_and_ranking(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    features, ranking = run_concurrently(
        spark,
        lambda: extract.features(spark, folder),
        lambda: destination_consistency(spark, folder),
    )
    return (
        drivers.drivers_by_destination(
            join_risk_scores(features, extract.risks(spark, folder)), ranking
        ),
        ranking,
    )


def destination_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate feature's Spearman correlation with difficulty for the top 20 destinations."""
    return materialize_with_cleanup(
        spark, lambda: _compute_drivers_and_ranking(spark, folder)[0]
    )


def driver_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the driver correlations for the top 10 destinations to one column per feature."""
    return materialize_with_cleanup(
        spark,
        lambda: drivers.build_correlation_matrix(
            *_compute_drivers_and_ranking(spark, folder)
        ),
    )


def network_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank candidate features by absolute Spearman correlation with difficulty across all flights."""
    return materialize_with_cleanup(
        spark, lambda: drivers.rank_network_drivers(extract.features(spark, folder))
    )


def publish_destination_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Write a score file and its insight reports, and return recommended actions for the top 10 destinations."""
    output_path = new_scratch_path(spark, "insights")
    score_file = publish_risk_scores(
        read_raw_tables(spark, folder), extract.risks(spark, folder), output_path
    )
    return publish_insights(
        spark, score_file, output_path, read_table(spark, folder, "driver_playbook")
    )
