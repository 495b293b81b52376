"""Queries that monitor score quality, model input drift and airport disruptions."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.model.inputs import get_input_names
from rampwise.queries import extract
from rampwise.reports.monitoring import (
    disrupted_spells,
    compute_input_drift,
    reliability,
    compute_watch_list_hit_rate,
)
from rampwise.storage import materialize


def score_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean score with observed difficulty rate in 10 score bands to detect miscalibration."""
    return reliability(extract.load_scored_flights(spark, folder))


def watch_list_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly hit rate of the daily top 10 flights and its lift over the overall difficulty rate."""
    return compute_watch_list_hit_rate(extract.load_scored_flights(spark, folder))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model input's drift over the last 28 days to indicate whether retraining is needed."""
    features = extract.features(spark, folder)
    input_columns = get_input_names(features)
    return compute_input_drift(
        materialize(features.select("dep_date", *input_columns)), input_columns
    )


def disruption_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each airport's runs of consecutive days on which at least 30% of departures were difficult."""
    return disrupted_spells(extract.flights(spark, folder))
