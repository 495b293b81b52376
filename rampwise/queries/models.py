"""Queries that prepare training data and train, calibrate, backtest and explain classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.model import explain, recalibration
from rampwise.model.ensemble import DifficultyModel, FoldClassifiers
from rampwise.model.folds import with_time_folds
from rampwise.model.forecast import backtest
from rampwise.model.inputs import compute_class_balance, build_training_table
from rampwise.plans.scoring import train_and_score
from rampwise.queries import extract
from rampwise.sources.csv_reports import write_report
from rampwise.sources.score_file import read_score_file, select_score_columns
from rampwise.sources.tables import read_raw_tables
from rampwise.storage import materialize, new_scratch_path


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's label and 40 numeric model inputs, with nulls filled with 0."""
    return build_training_table(extract.features(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class counts, prior and positive class weight for training."""
    return compute_class_balance(extract.flights(spark, folder))


def time_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's chronological position, calibration fold and number of training folds."""
    return with_time_folds(
        materialize(extract.flights(spark, folder).select("flight_id", "dep_ts"))
    ).drop("dep_ts")


def fold_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted trees per time fold and return raw predictions for the subsequent held-out flights."""
    return FoldClassifiers.train(
        extract.materialize_features(spark, folder)
    ).held_out_predictions()


def train_and_score_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Train and calibrate the difficulty model, then read each flight's score back from the score file."""
    score_file = train_and_score(
        read_raw_tables(spark, folder), new_scratch_path(spark, "training")
    )
    return select_score_columns(
        read_score_file(spark, score_file), "flight_id", "difficult"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Train the fold classifiers, rank their features by importance and flag the top 15."""
    classifiers = FoldClassifiers.train(extract.materialize_features(spark, folder))
    importances = explain.compute_feature_importances(spark, classifiers)
    report = write_report(
        importances, new_scratch_path(spark, "training"), explain.IMPORTANCE_REPORT
    )
    ranked = explain.get_top_features(report, len(classifiers.inputs))
    return ranked.withColumn(
        "in_top_15", F.col("importance_rank") <= explain.TOP_FEATURES
    )


def explain_flight_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each flight's model score into a baseline and per-feature contributions."""
    features = extract.materialize_features(spark, folder)
    return explain.explain_scores(DifficultyModel.train(features), features)


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic calibration curve from external forecast probability to observed difficulty rate."""
    return recalibration.compute_calibration_curve(
        extract.load_scored_flights(spark, folder)
    )


def calibrated_ensemble_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate the external forecast probabilities on four time folds and return scores and buckets."""
    return recalibration.recalibrate_scores(extract.load_scored_flights(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest forecasts on the last 20% of dates, using only data available before each day."""
    return backtest(extract.flights(spark, folder))
