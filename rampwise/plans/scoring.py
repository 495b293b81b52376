"""Build the score file from raw tables, using a trained model or externally predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rampwise.features.table import ExtractSettings, build_feature_table
from rampwise.model.boosting import BoostingSettings
from rampwise.model.ensemble import DifficultyModel
from rampwise.model.explain import IMPORTANCE_REPORT, compute_feature_importances
from rampwise.plans.exploration import FEATURE_TABLE, publish_features
from rampwise.reports.scores import compute_risk_scores
from rampwise.sources.csv_reports import write_report
from rampwise.sources.score_file import write_score_file
from rampwise.sources.tables import RawTables, read_table
from rampwise.storage import scratch_scope


def write_model_scores(
    model: DifficultyModel, features_df: DataFrame, output: str
) -> str:
    """Write a model's feature importances and its scores for all flights, and return the score file path."""
    write_report(
        compute_feature_importances(features_df.sparkSession, model),
        output,
        IMPORTANCE_REPORT,
    )
    return write_score_file(model.score(features_df), output)


def train_model(
    raw: RawTables,
    output: str,
    boosting: BoostingSettings = BoostingSettings(),
    settings: ExtractSettings = ExtractSettings(),
    feature_cols: Sequence[str] | None = None,
) -> DifficultyModel:
    """Write the feature table, then train and save a model. ``feature_cols`` defaults to all numeric features."""
    features_df = publish_features(raw, output, settings)
    with scratch_scope(features_df.sparkSession):
        model = DifficultyModel.train(features_df, boosting, feature_cols)
    model.save(features_df.sparkSession, output)
    return model


def train_and_score(
    raw: RawTables,
    output: str,
    boosting: BoostingSettings = BoostingSettings(),
    settings: ExtractSettings = ExtractSettings(),
    feature_cols: Sequence[str] | None = None,
) -> str:
    """Run ``train_model``, write the model's scores for the same flights, and return the score file path."""
    model = train_model(raw, output, boosting, settings, feature_cols)
    return write_model_scores(
        model, read_table(raw.flights.sparkSession, output, FEATURE_TABLE), output
    )


def apply_model(
    model_folder: str,
    raw: RawTables,
    output: str,
    settings: ExtractSettings = ExtractSettings(),
) -> str:
    """Score an extract with a saved model, without retraining, and return the score file path."""
    spark = raw.flights.sparkSession
    model = DifficultyModel.load(spark, model_folder)
    with scratch_scope(spark):
        return write_score_file(model.score(build_feature_table(raw, settings)), output)


def publish_risk_scores(
    raw: RawTables,
    risks_df: DataFrame,
    output: str,
    settings: ExtractSettings = ExtractSettings(),
    compressed: bool = False,
) -> str:
    """Write the score file for flights with a valid probability in ``risks_df`` and return its path."""
    scores_df = compute_risk_scores(risks_df)
    with scratch_scope(risks_df.sparkSession):
        return write_score_file(
            build_feature_table(raw, settings, scores_df), output, compressed
        )
