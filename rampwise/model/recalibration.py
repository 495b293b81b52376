"""Recalibration of an external forecaster's probabilities against the observed rate of difficult flights."""

from functools import partial

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.functions.scores import difficulty_score, score_bucket
from rampwise.model.folds import with_time_folds
from rampwise.model.inputs import DEFAULT_PROBABILITY
from rampwise.operators.isotonic import apply_isotonic, fit_isotonic
from rampwise.operators.keyed import count_labels
from rampwise.session import run_concurrently
from rampwise.storage import materialize


def compute_calibration_curve(predictions: DataFrame) -> DataFrame:
    """Return the flight counts and isotonic regression estimate for each distinct ``probability``."""
    counts = materialize(count_labels(predictions, ["probability"], "difficult"))
    if counts.isEmpty():
        curve = counts.withColumn("calibrated", F.lit(None).cast("double"))
    else:
        curve = apply_isotonic(
            counts, fit_isotonic(counts, "probability"), "probability", "calibrated"
        )
    return curve.withColumnsRenamed(
        {"rows": "flights", "positives": "difficult_flights"}
    )


def fit_calibrators(
    held_out: DataFrame, fold_col: str, probability_col: str
) -> dict[int, IsotonicRegressionModel]:
    """Fit an isotonic regression of ``difficult`` on ``probability_col`` for each non-null fold."""
    counts = materialize(
        count_labels(
            held_out.dropna(subset=fold_col), [fold_col, probability_col], "difficult"
        )
    )
    folds = sorted(
        fold_id for (fold_id,) in counts.select(fold_col).distinct().collect()
    )
    fit_tasks = [
        partial(
            fit_isotonic, counts.filter(F.col(fold_col) == fold_id), probability_col
        )
        for fold_id in folds
    ]
    return dict(zip(folds, run_concurrently(held_out.sparkSession, *fit_tasks)))


def recalibrate_scores(predictions: DataFrame) -> DataFrame:
    """Fit a calibrator per time fold and score each flight by its mean calibrated probability."""
    flights = with_time_folds(
        predictions.select("flight_id", "dep_ts", "probability", "difficult")
    )
    probabilities = []
    for fold, calibrator in fit_calibrators(
        flights, "calibration_fold", "probability"
    ).items():
        flights = apply_isotonic(flights, calibrator, "probability", f"chance_{fold}")
        probabilities.append(F.col(f"chance_{fold}"))
    mean_probability = (
        sum(probabilities) / len(probabilities)
        if probabilities
        else F.lit(DEFAULT_PROBABILITY)
    )
    return (
        flights.select("flight_id", mean_probability.alias("chance"))
        .select("flight_id", difficulty_score(F.col("chance")).alias("calibrated_fds"))
        .withColumn("calibrated_bucket", score_bucket(F.col("calibrated_fds")))
    )
