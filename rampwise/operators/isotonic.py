"""Isotonic regression of a binary label on a single feature."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import clip

# Interpolating towards an infinite value would give NaN, so values are clipped to this magnitude.
_MAX_ABS_VALUE = 1e300


def _with_finite_value(df: DataFrame, value: str) -> DataFrame:
    return df.withColumn("_value", clip(F.col(value), -_MAX_ABS_VALUE, _MAX_ABS_VALUE))


def fit_isotonic(counts: DataFrame, value: str) -> IsotonicRegressionModel:
    """Fit a non-decreasing least-squares regression to the output of ``count_labels``.

    MLlib pools each range partition in parallel and then merges only the resulting steps. Passing
    aggregated counts instead of raw rows prevents a very frequent value from skewing one partition.
    """
    training_df = _with_finite_value(counts, value).withColumn(
        "_share", F.col("positives") / F.col("rows")
    )
    return IsotonicRegression(
        featuresCol="_value", labelCol="_share", weightCol="rows"
    ).fit(training_df)


def apply_isotonic(
    df: DataFrame, model: IsotonicRegressionModel, value: str, output_col: str
) -> DataFrame:
    """Add predictions as ``output_col``, interpolating linearly within the fitted range and clamping outside it."""
    return model.transform(
        _with_finite_value(df, value), {model.predictionCol: output_col}
    ).drop("_value")
