"""Input feature preparation and class balance statistics for classifier training."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rampwise.columns import quoted
from rampwise.functions.arithmetic import clip

# The id, the label, and the columns from which the label is derived.
EXCLUDED_INPUTS = (
    "flight_id",
    "difficult",
    "actual_departure_delay_minutes",
    "actual_arrival_delay_minutes",
    "cancellation_flag",
    "diversion_flag",
)
# Fallback prediction when no model could be trained.
DEFAULT_PROBABILITY = 0.5
# Keeps the log odds of the prior finite.
PRIOR_EPSILON = 1e-6


def get_input_names(features: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the id and columns that directly leak the label."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in EXCLUDED_INPUTS]


def input_values(columns: Sequence[str]) -> list[Column]:
    """Cast the given columns to double, replacing null and NaN with 0."""
    return [
        F.expr(f"coalesce(nanvl(CAST({name} AS DOUBLE), 0), 0) AS {name}")
        for name in map(quoted, columns)
    ]


def to_input_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of feature vectors to a NumPy matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def build_training_table(
    features: DataFrame, inputs: Sequence[str] | None = None
) -> DataFrame:
    """Select ``flight_id``, ``difficult`` and the zero-imputed inputs, which default to ``get_input_names``."""
    return features.select(
        "flight_id", "difficult", *input_values(inputs or get_input_names(features))
    )


def compute_class_balance(flights: DataFrame) -> DataFrame:
    """Return one row with the class counts, the prior, and the positive class weight that offsets imbalance."""
    positives = F.count_if(F.col("difficult") == 1)
    negatives = F.count_if(F.col("difficult") == 0)
    prior = clip(
        F.try_divide(positives, positives + negatives), PRIOR_EPSILON, 1 - PRIOR_EPSILON
    )
    return flights.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.coalesce(prior, F.lit(DEFAULT_PROBABILITY)).alias("prior_share"),
        F.greatest(F.lit(1.0), negatives / F.greatest(positives, F.lit(1))).alias(
            "positive_weight"
        ),
        (F.least(positives, negatives) == 0).alias("single_class"),
    )
