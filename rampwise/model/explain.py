"""Model explainability: global feature importances and per-flight feature contributions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.functions.scores import score_bucket
from rampwise.model.ensemble import DifficultyModel, FoldClassifiers, EnsembleMember
from rampwise.model.inputs import DEFAULT_PROBABILITY, to_input_matrix, input_values
from rampwise.model.trees import sigmoid
from rampwise.operators.ordering import top_n_rows

IMPORTANCE_REPORT = "feature_importance"
TOP_FEATURES = 15
REASONS_PER_FLIGHT = 3


def compute_feature_importances(
    spark: SparkSession, model: DifficultyModel | FoldClassifiers
) -> DataFrame:
    """Return each feature's normalised gain, averaged over forests with at least one split, in descending order."""
    gains = [forest.gains() for forest in model.forests.values()]
    normalised_gains = [gain / gain.sum() for gain in gains if gain.any()] or [
        np.zeros(len(model.inputs))
    ]
    table = pa.table(
        {"feature": model.inputs, "importance_gain": np.mean(normalised_gains, axis=0)}
    )
    return spark.createDataFrame(table).orderBy(F.desc("importance_gain"), "feature")


def get_top_features(importances: DataFrame, n: int = TOP_FEATURES) -> DataFrame:
    """Return the top ``n`` rows from ``compute_feature_importances``, with their ``importance_rank``."""
    return top_n_rows(
        importances, [F.desc("importance_gain"), "feature"], n, "importance_rank"
    )


def _decompose_probabilities(
    members: Sequence[EnsembleMember], input_matrix: np.ndarray
) -> np.ndarray:
    """Return each row's probability, the baseline probability, and each feature's contribution to the difference.

    A forest's contributions are in log odds. They are scaled by the calibration slope between the
    baseline and the row, which is never negative, so they keep their signs and sum exactly to the difference.
    """
    components = np.zeros((len(input_matrix), 2 + input_matrix.shape[1]))
    if not members:
        components[:, :2] = DEFAULT_PROBABILITY
    for member in members:
        base_logit, contributions = member.forest.attribute(input_matrix)
        delta = contributions.sum(axis=1)
        baseline = member.calibrated(sigmoid(base_logit))
        probability = member.calibrated(sigmoid(base_logit + delta))
        slope = np.divide(
            probability - baseline, delta, out=np.zeros_like(delta), where=delta != 0
        )
        components += np.column_stack(
            [
                probability,
                np.full_like(probability, baseline),
                contributions * slope[:, None],
            ]
        )
    return components / max(1, len(members))


def _top_contributor_indices(
    contributions: np.ndarray, inputs: Sequence[str]
) -> np.ndarray:
    """Return the indices of each row's top positive contributors, padded with -1. Ties break by descending name."""
    name_order = np.argsort(inputs)[::-1]
    row_indices = np.arange(len(contributions))
    remaining = contributions.take(name_order, axis=1)
    top_indices = []
    for _ in range(REASONS_PER_FLIGHT):
        max_indices = remaining.argmax(axis=1)
        top_indices.append(
            np.where(
                remaining[row_indices, max_indices] > 0, name_order[max_indices], -1
            )
        )
        remaining[row_indices, max_indices] = 0
    return np.column_stack(top_indices)


def explain_scores(model: DifficultyModel, features: DataFrame) -> DataFrame:
    """Decompose each flight's ``fds`` into ``baseline_fds`` and one ``<input>_points`` column per feature.

    ``main_reasons`` lists the features with the largest positive contributions, in descending order.
    """
    members = list(model.members.values())
    inputs = model.inputs

    @F.arrow_udf("array<double>")
    def decompose_scores(vectors: pa.Array) -> pa.Array:
        components = 100 * _decompose_probabilities(members, to_input_matrix(vectors))
        components = np.hstack(
            [components, _top_contributor_indices(components[:, 2:], inputs)]
        )
        return pa.FixedSizeListArray.from_arrays(
            components.ravel(), components.shape[1]
        ).cast(pa.list_(pa.float64()))

    score_cols = ["fds", "baseline_fds", *(f"{name}_points" for name in model.inputs)]
    reason_indices = (
        F.get("parts", len(score_cols) + rank).cast("int")
        for rank in range(REASONS_PER_FLIGHT)
    )
    reasons = [F.get(F.lit(inputs), reason_index) for reason_index in reason_indices]
    return (
        features.select(
            "flight_id",
            decompose_scores(F.array(*input_values(model.inputs))).alias("parts"),
        )
        .select(
            "*",
            *(
                F.get("parts", index).alias(name)
                for index, name in enumerate(score_cols)
            ),
        )
        .select(
            "flight_id",
            "fds",
            score_bucket(F.col("fds")).alias("fds_bucket"),
            F.concat_ws(", ", *reasons).alias("main_reasons"),
            *score_cols[1:],
        )
    )
