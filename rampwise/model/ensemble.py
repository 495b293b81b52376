"""Flight difficulty model: an ensemble of gradient-boosted classifiers, each calibrated on later, held-out flights.

By default the score is retrospective, because its features include actual ground times and rates that
cover the flight's own day. For a score that is available before departure, see ``forecast``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.columns import quoted
from rampwise.errors import require_columns
from rampwise.functions.scores import difficulty_score, score_bucket
from rampwise.model.boosting import BoostingSettings, fit_forests
from rampwise.model.folds import explode_training_folds, with_fold_assignments
from rampwise.model.inputs import (
    DEFAULT_PROBABILITY,
    to_input_matrix,
    get_input_names,
    input_values,
    compute_class_balance,
)
from rampwise.model.recalibration import fit_calibrators
from rampwise.model.trees import FOREST_FIELDS, Forest
from rampwise.session import in_new_method
from rampwise.sources.tables import read_table, table_path, write_table
from rampwise.storage import require_complete

MODEL_TABLE = "model"
_MODEL_SCHEMA = f"""inputs array<string>, members array<struct<
    fold int, {FOREST_FIELDS}, knots array<double>, chances array<double>
>>"""


@dataclass(frozen=True)
class FoldClassifiers:
    """Uncalibrated classifiers keyed by fold, along with the flights and their fold assignments."""

    inputs: list[str]
    forests: Mapping[int, Forest]
    flights: DataFrame

    @classmethod
    def train(
        cls,
        features: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        inputs: Sequence[str] | None = None,
    ) -> "FoldClassifiers":
        """Train on a materialized feature table, upweighting difficult flights to balance the classes."""
        inputs = list(inputs or get_input_names(features))
        require_columns("features", get_input_names(features), *inputs)
        balance = compute_class_balance(features).first()
        flights = with_fold_assignments(
            features.select("flight_id", "dep_ts", "difficult", *map(quoted, inputs))
        )
        flights = in_new_method(flights).withColumns(
            dict(zip(inputs, input_values(inputs)))
        )
        forests = fit_forests(
            explode_training_folds(flights),
            inputs,
            balance.prior_share,
            balance.positive_weight,
            settings,
        )
        return cls(inputs, forests, flights)

    def held_out_predictions(self) -> DataFrame:
        """Predict ``raw_probability`` for each fold's held-out calibration set."""
        forests = self.forests

        @F.arrow_udf("double")
        def predict(folds: pa.Array, vectors: pa.Array) -> pa.Array:
            fold_ids = folds.to_numpy()
            input_matrix = to_input_matrix(vectors)
            probabilities = np.empty(len(input_matrix))
            for fold in np.unique(fold_ids):
                probabilities[fold_ids == fold] = forests[fold].probability(
                    input_matrix[fold_ids == fold]
                )
            return pa.array(probabilities)

        held_out = self.flights.withColumnRenamed("calibration_fold", "fold").filter(
            F.col("fold").isin(*forests)
        )
        return held_out.select(
            "flight_id",
            "fold",
            "difficult",
            predict("fold", F.array(*self.inputs)).alias("raw_probability"),
        )

    def calibrate(self) -> "DifficultyModel":
        """Fit an isotonic calibrator on each fold's held-out predictions."""
        calibrators = fit_calibrators(
            self.held_out_predictions(), "fold", "raw_probability"
        )
        members = {
            fold: EnsembleMember(
                self.forests[fold],
                calibrator.boundaries.toArray(),
                calibrator.predictions.toArray(),
            )
            for fold, calibrator in calibrators.items()
        }
        return DifficultyModel(self.inputs, members)


@dataclass(frozen=True)
class EnsembleMember:
    """One fold's forest and its mapping from raw probabilities (``knots``) to calibrated ones (``chances``)."""

    forest: Forest
    knots: np.ndarray
    chances: np.ndarray

    def calibrated(self, raw_probability: np.ndarray) -> np.ndarray:
        """Calibrate by linear interpolation between the knots, clamping inputs outside their range."""
        return np.interp(raw_probability, self.knots, self.chances)


@dataclass(frozen=True)
class DifficultyModel:
    """Ensemble that averages calibrated probabilities. Predicts 0.5 if empty, e.g. after single-class training."""

    inputs: list[str]
    members: Mapping[int, EnsembleMember]

    @classmethod
    def train(
        cls,
        features: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        inputs: Sequence[str] | None = None,
    ) -> "DifficultyModel":
        """Train and calibrate on a materialized feature table, using all numeric features by default."""
        return FoldClassifiers.train(features, settings, inputs).calibrate()

    @property
    def forests(self) -> dict[int, Forest]:
        """The members' uncalibrated classifiers, keyed by fold."""
        return {fold: member.forest for fold, member in self.members.items()}

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``fds`` and ``fds_bucket`` to a batch or streaming DataFrame that has the model's input columns."""
        require_columns("features", features.columns, *self.inputs)
        members = list(self.members.values())

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            input_matrix = to_input_matrix(vectors)
            probabilities = [
                member.calibrated(member.forest.probability(input_matrix))
                for member in members
            ]
            return pa.array(sum(probabilities) / len(probabilities))

        probability = (
            predict_probability(F.array(*input_values(self.inputs)))
            if members
            else F.lit(DEFAULT_PROBABILITY)
        )
        return (
            features.withColumn("fds", probability)
            .withColumn("fds", difficulty_score(F.col("fds")))
            .withColumn("fds_bucket", score_bucket(F.col("fds")))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``MODEL_TABLE`` in the output folder, overwriting any existing model."""
        member_rows = [
            {
                "fold": fold,
                **member.forest.as_fields(),
                "knots": member.knots.tolist(),
                "chances": member.chances.tolist(),
            }
            for fold, member in self.members.items()
        ]
        write_table(
            spark.createDataFrame([(self.inputs, member_rows)], _MODEL_SCHEMA),
            folder,
            MODEL_TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DifficultyModel":
        """Load a model written by ``save``, checking that the write completed."""
        require_complete(spark, table_path(folder, MODEL_TABLE))
        (model_row,) = read_table(spark, folder, MODEL_TABLE).collect()
        members = {
            row.fold: EnsembleMember(
                Forest.from_fields(row), np.array(row.knots), np.array(row.chances)
            )
            for row in model_row.members
        }
        return cls(model_row.inputs, members)
