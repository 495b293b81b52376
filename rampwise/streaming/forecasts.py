"""Score a stream of incoming flights with a saved forecast model."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rampwise.errors import InputError
from rampwise.features.flights import build_labelled_flights
from rampwise.functions.scores import difficulty_score, score_bucket
from rampwise.model.forecast import (
    fit_forecaster,
    select_timetable_columns,
    with_forecast,
)
from rampwise.storage import materialize, publish_note, read_text_file
from rampwise.streaming.live_table import create_checkpointed_writer

_MODEL_POINTER_FILE = "current-model"
_SCHEMA = "flight_id bigint, difficult int, fds double, fds_bucket string"


@dataclass(frozen=True)
class LiveScores:
    """A folder containing a forecast model and its output scores, one row per flight."""

    spark: SparkSession
    path: str

    def train_once(self, flights_df: DataFrame) -> None:
        """Fit the forecast pipeline on raw flights and save it, unless a saved model already exists."""
        if self._saved_model() is None:
            # Write the pointer file last so that a partially saved model is never loaded.
            name = f"model-{uuid4().hex}"
            fit_forecaster(
                materialize(
                    select_timetable_columns(build_labelled_flights(flights_df))
                )
            ).save(f"{self.path}/{name}")
            publish_note(self.spark, f"{self.path}/{_MODEL_POINTER_FILE}", name)

    def forecaster(self) -> PipelineModel:
        """Load the saved forecast model."""
        name = self._saved_model()
        if name is None:
            raise InputError(f"{self.path} holds no forecaster; train one first")
        return PipelineModel.load(f"{self.path}/{name}")

    def start(
        self, flights_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of raw flights, resuming from the checkpoint if one exists."""
        scores_df = (
            with_forecast(
                select_timetable_columns(build_labelled_flights(flights_df)),
                self.forecaster(),
            )
            .select(
                "flight_id",
                "difficult",
                difficulty_score(F.col("forecast_probability")).alias("fds"),
            )
            .withColumn("fds_bucket", score_bucket(F.col("fds")))
        )
        return create_checkpointed_writer(scores_df, self.path, interval).start(
            f"{self.path}/scores", "parquet"
        )

    def read(self) -> DataFrame:
        """Read the scores from all committed micro-batches."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/scores")

    def _saved_model(self) -> str | None:
        return read_text_file(self.spark, f"{self.path}/{_MODEL_POINTER_FILE}")
