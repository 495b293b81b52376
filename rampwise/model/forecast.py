"""Difficulty forecasting from data available before departure: the timetable and prior days' history.

The forecaster is a logistic regression in an MLlib pipeline. Its fit does not depend on how the rows
are partitioned, and it scores both batch and streaming DataFrames without leaving the JVM.
"""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.features.history import PRIOR_RATES, with_prior_history
from rampwise.model.folds import with_held_out
from rampwise.model.inputs import DEFAULT_PROBABILITY, compute_class_balance
from rampwise.operators.keyed import attach
from rampwise.storage import materialize

RIDGE_PENALTY = 0.01
_TURN_BUFFER_SQL = "(scheduled_ground_time_minutes - minimum_turn_minutes)"

# Features are defined as SQL expressions, which are saved with the model. All are bounded, so that a
# single outlier cannot distort the fit. Nulls are imputed as 0.
TIMETABLE_INPUTS = {
    **{
        f"buffer_under_{minutes}": f"{_TURN_BUFFER_SQL} < {minutes}"
        for minutes in (0, 5, 10, 15, 20, 30, 45, 60)
    },
    **{
        f"seats_over_{seats}": f"total_seats > {seats}"
        for seats in (50, 100, 150, 200, 300)
    },
    **{f"weekday_{day}": f"dep_dow = {day}" for day in range(1, 7)},
    "buffer_unknown": f"{_TURN_BUFFER_SQL} IS NULL",
    "morning_bank": "bank_window = 1",
    "evening_bank": "bank_window = 2",
    "at_night": "red_eye",
    "time_of_day": "dep_hour / 24",
    **{
        f"season_{trig_fn}_{harmonic}": f"{trig_fn}(2 * pi() * {harmonic} * dep_month / 12)"
        for trig_fn in ("sin", "cos")
        for harmonic in (1, 2)
    },
}
HISTORY_INPUTS = {
    **{f"{rate}_value": rate for rate in PRIOR_RATES},
    **{f"{rate}_unknown": f"{rate} IS NULL" for rate in PRIOR_RATES},
}


def select_timetable_columns(flights: DataFrame) -> DataFrame:
    """Select the id, label and timetable columns from labelled flights."""
    return flights.select(
        "flight_id",
        "difficult",
        *(
            "origin",
            "dest",
            "dep_date",
            "dep_month",
            "dep_dow",
            "dep_hour",
            "arr_hour",
            "red_eye",
            "bank_window",
        ),
        *("total_seats", "minimum_turn_minutes", "scheduled_ground_time_minutes"),
    )


def fit_forecaster(
    flights: DataFrame, input_exprs: Mapping[str, str] = TIMETABLE_INPUTS
) -> PipelineModel:
    """Fit the pipeline on materialized, labelled flights. The classifier stage is omitted for single-class data."""
    select_list = ", ".join(
        f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
        for name, sql in input_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="input_vector"),
    ]
    if not compute_class_balance(flights).first().single_class:
        classifier = LogisticRegression(
            featuresCol="input_vector",
            labelCol="difficult",
            probabilityCol="class_chances",
            regParam=RIDGE_PENALTY,
        )
        stages.append(classifier.fit(PipelineModel(stages).transform(flights)))
    return PipelineModel(stages)


def with_forecast(flights: DataFrame, forecaster: PipelineModel) -> DataFrame:
    """Add ``forecast_probability`` to a batch or streaming DataFrame of labelled flights."""
    predictions = forecaster.transform(flights)
    has_classifier = "class_chances" in predictions.columns
    probability = (
        vector_to_array("class_chances")[1]
        if has_classifier
        else F.lit(DEFAULT_PROBABILITY)
    )
    return predictions.select(
        *flights.columns, probability.alias("forecast_probability")
    )


def backtest(flights: DataFrame) -> DataFrame:
    """Forecast the flights on the last 20% of departure dates, using a model trained on the earlier dates."""
    dated_flights = materialize(select_timetable_columns(flights)).dropna(
        subset="dep_date"
    )
    date_splits = with_held_out(
        dated_flights.select("dep_date").distinct(), ["dep_date"]
    )
    features = materialize(
        attach(with_prior_history(dated_flights), date_splits, ["dep_date"])
    )
    forecaster = fit_forecaster(
        features.filter(~F.col("held_out")), TIMETABLE_INPUTS | HISTORY_INPUTS
    )
    forecasts = with_forecast(features.filter("held_out"), forecaster)
    return forecasts.select(
        "flight_id", "dep_date", "difficult", "forecast_probability"
    )
