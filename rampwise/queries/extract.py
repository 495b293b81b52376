"""Load the tables of a Parquet extract as the base DataFrames used by the queries."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.features.flights import build_labelled_flights
from rampwise.features.loads import booking_totals, with_loads
from rampwise.features.table import build_feature_table
from rampwise.features.turns import TURN_GROUP, typical_turns, with_turn_slack
from rampwise.reports.scores import join_risk_scores
from rampwise.sources.standard import standardize_bags, standardize_bookings
from rampwise.sources.tables import read_raw_tables, read_table
from rampwise.storage import materialize_with_cleanup, materialize


def flights(spark: SparkSession, folder: str) -> DataFrame:
    """Load standardized flights with the difficulty label and schedule features."""
    return build_labelled_flights(read_table(spark, folder, "flights"))


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Load and standardize the bookings table."""
    return standardize_bookings(read_table(spark, folder, "bookings"))


def bags(spark: SparkSession, folder: str) -> DataFrame:
    """Load and standardize the bags table."""
    return standardize_bags(read_table(spark, folder, "bags"))


def risks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the external forecast probabilities."""
    return read_table(spark, folder, "flight_risks")


def load_scored_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Load flights that have a valid probability, with their score and bucket."""
    return join_risk_scores(flights(spark, folder), risks(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the raw tables."""
    return build_feature_table(read_raw_tables(spark, folder))


def materialize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table and materialize it for reuse."""
    return materialize_with_cleanup(spark, lambda: features(spark, folder))


def load_flights_with_slack(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Load the given flight columns along with the turnaround features."""
    required_columns = [
        *TURN_GROUP,
        "actual_ground_time_minutes",
        "planned_turn_minutes",
    ]
    turns = materialize(flights(spark, folder).select(*required_columns, *columns))
    return with_turn_slack(turns, materialize(typical_turns(turns)))


def materialize_booked_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each flight's label, booking count and special service request rate for reuse."""
    flights_with_loads = with_loads(
        flights(spark, folder), booking_totals(bookings(spark, folder))
    )
    return materialize(
        flights_with_loads.select("flight_id", "pnr_rows", "ssr_rate", "difficult")
    )
