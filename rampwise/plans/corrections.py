"""Maintain the latest version of each departure by upserting resent and corrected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import require_columns
from rampwise.features.current import DEPARTURE_KEY, get_latest_flights
from rampwise.features.flights import with_difficulty
from rampwise.functions.calendar import year_month
from rampwise.operators.keyed import all_not_null, drop_null_rows
from rampwise.session import run_concurrently
from rampwise.sources.headers import TableLayout
from rampwise.sources.standard import parse_flights
from rampwise.sources.stored_table import StoredTable


def _merge_latest_flights(stored: DataFrame | None, load: DataFrame) -> DataFrame:
    return get_latest_flights(load if stored is None else stored.unionByName(load))


@dataclass(frozen=True)
class DepartureTable:
    """Departures deduplicated by complete flight key and departure time.

    The most recently received record is kept, with ties broken by highest id. This depends only on
    the records themselves, so merges are idempotent and batches may arrive in any order.
    """

    spark: SparkSession
    path: str

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", "month")

    def merge(self, load: DataFrame) -> None:
        """Upsert raw flights, rewriting only affected month partitions. Rows with incomplete keys are quarantined."""
        require_columns("flights", load.columns, "flight_id", "received_at")
        passthrough_cols = ["flight_id", "received_at", F.struct("*").alias("raw")]
        flights_df = with_difficulty(
            parse_flights(load, TableLayout("flights", load.columns), passthrough_cols)
        )
        valid_df = drop_null_rows(flights_df.drop("raw"), DEPARTURE_KEY).withColumn(
            "month", year_month("dep_ts")
        )
        invalid_df = flights_df.filter(~all_not_null(DEPARTURE_KEY)).select(
            "raw.*", year_month("received_at").alias("month")
        )
        run_concurrently(
            self.spark,
            lambda: self._table("current").update(valid_df, _merge_latest_flights),
            lambda: self._table("quarantine").upsert(
                invalid_df, ["flight_id", "received_at"]
            ),
        )

    def read(self) -> DataFrame:
        """Return the current departures with typed columns and difficulty labels."""
        return self._table("current").read().drop("month")

    def quarantined(self) -> DataFrame:
        """Return the raw records that have an incomplete key or no departure time."""
        return self._table("quarantine").read().drop("month")
