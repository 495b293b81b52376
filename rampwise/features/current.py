"""Flight record deduplication and local-to-UTC timestamp conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY
from rampwise.operators.keyed import attach, drop_null_rows
from rampwise.operators.ordering import first_per_group

DEPARTURE_KEY = (*FLIGHT_KEY, "dep_ts")


def get_latest_flights(flights: DataFrame) -> DataFrame:
    """Keep the last-received record per departure key, dropping null keys and breaking ties by highest ID."""
    valid_flights = drop_null_rows(flights, DEPARTURE_KEY)
    return first_per_group(
        valid_flights, DEPARTURE_KEY, [F.desc("received_at"), F.desc("flight_id")]
    )


def with_utc_times(
    flights: DataFrame, time_zones: DataFrame, airport_col: str, *timestamp_cols: str
) -> DataFrame:
    """Add ``<column>_utc`` for each timestamp local to ``airport_col``; null if the airport has no time zone."""
    offsets = time_zones.select(
        F.col("airport_iata_code").alias(airport_col), "utc_offset_minutes"
    )
    utc_offset = F.make_dt_interval(F.lit(0), F.lit(0), F.col("utc_offset_minutes"))
    utc_cols = {f"{name}_utc": F.col(name) - utc_offset for name in timestamp_cols}
    return (
        attach(flights, offsets, [airport_col])
        .withColumns(utc_cols)
        .drop("utc_offset_minutes")
    )
