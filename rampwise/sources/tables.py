"""Parquet table I/O and the schemas of the raw extract."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rampwise.session import run_concurrently

_LEG_COLUMN_KINDS = {
    "company_id": "text",
    "flight_number": "text",
    "scheduled_departure_date_local": "date",
    "scheduled_departure_station_code": "text",
    "scheduled_arrival_station_code": "text",
}

# The source columns of each fact table. All are stored as strings; the kind determines how each is parsed.
COLUMN_KINDS = {
    "flights": {
        **_LEG_COLUMN_KINDS,
        "scheduled_departure_datetime_local": "time",
        "scheduled_arrival_datetime_local": "time",
        "actual_departure_datetime_local": "time",
        "actual_arrival_datetime_local": "time",
        "fleet_type": "text",
        "total_seats": "number",
        "minimum_turn_minutes": "number",
        "scheduled_ground_time_minutes": "number",
        "actual_ground_time_minutes": "number",
        "actual_taxi_out_minutes": "number",
        "cancellation_flag": "flag",
        "diversion_flag": "flag",
    },
    "bookings": {
        "record_locator": "text",
        **_LEG_COLUMN_KINDS,
        "pnr_creation_date": "date",
        "total_pax": "number",
        "lap_child_count": "number",
        "is_child": "flag",
        "ssr_wheelchair": "flag",
        "umnr_flag": "flag",
    },
    "bags": {
        "bag_tag_number": "text",
        **_LEG_COLUMN_KINDS,
        "bag_count": "number",
        "transfer_bag_count": "number",
        "checked_bag_count": "number",
        "special_bag_flag": "flag",
    },
}


def _build_string_schema(table: str) -> str:
    return ", ".join(f"{name} string" for name in COLUMN_KINDS[table])


# Streaming sources need explicit schemas, because there may be no files to infer them from yet.
RAW_SCHEMAS = {
    "flights": f"flight_id bigint, {_build_string_schema('flights')}, received_at timestamp_ntz",
    "bookings": f"{_build_string_schema('bookings')}, received_at timestamp_ntz",
    "bags": f"{_build_string_schema('bags')}, received_at timestamp_ntz",
    "flight_risks": "flight_id bigint, probability double, received_at timestamp_ntz",
}


@dataclass(frozen=True)
class RawTables:
    """The four raw input tables used to build the feature table."""

    flights: DataFrame
    bookings: DataFrame
    bags: DataFrame
    airports: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in an extract or output folder: a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that column aliases and missing columns can be detected."""
    return spark.read.parquet(table_path(folder, name))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing one, and return a DataFrame that reads from it."""
    rows.write.parquet(table_path(folder, name), mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read the four inputs of the feature table from a Parquet extract."""
    readers = [
        partial(read_table, spark, folder, table.name) for table in fields(RawTables)
    ]
    return RawTables(*run_concurrently(spark, *readers))
