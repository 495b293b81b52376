"""Queries for partner delivery ingestion and for raw table typing, data quality and key coverage."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.columns import FLIGHT_KEY
from rampwise.features.flights import with_difficulty
from rampwise.features.loads import bag_totals, booking_totals
from rampwise.plans.ingest import extract_cells, ingest
from rampwise.queries import extract
from rampwise.reports.audit import profile_column_quality, compute_key_coverage
from rampwise.sources.deliveries import Deliveries
from rampwise.sources.discovery import select_source_files
from rampwise.sources.standard import (
    DELAYS,
    FLIGHT_FLAGS,
    FLIGHT_MEASURES,
    standardize_airports,
)
from rampwise.sources.tables import COLUMN_KINDS, read_table
from rampwise.storage import new_scratch_path


def _inspect_deliveries(
    spark: SparkSession, folder: str, keep_records: bool = True
) -> Deliveries:
    return Deliveries.inspect(read_table(spark, folder, "csv_files"), keep_records)


def find_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find the flights, bookings and bags files in each delivery folder, or report them as missing or ambiguous."""
    return select_source_files(read_table(spark, folder, "csv_files"))


def read_csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell of each readable delivered CSV file as an untrimmed string."""
    return extract_cells(
        read_table(spark, folder, "csv_files"), new_scratch_path(spark, "cells")
    )


def resolve_header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map canonical column names to the source columns of each delivered file."""
    return _inspect_deliveries(spark, folder, keep_records=False).header_mapping()


def ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivery folders into standardized tables and return each folder's status and row counts."""
    return ingest(
        read_table(spark, folder, "csv_files"), new_scratch_path(spark, "ingest")
    )


def rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return partner feedback for each rejected folder: the reason and the names actually found."""
    return _inspect_deliveries(spark, folder, keep_records=False).rejections()


def delivered_flight_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return delays, planned turnaround time and difficulty label for each flight in an accepted delivery."""
    labelled = with_difficulty(_inspect_deliveries(spark, folder).flights())
    return labelled.select(
        "folder",
        "record_no",
        *FLIGHT_KEY,
        "dep_ts",
        *DELAYS,
        "planned_turn_minutes",
        "difficult"
    )


def delivered_booking_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate passengers and service requests by accepted delivery and flight key."""
    return booking_totals(
        _inspect_deliveries(spark, folder).bookings(), ["folder", *FLIGHT_KEY]
    )


def delivered_bag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bags by accepted delivery and flight key."""
    return bag_totals(
        _inspect_deliveries(spark, folder).bags(), ["folder", *FLIGHT_KEY]
    )


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate airports by IATA code, keeping the first row."""
    airports = standardize_airports(read_table(spark, folder, "airports"))
    return airports.select(
        "airport_iata_code", "iso_country_code", "airport_name", "airport_row"
    )


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return all flights with normalized keys and raw strings parsed into numbers, flags and timestamps."""
    timestamp_columns = ("dep_ts", "arr_ts", "actual_dep_ts", "actual_arr_ts")
    flights = extract.flights(spark, folder)
    return flights.select(
        "flight_id",
        *FLIGHT_KEY,
        "aircraft_type",
        *timestamp_columns,
        *FLIGHT_MEASURES,
        *FLIGHT_FLAGS
    )


def input_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and invalid values in each raw column of flights, bookings and bags."""
    return profile_column_quality(
        {name: read_table(spark, folder, name) for name in COLUMN_KINDS}
    )


def flight_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate departures and join coverage across flights, bookings and bags per flight key."""
    return compute_key_coverage(
        extract.flights(spark, folder),
        extract.bookings(spark, folder),
        extract.bags(spark, folder),
    )
