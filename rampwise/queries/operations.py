"""Queries for aircraft rotations and passenger and bag connections."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.features.airports import find_hub_airports
from rampwise.queries import extract
from rampwise.reports import connections, rotations
from rampwise.sources.standard import (
    DELAYS,
    FLIGHT_FLAGS,
    standardize_aircraft,
    standardize_bag_owners,
    standardize_bags_with_tags,
)
from rampwise.sources.tables import read_table


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hub connections with passenger and bag counts, flagging those missed due to a late arrival."""
    flights = extract.flights(spark, folder)
    bags = standardize_bags_with_tags(read_table(spark, folder, "bags"))
    bag_owners = standardize_bag_owners(read_table(spark, folder, "bag_owners"))
    legs = connections.build_booked_legs(
        flights, extract.bookings(spark, folder), bags, bag_owners, for_connections=True
    )
    return connections.find_hub_connections(legs, find_hub_airports(flights))


def stranding_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late arrivals that caused missed connections, with stranded passenger and bag counts."""
    return connections.missed_connections_by_inbound(missed_connections(spark, folder))


def _load_aircraft_turns(spark: SparkSession, folder: str) -> DataFrame:
    flight_columns = (
        "flight_id",
        "received_at",
        "company_id",
        "flight_number",
        "dest",
        "dep_ts",
        "arr_ts",
    )
    return rotations.build_aircraft_turns(
        extract.load_flights_with_slack(
            spark, folder, *flight_columns, *DELAYS, *FLIGHT_FLAGS
        ),
        standardize_aircraft(read_table(spark, folder, "flight_aircraft")),
        read_table(spark, folder, "airport_time_zones"),
    )


def rotation_delay_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much inbound delay carries over to an aircraft's next departure, by turn slack band."""
    return rotations.compute_delay_carryover(
        _load_aircraft_turns(spark, folder), rotations.slack_band()
    )


def station_delay_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inbound delay carryover per airport, to identify the stations that recover time."""
    return rotations.compute_delay_carryover(
        _load_aircraft_turns(spark, folder), "origin"
    )


def route_block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scheduled and actual gate-to-gate times per route and month, adjusted for time zones."""
    return rotations.compute_block_times(
        extract.flights(spark, folder), read_table(spark, folder, "airport_time_zones")
    )
