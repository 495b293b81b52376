"""Queries for the full feature table and for individual feature groups."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.features import airports, history, loads, seasons, turns
from rampwise.features.remarks import count_special_requests
from rampwise.plans.exploration import publish_features
from rampwise.queries import extract
from rampwise.sources.standard import DELAYS, standardize_airports
from rampwise.sources.tables import read_raw_tables, read_table
from rampwise.storage import materialize, new_scratch_path


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled feature table, one row per flight, and read it back."""
    return publish_features(
        read_raw_tables(spark, folder), new_scratch_path(spark, "features")
    )


def flight_delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's departure delay, arrival delay and difficulty label."""
    return extract.flights(spark, folder).select("flight_id", *DELAYS, "difficult")


def schedule_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's calendar features, red-eye flag, bank window and route label."""
    calendar_columns = (
        "dep_date",
        "dep_hour",
        "dep_dow",
        "dep_month",
        "arr_hour",
        "arr_dow",
        "arr_month",
    )
    return extract.flights(spark, folder).select(
        "flight_id", *calendar_columns, "red_eye", "bank_window", "route_ab"
    )


def peak_season_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag flights that depart in one of the four busiest months of the year."""
    flights = extract.flights(spark, folder)
    flagged = seasons.with_peak_season(flights, seasons.peak_months(flights))
    return flagged.select("flight_id", "dep_month", "is_peak_season")


def type_difficulty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the difficulty rate for each flight's aircraft type and month of the year."""
    flights = extract.flights(spark, folder)
    flights_with_rates = seasons.with_type_rate(
        flights, materialize(seasons.type_rates(flights))
    )
    return flights_with_rates.select(
        "flight_id", "aircraft_type", "dep_month", "type_diff_rate"
    )


def booking_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate passengers, children and service requests by flight key across all dates."""
    return loads.booking_totals(extract.bookings(spark, folder))


def bag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bags by flight key across all dates, including special and transfer bag ratios."""
    return loads.bag_totals(extract.bags(spark, folder))


def flight_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Join booking and bag totals to each flight on the flight key."""
    totals = loads.aggregate_load_totals(
        extract.bookings(spark, folder), extract.bags(spark, folder)
    )
    joined = loads.with_loads(extract.flights(spark, folder), totals)
    return joined.select("flight_id", *loads.BOOKING_TOTALS, *loads.BAG_TOTALS)


def dated_flight_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return seats, passengers, bags and load factor for each flight's key and service date."""
    flights = materialize(
        extract.flights(spark, folder).select(
            "flight_id", *loads.DATED_FLIGHT_KEY, "total_seats"
        )
    )
    joined = loads.with_daily_loads(
        flights, extract.bookings(spark, folder), extract.bags(spark, folder)
    )
    return joined.drop(*loads.DATED_FLIGHT_KEY, "total_seats")


def remark_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings with wheelchair or unaccompanied minor remarks per flight key."""
    return count_special_requests(
        extract.bookings(spark, folder), read_table(spark, folder, "booking_remarks")
    )


def typical_turn_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median actual ground time by aircraft type, origin and departure hour."""
    return turns.typical_turns(extract.flights(spark, folder))


def flight_turn_slack(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each flight's turnaround slack: planned ground time minus the median for its turn group."""
    flights = extract.load_flights_with_slack(spark, folder, "flight_id")
    return flights.select(
        "flight_id", "planned_turn_minutes", "std_turn_minutes", "turn_slack"
    )


def international_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's airport countries, names and international flag (also set if a country is unknown)."""
    airport_details = standardize_airports(read_table(spark, folder, "airports"))
    return airports.with_airport_details(
        extract.flights(spark, folder), airport_details
    ).select(
        "flight_id",
        "dep_iso_country_code",
        "dep_airport_name",
        "arr_iso_country_code",
        "arr_airport_name",
        "intl_flag",
    )


def hub_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag flights whose origin or destination is among the busiest 5% of airports."""
    flights = extract.flights(spark, folder)
    flagged = airports.with_hub_flags(flights, airports.find_hub_airports(flights))
    return flagged.select("flight_id", "dep_hub_flag", "arr_hub_flag")


def same_hour_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Count scheduled arrivals at each flight's origin during its departure hour."""
    flights = extract.flights(spark, folder)
    flights_with_congestion = airports.with_congestion(
        flights, airports.count_hourly_arrivals(flights)
    )
    return flights_with_congestion.select("flight_id", "arrivals_same_hour")


def rolling_departure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling difficulty rate by origin and departure hour over the last 28 operating dates."""
    return history.build_departure_history(extract.flights(spark, folder)).select(
        *history.DEPARTURE_SLOT,
        "dep_date",
        "flights",
        "difficult_flights",
        "dep_delay_rate_roll28"
    )


def rolling_arrival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling difficulty rate by destination and arrival hour over the last 28 operating dates."""
    return history.arrival_history(extract.flights(spark, folder))


def rolling_route_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling difficulty and cancellation rates by route over the last 28 operating dates."""
    return history.route_history(extract.flights(spark, folder))


def taxi_out_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recent taxi-out times with their long-run median by origin, hour and date."""
    return history.build_departure_history(extract.flights(spark, folder)).select(
        *history.DEPARTURE_SLOT,
        "dep_date",
        "taxi_out_avg",
        "taxi_out_roll7",
        "taxi_out_long",
        "taxi_out_delta"
    )


def prior_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute difficulty rates over the 28 days before each flight, excluding its own date to avoid leakage."""
    slot_keys = (*history.DEPARTURE_SLOT, *history.ARRIVAL_SLOT)
    flights = materialize(
        extract.flights(spark, folder).select(
            "flight_id", *slot_keys, "dep_date", "difficult"
        )
    )
    return history.with_prior_history(flights).select("flight_id", *history.PRIOR_RATES)
