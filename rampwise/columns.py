"""Column names shared across the library."""

# Identifies a scheduled service. The key has no date, so it repeats for every day the service operates.
FLIGHT_KEY = ("company_id", "flight_number", "origin", "dest")
ROUTE = ("origin", "dest")
SCORE_COLUMNS = ("fds", "fds_bucket")

# Maps short internal column names to the names used in data files.
PUBLISHED_NAMES = {
    "origin": "scheduled_departure_airport_code",
    "dest": "scheduled_arrival_airport_code",
    "dep_ts": "scheduled_departure_datetime_local",
    "arr_ts": "scheduled_arrival_datetime_local",
}
SHORT_NAMES = {published: short for short, published in PUBLISHED_NAMES.items()}

# Feature table schema: column names and types, in output order.
FEATURE_TYPES = {
    "flight_id": "bigint",
    "company_id": "string",
    "flight_number": "string",
    "origin": "string",
    "dest": "string",
    "dep_ts": "timestamp_ntz",
    "arr_ts": "timestamp_ntz",
    "aircraft_type": "string",
    "total_seats": "double",
    "minimum_turn_minutes": "double",
    "scheduled_ground_time_minutes": "double",
    "actual_ground_time_minutes": "double",
    "actual_taxi_out_minutes": "double",
    "cancellation_flag": "int",
    "diversion_flag": "int",
    "pnr_rows": "bigint",
    "pax_proxy": "double",
    "children": "bigint",
    "infants": "double",
    "ssr_wch": "bigint",
    "umnr": "bigint",
    "ssr_rate": "double",
    "total_bags": "double",
    "special_bags": "bigint",
    "special_bag_ratio": "double",
    "transfer_bags": "double",
    "checked_bags": "double",
    "transfer_checked_ratio": "double",
    "dep_date": "date",
    "dep_hour": "int",
    "dep_dow": "int",
    "dep_month": "int",
    "arr_hour": "int",
    "arr_dow": "int",
    "arr_month": "int",
    "red_eye": "int",
    "bank_window": "int",
    "route_ab": "string",
    "is_peak_season": "int",
    "planned_turn_minutes": "double",
    "std_turn_minutes": "double",
    "turn_slack": "double",
    "actual_departure_delay_minutes": "double",
    "actual_arrival_delay_minutes": "double",
    "difficult": "int",
    "dep_iso_country_code": "string",
    "arr_iso_country_code": "string",
    "intl_flag": "int",
    "dep_hub_flag": "int",
    "arr_hub_flag": "int",
    "type_diff_rate": "double",
    "dep_delay_rate_roll28": "double",
    "taxi_out_delta": "double",
    "arr_delay_rate_roll28": "double",
    "route_delay_rate_roll28": "double",
    "route_cxl_rate_roll28": "double",
    "arrivals_same_hour": "bigint",
}


def quoted(name: str) -> str:
    """Quote an external column name with backticks so Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
