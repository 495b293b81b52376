"""Convert flights, bookings, bags and airports to the standard typed schemas used by all downstream steps.

Invalid values never cause a row to be dropped. A missing optional column is treated as unknown unless a fallback
is documented below. Fallbacks depend only on the header and never fill in individual missing values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import quoted
from rampwise.errors import require_columns
from rampwise.functions.calendar import minutes_between, parse_wall_clock
from rampwise.functions.parsing import (
    as_airport_code,
    as_date,
    as_flag,
    as_number,
    as_text,
    as_time,
)
from rampwise.operators.ordering import first_per_group
from rampwise.sources.headers import Layout, TableLayout

FLIGHT_MEASURES = (
    "total_seats",
    "minimum_turn_minutes",
    "scheduled_ground_time_minutes",
    "actual_ground_time_minutes",
    "actual_taxi_out_minutes",
)
FLIGHT_TIMES = (
    "scheduled_departure_datetime_local",
    "scheduled_arrival_datetime_local",
    "actual_departure_datetime_local",
    "actual_arrival_datetime_local",
)
FLIGHT_FLAGS = ("cancellation_flag", "diversion_flag")
# Maps each delay column to the scheduled and actual timestamps used to derive it if the source lacks it.
DELAYS = {
    "actual_departure_delay_minutes": ("dep_ts", "actual_dep_ts"),
    "actual_arrival_delay_minutes": ("arr_ts", "actual_arr_ts"),
}

PassthroughColumns = Sequence[Column | str]


def _parse_leg_columns(layout: Layout) -> list[Column]:
    return [
        as_text(layout["company_id"]).alias("company_id"),
        as_text(layout["flight_number"]).alias("flight_number"),
        as_airport_code(layout["scheduled_departure_airport_code"]).alias("origin"),
        as_airport_code(layout["scheduled_arrival_airport_code"]).alias("dest"),
        as_date(layout["scheduled_departure_date_local"]).alias("service_date"),
    ]


def parse_flights(
    df: DataFrame, layout: Layout, passthrough: PassthroughColumns = ()
) -> DataFrame:
    """Parse flight rows of any layout, preserving the ``passthrough`` columns."""
    parsed_df = df.select(
        *passthrough,
        *_parse_leg_columns(layout),
        as_text(layout["aircraft_type"]).alias("aircraft_type"),
        as_time(layout["scheduled_departure_datetime_local"]).alias("dep_ts"),
        as_time(layout["scheduled_arrival_datetime_local"]).alias("arr_ts"),
        as_time(layout["actual_departure_datetime_local"]).alias("actual_dep_ts"),
        as_time(layout["actual_arrival_datetime_local"]).alias("actual_arr_ts"),
        *(as_number(layout[name]).alias(name) for name in (*FLIGHT_MEASURES, *DELAYS)),
        *(as_flag(layout[name]).alias(name) for name in FLIGHT_FLAGS),
        as_number(layout["planned_ground_time_minutes"]).alias("planned_turn_minutes"),
        *(layout.has(name).alias(f"_has_{name}") for name in DELAYS),
    )
    delays = {
        name: F.when(F.col(f"_has_{name}"), F.col(name)).otherwise(
            minutes_between(F.col(scheduled), F.col(actual))
        )
        for name, (scheduled, actual) in DELAYS.items()
    }
    return parsed_df.withColumns(delays).drop(*(f"_has_{name}" for name in DELAYS))


def parse_bookings(
    df: DataFrame, layout: Layout, passthrough: PassthroughColumns = ()
) -> DataFrame:
    """Parse booking rows of any layout. ``total_pax`` defaults to 1 if the source lacks the column."""
    return df.select(
        *passthrough,
        *_parse_leg_columns(layout),
        as_text(layout["record_locator"]).alias("record_locator"),
        F.when(layout.has("total_pax"), as_number(layout["total_pax"]))
        .otherwise(1.0)
        .alias("total_pax"),
        as_number(layout["lap_child_count"]).alias("lap_child_count"),
        *(
            as_flag(layout[name]).alias(name)
            for name in ("is_child", "ssr_wheelchair", "umnr_flag")
        ),
    )


def parse_bags(
    df: DataFrame, layout: Layout, passthrough: PassthroughColumns = ()
) -> DataFrame:
    """Parse bag rows of any layout. ``bag_count`` defaults to 1 if the source lacks the column.

    ``reports_transfers`` indicates whether the source counts transfer and checked bags separately.
    """
    return df.select(
        *passthrough,
        *_parse_leg_columns(layout),
        F.when(layout.has("bag_count"), as_number(layout["bag_count"]))
        .otherwise(1.0)
        .alias("bag_count"),
        as_flag(layout["special_bag_flag"]).alias("special_bag_flag"),
        *(
            as_number(layout[name]).alias(name)
            for name in ("transfer_bag_count", "checked_bag_count")
        ),
        (layout.has("transfer_bag_count") & layout.has("checked_bag_count")).alias(
            "reports_transfers"
        ),
    )


def with_flight_id(df: DataFrame) -> DataFrame:
    """Cast the existing ``flight_id`` to long, or generate one that increases with row order within each file."""
    has_id = "flight_id" in df.columns
    return df.withColumn(
        "flight_id",
        F.col("flight_id").cast("long") if has_id else F.monotonically_increasing_id(),
    )


def normalize_timestamps(
    df: DataFrame, columns: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Rewrite times that fit a pattern such as ``M/d/yyyy H:mm`` in the spelling that the library reads."""

    def normalize_column(name: str) -> Column:
        parsed = [
            parse_wall_clock(as_text(name), pattern).cast("string")
            for pattern in patterns
        ]
        return F.coalesce(*parsed, name)

    return df.withColumns({name: normalize_column(quoted(name)) for name in columns})


def standardize_flights(
    df: DataFrame, time_formats: Sequence[str] = (), passthrough: Sequence[Column] = ()
) -> DataFrame:
    """Standardize a raw flights table or stream, accepting ``time_formats`` as additional timestamp formats."""
    layout = TableLayout("flights", df.columns)
    passthrough_names = df.select(*passthrough).columns
    received_at_columns = (
        [F.col("received_at").try_cast("timestamp_ntz")]
        if "received_at" in df.columns
        else []
    )
    flights_df = with_flight_id(df).select("*", *passthrough)
    if time_formats:
        flights_df = normalize_timestamps(
            flights_df, layout.columns_of(*FLIGHT_TIMES), time_formats
        )
    return parse_flights(
        flights_df, layout, ["flight_id", *received_at_columns, *passthrough_names]
    )


def standardize_bookings(df: DataFrame) -> DataFrame:
    """Standardize a raw bookings table or stream."""
    return parse_bookings(df, TableLayout("bookings", df.columns))


def standardize_bags(df: DataFrame) -> DataFrame:
    """Standardize a raw bags table or stream."""
    return parse_bags(df, TableLayout("bags", df.columns))


def standardize_bags_with_tags(df: DataFrame) -> DataFrame:
    """Standardize bags like ``standardize_bags``, also including ``bag_tag_number``."""
    require_columns("bags", df.columns, "bag_tag_number")
    return parse_bags(
        df,
        TableLayout("bags", df.columns),
        [as_text("bag_tag_number").alias("bag_tag_number")],
    )


def standardize_bag_owners(df: DataFrame) -> DataFrame:
    """Standardize a table that maps each ``bag_tag_number`` to a ``record_locator``."""
    required_columns = ("bag_tag_number", "record_locator")
    require_columns("bag_owners", df.columns, *required_columns)
    return df.select(*(as_text(name).alias(name) for name in required_columns))


def standardize_aircraft(df: DataFrame) -> DataFrame:
    """Standardize a table that maps each ``flight_id`` to its ``tail_number``."""
    require_columns("flight_aircraft", df.columns, "flight_id", "tail_number")
    return df.select("flight_id", as_text("tail_number").alias("tail_number"))


def standardize_airports(df: DataFrame) -> DataFrame:
    """Deduplicate airports by IATA code, keeping the row with the lowest ``airport_row``.

    Column names are trimmed. Only empty strings are converted to null, so country code ``NA`` is preserved.
    """
    airports_df = df.toDF(*(name.strip() for name in df.columns))
    require_columns("airports", airports_df.columns, "airport_iata_code", "airport_row")
    missing_columns = [
        name
        for name in ("iso_country_code", "airport_name")
        if name not in airports_df.columns
    ]
    string_columns = [name for name, dtype in airports_df.dtypes if dtype == "string"]
    airports_df = airports_df.withColumns(
        {name: F.nullif(quoted(name), F.lit("")) for name in string_columns}
        | {name: F.lit(None).cast("string") for name in missing_columns}
    )
    valid_df = airports_df.filter(F.isnotnull("airport_iata_code"))
    return first_per_group(
        valid_df, ["airport_iata_code"], [F.col("airport_row").cast("long")]
    )
