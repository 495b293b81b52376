"""Data quality checks on the raw extract: values that fail type conversion and unmatched join keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY, quoted
from rampwise.functions.parsing import as_date, as_number, as_text, as_time, as_truth
from rampwise.operators.keyed import sum_by_key
from rampwise.sources.tables import COLUMN_KINDS

_PARSERS = {
    "text": as_text,
    "number": as_number,
    "flag": as_truth,
    "date": as_date,
    "time": as_time,
}


def _profile_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    profiles = []
    for name in (name for name, dtype in raw_df.dtypes if dtype == "string"):
        column = quoted(name)
        non_null_count = F.count(as_text(column))
        expected_type = COLUMN_KINDS[table_name].get(name, "text")
        valid_count = (
            non_null_count
            if expected_type == "text"
            else F.count(_PARSERS[expected_type](column))
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("name"),
                non_null_count.alias("present"),
                valid_count.alias("readable"),
            )
        )
    return (
        raw_df.agg(
            F.count("*").alias("total_rows"), F.array(*profiles).alias("profiles")
        )
        .select("total_rows", F.inline("profiles"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("name").alias("column_name"),
            "total_rows",
            (F.col("total_rows") - F.col("present")).alias("missing_values"),
            (F.col("present") - F.col("readable")).alias("invalid_values"),
        )
    )


def profile_column_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing and unparseable values in each string column of the given raw tables."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, raw_df) for name, raw_df in tables.items()),
    )


def compute_key_coverage(
    flights: DataFrame, bookings: DataFrame, bags: DataFrame
) -> DataFrame:
    """Return per-table row counts, duplicate counts and match status for each flight key without nulls."""
    flight_counts = (
        flights.groupBy(*FLIGHT_KEY, "dep_ts")
        .agg(F.count("*").alias("flight_rows"), F.count("dep_ts").alias("dated_rows"))
        .withColumn("departures", F.isnotnull("dep_ts").cast("long"))
        .withColumn("repeated_rows", F.col("dated_rows") - F.col("departures"))
        .drop("dep_ts", "dated_rows")
    )
    booking_rows = bookings.select(*FLIGHT_KEY, F.lit(1).alias("booking_rows"))
    bag_rows = bags.select(*FLIGHT_KEY, F.lit(1).alias("bag_rows"))
    no_bookings = F.col("booking_rows") == 0
    no_bags = F.col("bag_rows") == 0
    coverage = (
        F.when(F.col("flight_rows") == 0, "not_flown")
        .when(no_bookings & no_bags, "no_loads")
        .when(no_bookings, "no_bookings")
        .when(no_bags, "no_bags")
        .otherwise("matched")
    )
    return (
        sum_by_key([flight_counts, booking_rows, bag_rows], FLIGHT_KEY)
        .fillna(0)
        .withColumn("coverage", coverage)
    )
