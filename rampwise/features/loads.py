"""Passenger, service request and bag totals per flight.

Bookings and bags are by far the largest tables. They are always aggregated by key before being joined
to flights, so map-side aggregation reduces a hot key to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY
from rampwise.functions.arithmetic import ratio_or_zero, sum_or_zero
from rampwise.operators.keyed import attach, sum_by_key

DATED_FLIGHT_KEY = (*FLIGHT_KEY, "service_date")
BOOKING_TOTALS = (
    "pnr_rows",
    "pax_proxy",
    "children",
    "infants",
    "ssr_wch",
    "umnr",
    "ssr_rate",
)
BAG_TOTALS = (
    "total_bags",
    "special_bags",
    "special_bag_ratio",
    "transfer_bags",
    "checked_bags",
    "transfer_checked_ratio",
)


def booking_totals(bookings: DataFrame, keys: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Aggregate standardized bookings by key. ``pnr_rows`` counts rows, not distinct bookings."""
    totals = bookings.groupBy(*keys).agg(
        F.count("*").alias("pnr_rows"),
        sum_or_zero("total_pax").alias("pax_proxy"),
        F.sum("is_child").alias("children"),
        sum_or_zero("lap_child_count").alias("infants"),
        F.sum("ssr_wheelchair").alias("ssr_wch"),
        F.sum("umnr_flag").alias("umnr"),
    )
    return totals.withColumn("ssr_rate", ratio_or_zero("ssr_wch", "pnr_rows"))


def bag_totals(bags: DataFrame, keys: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Aggregate standardized bags by key. Transfer metrics are null if the source does not report them."""
    has_transfer_data = F.bool_or("reports_transfers")
    total_bags = sum_or_zero("bag_count")
    special_bags = F.sum("special_bag_flag")
    transfer_bags = sum_or_zero("transfer_bag_count")
    checked_bags = sum_or_zero("checked_bag_count")
    return bags.groupBy(*keys).agg(
        total_bags.alias("total_bags"),
        special_bags.alias("special_bags"),
        ratio_or_zero(special_bags, total_bags).alias("special_bag_ratio"),
        F.when(has_transfer_data, transfer_bags).alias("transfer_bags"),
        F.when(has_transfer_data, checked_bags).alias("checked_bags"),
        F.when(has_transfer_data, ratio_or_zero(transfer_bags, checked_bags)).alias(
            "transfer_checked_ratio"
        ),
    )


def aggregate_load_totals(
    bookings: DataFrame, bags: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Full-outer-join booking and bag totals so that adding both shuffles the flights at most once."""
    return booking_totals(bookings, keys).join(
        bag_totals(bags, keys), list(keys), "full"
    )


def with_loads(
    flights: DataFrame, totals: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Left-join totals to flights. Flights with a null or unmatched join key get null rather than 0.

    The default key has no date, so every flight of a service gets that service's totals across all dates.
    """
    return attach(flights, totals, keys)


def with_daily_loads(
    flights: DataFrame, bookings: DataFrame, bags: DataFrame
) -> DataFrame:
    """Add seat, passenger and bag totals for each flight's service date, plus load factor and bags per passenger."""
    keys, one = DATED_FLIGHT_KEY, F.lit(1)
    metric_dfs = (
        flights.select(
            *keys,
            one.alias("day_flights"),
            F.zeroifnull("total_seats").alias("day_seats")
        ),
        bookings.select(
            *keys, one.alias("pnr_rows"), F.zeroifnull("total_pax").alias("pax")
        ),
        bags.select(*keys, F.zeroifnull("bag_count").alias("total_bags")),
    )
    daily_totals = sum_by_key(metric_dfs, keys).withColumns(
        {
            "load_factor": F.try_divide("pax", "day_seats"),
            "bags_per_pax": F.try_divide("total_bags", "pax"),
        }
    )
    return attach(flights, daily_totals, keys)
