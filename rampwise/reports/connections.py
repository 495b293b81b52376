"""Passenger and bag connections at hubs, including those missed due to late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampwise.features.current import get_latest_flights
from rampwise.features.loads import DATED_FLIGHT_KEY
from rampwise.functions.arithmetic import sum_or_zero
from rampwise.functions.calendar import minutes_between
from rampwise.operators.keyed import attach, drop_null_rows
from rampwise.sources.standard import FLIGHT_FLAGS
from rampwise.storage import materialize

# The minimum time needed to change flights, and the longest layover that counts as a connection.
MIN_CONNECTION_MINUTES = 30
MAX_CONNECTION_MINUTES = 24 * 60
_LEG_KEY = ("record_locator", *DATED_FLIGHT_KEY)
_INBOUND_COLUMNS = (
    "flight_id",
    "arr_ts",
    "actual_arr_ts",
    "actual_arrival_delay_minutes",
    *FLIGHT_FLAGS,
)
_OUTBOUND_COLUMNS = (
    "dep_ts",
    "flight_id",
    "actual_dep_ts",
    "cancellation_flag",
    "passengers",
    "bags",
)


def _find_candidate_locators(bookings: DataFrame) -> DataFrame:
    """Return each ``record_locator`` in which one leg's origin could be another leg's destination.

    Two such legs have different origins, unless the first returns to its own origin.
    """
    may_connect = (F.min("origin") != F.max("origin")) | F.bool_or(
        F.col("origin") == F.col("dest")
    )
    return (
        bookings.groupBy("record_locator")
        .agg(may_connect.alias("onward"))
        .filter("onward")
        .drop("onward")
    )


def _filter_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Filter to the given locators. Avoids a semi join, which Spark would push down below the join key parsing."""
    flagged_df = attach(
        df,
        locators.withColumn("listed", F.lit(True)),
        ["record_locator"],
        match_nulls=True,
    )
    return flagged_df.filter("listed").drop("listed")


def build_booked_legs(
    flights: DataFrame,
    bookings: DataFrame,
    bags: DataFrame,
    bag_owners: DataFrame,
    for_connections: bool = False,
) -> DataFrame:
    """Sum ``passengers`` and transfer ``bags`` per booking, flight key and date, and join the matching flight.

    A leg is dropped unless exactly one current flight matches its key and date. ``bags`` and ``bag_owners`` join on
    ``bag_tag_number``; a tag shared by two bookings counts for both. ``for_connections`` drops bookings that
    cannot yield a connection in ``find_hub_connections``, before the aggregation and the join to flights.
    """
    flight_struct = F.struct(*_INBOUND_COLUMNS, "dep_ts", "actual_dep_ts")
    flight_lookup = (
        get_latest_flights(flights)
        .withColumn("service_date", F.to_date("dep_ts"))
        .groupBy(*DATED_FLIGHT_KEY)
        .agg(F.when(F.count("*") == 1, F.first(flight_struct)).alias("flight"))
    )
    booking_legs = drop_null_rows(
        bookings.select(*_LEG_KEY, F.zeroifnull("total_pax").alias("passengers")),
        _LEG_KEY,
    )
    if for_connections:
        locators = materialize(_find_candidate_locators(bookings))
        booking_legs = _filter_by_locators(booking_legs, locators)
        bag_owners = _filter_by_locators(bag_owners, locators)
    bag_leg_key = ("bag_tag_number", *DATED_FLIGHT_KEY)
    transfer_bags = drop_null_rows(
        bags.withColumn("bags", F.nullifzero("transfer_bag_count")),
        [*bag_leg_key, "bags"],
    )
    bags_per_tag = transfer_bags.groupBy(*bag_leg_key).agg(F.sum("bags").alias("bags"))
    booking_bags = bags_per_tag.join(
        bag_owners.dropna().distinct(), "bag_tag_number"
    ).select(*_LEG_KEY, "bags")
    legs = (
        booking_legs.unionByName(booking_bags, allowMissingColumns=True)
        .groupBy(*_LEG_KEY)
        .agg(F.sum("passengers").alias("passengers"), sum_or_zero("bags").alias("bags"))
    )
    matched_legs = attach(legs, materialize(flight_lookup), DATED_FLIGHT_KEY).dropna(
        subset=["passengers", "flight"]
    )
    return matched_legs.select(
        "record_locator", "origin", "dest", "passengers", "bags", "flight.*"
    )


def _with_next_departure(legs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair each ``inbound`` leg with its booking's earliest feasible ``outbound`` leg at that hub, excluding itself.

    Uses a window over arrival and departure events instead of a self-join. Each window partition covers
    only two days: a departure is also emitted into the previous day's partition.
    """
    earliest_dep_ts = F.col("arr_ts") + F.expr(
        f"INTERVAL {MIN_CONNECTION_MINUTES} MINUTES"
    )

    def build_event(
        airport_column: str, event_ts: Column, day: Column, is_departure: bool
    ) -> Column:
        return F.struct(
            F.col(airport_column).alias("hub"),
            event_ts.alias("at"),
            day.alias("day"),
            F.lit(is_departure).alias("leaves"),
        )

    events = [
        build_event("dest", earliest_dep_ts, F.to_date("arr_ts"), is_departure=False)
    ]
    events += [
        build_event(
            "origin",
            F.col("dep_ts"),
            F.to_date("dep_ts") - day_offset,
            is_departure=True,
        )
        for day_offset in (0, 1)
    ]
    event_window = Window.partitionBy("record_locator", "hub", "day").orderBy(
        F.desc("at"), F.desc("leaves"), F.desc("flight_id")
    )
    later_events_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        legs.select("*", F.inline(F.array(*events)))
        .dropna(subset="at")
        .join(hubs.toDF("hub"), "hub", "left_semi")
        .withColumn("first", F.when(F.col("leaves"), F.struct(*_OUTBOUND_COLUMNS)))
        .withColumn(
            "second", F.last("first", ignorenulls=True).over(later_events_window)
        )
        .withColumn(
            "next",
            F.last(
                F.when(F.col("leaves"), F.struct("first", "second")), ignorenulls=True
            ).over(later_events_window),
        )
        .filter("NOT leaves")
        .select(
            "record_locator",
            "hub",
            F.struct(*_INBOUND_COLUMNS).alias("inbound"),
            F.expr(
                "IF(next.first.flight_id = flight_id, next.second, next.first)"
            ).alias("outbound"),
        )
    )


def find_hub_connections(legs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return one row per hub connection in ``build_booked_legs`` output, with outbound passenger and bag counts.

    ``available_minutes`` is the actual time between the flights, or null if either was cancelled or the inbound
    was diverted. A connection is ``missed`` if a late arrival left less than ``MIN_CONNECTION_MINUTES``.
    """
    inbound = F.col("inbound")
    outbound = F.col("outbound")
    both_served_hub = (
        inbound["cancellation_flag"]
        + inbound["diversion_flag"]
        + outbound["cancellation_flag"]
        == 0
    )
    available_minutes = F.when(
        both_served_hub,
        minutes_between(inbound["actual_arr_ts"], outbound["actual_dep_ts"]),
    )
    is_missed = (available_minutes < MIN_CONNECTION_MINUTES) & (
        inbound["actual_arrival_delay_minutes"] > 0
    )
    return (
        _with_next_departure(legs, hubs)
        .filter(
            minutes_between(inbound["arr_ts"], outbound["dep_ts"])
            <= MAX_CONNECTION_MINUTES
        )
        .select(
            "record_locator",
            inbound["flight_id"].alias("inbound_flight_id"),
            outbound["flight_id"].alias("outbound_flight_id"),
            "hub",
            available_minutes.alias("available_minutes"),
            F.coalesce(is_missed, F.lit(False)).alias("missed"),
            "outbound.passengers",
            "outbound.bags",
        )
    )


def missed_connections_by_inbound(connections: DataFrame) -> DataFrame:
    """Aggregate the missed connections from ``find_hub_connections`` by inbound flight and hub."""
    missed_by_inbound = connections.filter("missed").groupBy("inbound_flight_id", "hub")
    return missed_by_inbound.agg(
        F.count("*").alias("missed_connections"),
        F.count_distinct("outbound_flight_id").alias("outbound_flights"),
        F.sum("passengers").alias("stranded_passengers"),
        F.sum("bags").alias("stranded_bags"),
    )
