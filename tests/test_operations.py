"""Test connection, rotation and block time reports on small synthetic timetables."""

from datetime import datetime

import pytest

from rampwise.features.flights import build_labelled_flights
from rampwise.reports.connections import (
    build_booked_legs,
    find_hub_connections,
    missed_connections_by_inbound,
)
from rampwise.reports.rotations import (
    build_aircraft_turns,
    compute_block_times,
    compute_delay_carryover,
    slack_band,
)
from rampwise.sources.standard import standardize_bookings, standardize_bags_with_tags
from rampwise.storage import materialize
from tests.support import assert_same_rows, make_raw_table, table

TIME_ZONES_SCHEMA = "airport_iata_code string, utc_offset_minutes int"


def make_leg(flight_number, route, dep, arr, left=None, landed=None, **overrides):
    """Build a raw flight record for March 2024 from times in "DD HH:MM[:SS]" format."""
    times = zip(
        ("dep", "arr", "left", "actual_arrival_datetime_local"),
        (dep, arr, left or dep, landed or arr),
    )
    flight_key = {
        "flight_number": flight_number,
        "origin": route[0],
        "dest": route[1],
        "date": f"2024-03-{dep[:2]}",
    }
    return (
        flight_key
        | {name: f"2024-03-{day_time}" for name, day_time in times}
        | overrides
    )


def test_booking_connects_to_earliest_eligible_leg_at_hub(spark):
    timetable = [
        make_leg("late", "AH", "01 08:00", "01 10:00", landed="01 10:20"),
        make_leg("too soon", "HB", "01 10:29", "01 12:00"),
        make_leg("tight", "HB", "01 10:30", "01 12:00", left="01 10:45"),
        make_leg("tied", "HC", "01 10:30", "01 12:00"),
        make_leg("next day", "HB", "02 10:00", "02 12:00", cancelled="1"),
        make_leg("too late", "HB", "02 10:01", "02 12:00"),
        make_leg("twice a day", "HB", "01 13:00", "01 14:00"),
        make_leg("twice a day", "HB", "01 15:00", "01 16:00"),
        make_leg("beyond the hub", "BC", "01 13:00", "01 14:00"),
        make_leg("lands before it leaves", "HH", "01 09:00", "01 08:00"),
    ]
    trips = {
        "P": (0, 1, 2, 2, 3, 8),
        "Q": (0, 4, 6),
        "R": (0, 5),
        "S": (9, 1),
        None: (0, 2),
    }
    booking_rows = [
        timetable[i] | {"record_locator": pnr, "total_pax": "2"}
        for pnr in trips
        for i in trips[pnr]
    ]
    bag_rows = [
        timetable[2] | {"bag_tag_number": tag, "transfer_bag_count": "1"}
        for tag in ("t1", "t1", "t2", None)
    ]
    legs = build_booked_legs(
        build_labelled_flights(make_raw_table(spark, "flights", timetable)),
        standardize_bookings(make_raw_table(spark, "bookings", booking_rows)),
        standardize_bags_with_tags(make_raw_table(spark, "bags", bag_rows)),
        table(
            spark,
            "bag_tag_number string, record_locator string",
            [("t1", "P"), ("t1", "P"), (None, "P")],
        ),
    )
    connections = materialize(
        find_hub_connections(legs, table(spark, "airport string", [("H",)]))
    )
    assert_same_rows(
        connections.drop("hub"),
        [
            ("P", 1, 3, 25.0, True, 4.0, 2.0),
            ("Q", 1, 5, None, False, 2.0, 0.0),
            ("S", 10, 2, 149.0, False, 2.0, 0.0),
        ],
    )
    assert_same_rows(
        missed_connections_by_inbound(connections), [(1, "H", 1, 1, 4.0, 2.0)]
    )


@pytest.mark.parametrize("for_connections", [False, True])
def test_prefiltering_bookings_preserves_connections(spark, for_connections):
    inbound, outbound, loop, null_origin = timetable = [
        make_leg("1", "AH", "01 08:00", "01 10:00"),
        make_leg("2", "HB", "01 11:00", "01 12:00"),
        make_leg("3", "HH", "01 08:00", "01 09:00"),
        make_leg("4", (None, "H"), "01 08:00", "01 10:00"),
    ]
    trips = {
        "repeated": (inbound, inbound, outbound, outbound, null_origin),
        "loop": (loop, outbound | {"total_pax": None}),
        "one leg": (outbound, outbound),
        "no origin": (null_origin, outbound),
        "no date": (inbound | {"date": None}, outbound),
        None: (inbound, outbound),
    }
    booking_rows = [
        {"record_locator": pnr, "total_pax": "2"} | row
        for pnr in trips
        for row in trips[pnr]
    ]
    bag_counts = [
        ("t1", "3"),
        ("t1", "3"),
        ("t1", "-1"),
        ("t1", None),
        ("t2", "0"),
        ("t2", "-0"),
        (None, "7"),
    ]
    bag_rows = [
        outbound | {"bag_tag_number": tag, "transfer_bag_count": count}
        for tag, count in bag_counts
    ]
    bag_owners = [
        ("t1", "repeated"),
        ("t1", "repeated"),
        ("t1", "one leg"),
        ("t1", None),
        ("t2", "loop"),
        (None, "loop"),
    ]

    def build_connections(bookings):
        legs = build_booked_legs(
            build_labelled_flights(make_raw_table(spark, "flights", timetable)),
            standardize_bookings(make_raw_table(spark, "bookings", bookings)),
            standardize_bags_with_tags(make_raw_table(spark, "bags", bag_rows)),
            table(spark, "bag_tag_number string, record_locator string", bag_owners),
            for_connections,
        )
        return find_hub_connections(legs, table(spark, "airport string", [("H",)]))

    expected = [
        ("repeated", 1, 2, "H", 60.0, False, 4.0, 5.0),
        ("loop", 3, 2, "H", 120.0, False, 0.0, 0.0),
    ]
    assert_same_rows(build_connections(booking_rows), expected)
    assert_same_rows(build_connections([]), [])


def test_aircraft_turns_are_ordered_by_utc_and_carryover_is_capped_at_inbound_delay(
    spark,
):
    # Airport E is UTC+10, so 15:00 at E is earlier than 08:00 at A (UTC).
    timetable = [
        make_leg("1", "EA", "01 15:00", "01 07:00", landed="01 07:40"),
        make_leg("2", "AB", "01 07:30", "01 08:30", cancelled="1"),
        make_leg("3", "AB", "01 08:00", "01 09:00", left="01 08:10", landed="01 09:20"),
        make_leg(
            "4", "BA", "01 09:00", "01 10:00", left="01 09:50", diversion_flag="1"
        ),
        make_leg("5", "AB", "01 11:00", "01 12:00", landed="01 11:55"),
        make_leg("6", "BA", "02 12:00", "02 13:00"),
        make_leg("7", "BA", "02 14:00", "02 15:00"),
    ]
    flights = build_labelled_flights(
        make_raw_table(spark, "flights", timetable)
    ).selectExpr("*", "IF(flight_id < 5, 5D, NULL) AS turn_slack")
    aircraft = flights.selectExpr("flight_id", "'N1' AS tail_number")
    turns = build_aircraft_turns(
        flights,
        aircraft,
        table(spark, TIME_ZONES_SCHEMA, [("A", 0), ("B", 0), ("E", 600)]),
    )
    expected = [("tight", 2, 2, 60.0, 30.0, 0.5), ("unknown", 1, 0, 0.0, 0.0, None)]
    assert_same_rows(compute_delay_carryover(turns, slack_band()), expected)


def test_block_times_adjust_for_time_zones_and_deduplicate_revised_flights(spark):
    timetable = [
        make_leg("1", "AB", "10 01:00", "10 00:00", landed="10 05:00"),
        make_leg(
            "1",
            "AB",
            "10 01:00",
            "10 00:00",
            landed="10 00:10:30",
            received_at=datetime(2024, 4, 1),
        ),
        make_leg("2", "AB", "10 02:30", "10 02:00", landed="10 01:55"),
        make_leg("3", "AB", "10 09:00", "10 06:00"),
        make_leg("4", "AB", "10 09:00", "10 10:00", diversion_flag="1"),
        make_leg("5", "AC", "10 09:00", "10 10:00"),
    ]
    flights = build_labelled_flights(make_raw_table(spark, "flights", timetable))
    utc_offsets = [("A", 60), ("B", -120)]
    expected = [("A", "B", "2024-03", 2, 135.0, 137.75, 2.75, 0.5)]
    assert_same_rows(
        compute_block_times(flights, table(spark, TIME_ZONES_SCHEMA, utc_offsets)),
        expected,
    )
