"""Test feature engineering on small flight datasets with manually computed expected values."""

from datetime import date, timedelta

import pytest

from rampwise.columns import FEATURE_TYPES
from rampwise.features import airports, history, loads, seasons, turns
from rampwise.features.flights import build_labelled_flights
from rampwise.features.remarks import count_special_requests
from rampwise.features.table import build_feature_table
from rampwise.sources.standard import (
    standardize_airports,
    standardize_bags,
    standardize_bookings,
)
from rampwise.sources.tables import RawTables
from tests.support import assert_same_rows, collect_column, make_raw_table, table


@pytest.fixture
def flights(spark):
    return lambda rows: build_labelled_flights(make_raw_table(spark, "flights", rows))


def timestamp_for_day(day_offset: int) -> str:
    return f"{date(2024, 1, 1) + timedelta(day_offset)} 08:00"


def test_delayed_cancelled_or_diverted_flights_are_labelled_difficult(flights):
    scheduled = {"dep": "2024-03-01 10:00"}
    rows = [
        scheduled | {"left": "2024-03-01 10:44:30"},
        scheduled | {"left": "2024-03-01 10:45"},
        scheduled,
        {"cancelled": "Y"},
        scheduled | {"left": "2024-03-01 09:55", "diversion_flag": "1.0"},
    ]
    assert collect_column(flights(rows), "actual_departure_delay_minutes") == [
        44.5,
        45,
        None,
        None,
        -5,
    ]
    assert collect_column(flights(rows), "difficult") == [0, 1, 0, 1, 1]


def test_red_eye_and_bank_window_bounds_are_inclusive(flights):
    df = flights(
        [{"dep": f"2024-01-01 {hour:02}:59"} for hour in (5, 6, 9, 10, 16, 17, 21, 22)]
        + [{}]
    )
    assert collect_column(df, "red_eye") == [1, 0, 0, 0, 0, 0, 0, 1, 0]
    assert collect_column(df, "bank_window") == [0, 1, 1, 0, 0, 2, 2, 0, 0]
    assert collect_column(df, "dep_dow") == [0] * 8 + [None]


def test_peak_months_aggregate_across_years_and_break_ties_by_earliest_month(flights):
    months = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-12", "2025-12"]
    df = flights([{"dep": f"{month}-01 10:00"} for month in months] + [{}] * 3)
    flagged = seasons.with_peak_season(df, seasons.peak_months(df))
    assert collect_column(flagged, "is_peak_season") == [1, 1, 1, 0, 1, 1, 0, 0, 0]


def test_turn_slack_groups_null_aircraft_types_together(flights):
    planned = {"scheduled_ground_time_minutes": "35"}
    df = flights(
        [
            planned | {"actual_ground_time_minutes": minutes}
            for minutes in ("30", "50", "?")
        ]
    )
    assert collect_column(
        turns.with_turn_slack(df, turns.typical_turns(df)), "turn_slack"
    ) == [-5, -5, -5]


def test_flight_is_domestic_only_if_both_countries_are_known_and_equal(spark, flights):
    airport_rows = [
        (1, "AAA", "NA"),
        (2, "BBB", "NA"),
        (3, "CCC", "XA"),
        (4, "DDD", None),
    ]
    schema = "airport_row int, airport_iata_code string, iso_country_code string"
    airport_lookup = standardize_airports(table(spark, schema, airport_rows))
    df = flights(
        [
            {},
            {"dest": "CCC"},
            {"dest": "ZZZ"},
            {"origin": "DDD", "dest": "DDD"},
            {"origin": None},
        ]
    )
    assert collect_column(
        airports.with_airport_details(df, airport_lookup), "intl_flag"
    ) == [0, 1, 1, 1, 1]


def test_hubs_are_derived_from_departures_and_flagged_for_origin_and_destination(
    flights,
):
    origins = ["A", "B", "B", "C", "C", "C"] + ["HUB"] * 10 + [None] * 20
    df = flights(
        [
            {"origin": origin, "dest": "HUB" if origin == "A" else None}
            for origin in origins
        ]
    )
    flagged = airports.with_hub_flags(df, airports.find_hub_airports(df))
    assert collect_column(flagged, "dep_hub_flag") == [
        int(origin == "HUB") for origin in origins
    ]
    assert collect_column(flagged, "arr_hub_flag") == [
        int(origin == "A") for origin in origins
    ]


def test_congestion_counts_arrivals_in_departure_hour(flights):
    times = [
        "2024-03-01 09:59",
        "2024-03-01 10:00",
        "2024-03-01 10:59",
        "2024-03-02 10:30",
        None,
    ]
    df = flights(
        [{"dep": "2024-03-01 10:05"}] + [{"dest": "AAA", "arr": time} for time in times]
    )
    result = airports.with_congestion(df, airports.count_hourly_arrivals(df))
    assert collect_column(result, "arrivals_same_hour") == [2, 0, 0, 0, 0, 0]


def test_loads_aggregate_across_dates_and_daily_loads_join_on_date(spark, flights):
    other_day = {"date": "2024-03-02"}
    no_carrier = {"company_id": "NA"}
    df = flights(
        [{"total_seats": "10"}, other_day, no_carrier, {"flight_number": "01"}]
    )
    booking_rows = [
        {"total_pax": "2", "origin": " aaa"},
        {"total_pax": "3"},
        other_day,
        no_carrier,
    ]
    bookings = standardize_bookings(make_raw_table(spark, "bookings", booking_rows))
    bags = standardize_bags(make_raw_table(spark, "bags", [{"bag_count": "4"}]))

    assert collect_column(
        loads.with_loads(df, loads.aggregate_load_totals(bookings, bags)), "pnr_rows"
    ) == [3, 3, None, None]
    assert_same_rows(
        loads.with_daily_loads(df, bookings, bags).select(
            "flight_id", "pnr_rows", "load_factor", "bags_per_pax"
        ),
        [
            (1, 2, 0.5, 0.8),
            (2, 1, None, None),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )


def test_transfer_ratio_is_zero_without_checked_bags_and_null_if_column_is_missing(
    spark,
):
    raw = make_raw_table(
        spark, "bags", [{"transfer_bag_count": "2", "checked_bag_count": "0"}]
    )
    assert loads.bag_totals(standardize_bags(raw)).first().transfer_checked_ratio == 0
    totals = loads.bag_totals(
        standardize_bags(raw.drop("checked_bag_count", "bag_count"))
    ).first()
    assert (totals.total_bags, totals.transfer_bags, totals.transfer_checked_ratio) == (
        1,
        None,
        None,
    )


def test_special_requests_deduplicate_bookings_and_search_full_remark_text(spark):
    locators = ["P", "P", " Q", "R", None]
    bookings = standardize_bookings(
        make_raw_table(
            spark, "bookings", [{"record_locator": code} for code in locators]
        )
    )
    # These remarks are synthetic.
    rows = [
        ("P", "1", "WCHR"),
        ("P", "1", "x\n" * 9000 + "Unaccompanied"),
        ("Q ", "1", "a Wheelchair"),
    ]
    rows += [
        ("R", "2", "wch"),
        (None, "1", "wch"),
        ("R", "1", None),
        ("P", "1", "WCHR"),
    ]
    remarks = table(
        spark,
        "record_locator string, flight_number string, special_service_request string",
        rows,
    )
    assert_same_rows(
        count_special_requests(bookings, remarks),
        [("ZZ", "1", "AAA", "BBB", 3, 2, 1, 2 / 3)],
    )


def test_rolling_rates_count_observed_dates_not_calendar_days(flights):
    df = flights(
        [
            {"dep": timestamp_for_day(10 * day), "cancelled": label}
            for day, label in enumerate("10010001" + "0" * 21)
        ]
    )
    rates = collect_column(
        history.build_departure_history(df), "dep_delay_rate_roll28", "dep_date"
    )
    assert rates[:8] == [None] * 6 + [2 / 7, 3 / 8]
    assert rates[-2:] == [3 / 28, 2 / 28]


def test_taxi_out_delta_requires_30_non_null_days(flights):
    minutes = [*map(str, range(1, 30)), None, "30"]
    df = flights(
        [
            {"dep": timestamp_for_day(day), "actual_taxi_out_minutes": value}
            for day, value in enumerate(minutes)
        ]
    )
    assert collect_column(
        history.build_departure_history(df), "taxi_out_delta", "dep_date"
    ) == [None] * 30 + [27.5 - 15.5]


def test_prior_history_uses_28_day_lookback_excluding_current_day(flights):
    df = flights(
        [
            {"dep": timestamp_for_day(day), "cancelled": str(int(day in (0, 28)))}
            for day in (*range(7), 28, 29, 31)
        ]
    )
    assert collect_column(history.with_prior_history(df), "prior_route_rate") == [
        None
    ] * 7 + [1 / 7, 1 / 7, None]


def test_feature_table_builds_with_only_required_columns(spark):
    key_schema = "carrier string, flight string, origin string, dest string"
    flight_key = ("ZZ", "1", "AAA", "BBB")
    departures = [(*flight_key, "2024-03-01 10:00")] * 2 + [(None,) * 5]
    raw = RawTables(
        flights=table(
            spark, f"{key_schema}, scheduled_dep_time_local string", departures
        ),
        bookings=table(spark, key_schema, [flight_key] * 3),
        bags=table(spark, key_schema, [flight_key]),
        airports=table(spark, "airport_row int, airport_iata_code string", []),
    )
    features = build_feature_table(raw)
    assert dict(features.dtypes) == FEATURE_TYPES
    assert_same_rows(
        features.select(
            "pax_proxy",
            "total_bags",
            "transfer_checked_ratio",
            "turn_slack",
            "intl_flag",
            "difficult",
        ),
        [(3.0, 1.0, None, None, 1, 0)] * 2 + [(None, None, None, None, 1, 0)],
    )


def test_traffic_features_include_duplicate_flights_and_null_keys(spark):
    def build_traffic_features(rows):
        raw = RawTables(
            make_raw_table(spark, "flights", rows),
            *(make_raw_table(spark, name, []) for name in ("bookings", "bags")),
            table(
                spark,
                "airport_row int, airport_iata_code string, iso_country_code string",
                [(1, "AAA", "US")],
            ),
        )
        route_columns = (
            "dep_hub_flag",
            "arr_hub_flag",
            "dep_iso_country_code",
            "intl_flag",
        )
        return build_feature_table(raw).select(
            "flight_id", *route_columns, "type_diff_rate", "is_peak_season"
        )

    def make_flight(month, **overrides):
        return {"dep": f"2024-{month:02}-01 10:00", "fleet_type": "T"} | overrides

    # AAA and May lead by flight count, but not by the number of distinct routes or aircraft types.
    rows = [
        *[make_flight(5, flight_id=1)] * 3,
        make_flight(5, cancelled="1"),
        make_flight(1, origin="CCC", dest="AAA", fleet_type=None),
        make_flight(2, origin="CCC", dest=None),
        make_flight(3, origin=None, dest="AAA"),
        *[make_flight(4, origin=None, dest=None, flight_id=8)] * 2,
        {"origin": None, "dest": None},
    ]
    expected = [
        *[(1, 1, 0, "US", 1, 0.25, 1)] * 3,
        (4, 1, 0, "US", 1, 0.25, 1),
        (5, 0, 1, None, 1, None, 1),
        (6, 0, 0, None, 1, 0.0, 1),
        (7, 0, 1, None, 1, 0.0, 0),
        *[(8, 0, 0, None, 1, 0.0, 1)] * 2,
        (10, 0, 0, None, 1, None, 0),
    ]
    assert_same_rows(build_traffic_features(rows), expected)
    assert_same_rows(build_traffic_features([]), [])
