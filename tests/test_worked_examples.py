"""Tests for reports against hand-computed results, covering ties, null keys and empty input."""

import math
from datetime import date, datetime, timedelta

import pytest

from rampwise.features import history, seasons
from rampwise.features.flights import build_labelled_flights
from rampwise.reports import audit, destinations, drivers, monitoring, overview, scores
from rampwise.sources.standard import standardize_bags, standardize_bookings
from tests.support import assert_same_rows, collect_column, make_raw_table, table

SCORED_SCHEMA = "flight_id long, dep_ts timestamp_ntz, fds double, difficult int"
MARCH = datetime(2024, 3, 1, 8)
APRIL = datetime(2024, 4, 1, 8)


def flights(spark, rows):
    return build_labelled_flights(make_raw_table(spark, "flights", rows))


def make_flight_on_day(day, **overrides):
    return {"dep": f"{MARCH + timedelta(day - 1):%F %R}", **overrides}


def assert_report_rows(build_report, df, expected, expected_when_empty=()):
    assert_same_rows(build_report(df), expected)
    assert_same_rows(build_report(df.limit(0)), expected_when_empty)


def test_score_bins_include_lower_bound_and_last_bin_includes_100(spark):
    df = table(
        spark, "fds double, difficult int", [(0, 0), (9, 1), (10, 0), (90, 1), (100, 1)]
    )
    assert_report_rows(
        monitoring.reliability,
        df,
        [(1, 2, 4.5, 50.0, -45.5), (2, 1, 10.0, 0.0, 10.0), (10, 2, 95.0, 100.0, -5.0)],
    )


def test_watch_list_breaks_ties_by_id_and_has_null_lift_without_difficult_flights(
    spark,
):
    rows = [
        (2, MARCH, 80, 0),
        (1, MARCH, 80, 1),
        (3, MARCH, 5, 1),
        (4, MARCH, 5, 0),
        (5, APRIL, 9, 0),
        (6, None, 9, 1),
    ]
    assert_report_rows(
        lambda scored_df: monitoring.compute_watch_list_hit_rate(scored_df, count=1),
        table(spark, SCORED_SCHEMA, rows),
        [
            ("2024-03", 4, 2, 1, 1, 1.0, 2.0, 0.5),
            ("2024-04", 1, 0, 1, 0, 0.0, None, None),
        ],
    )


def test_drift_compares_smoothed_proportions_and_bins_nulls_separately(spark):
    baseline_date = date(2024, 3, 1)
    latest_date = date(2024, 3, 29)
    rows = [
        (baseline_date, 1, 7, 1),
        (baseline_date, 2, 7, 1),
        (latest_date, 2, 7, None),
        (latest_date, 2, 7, None),
        (None, 9, 9, 9),
    ]
    # Smoothed proportions shift from (1/2, 1/2) to (1/6, 5/6) for "moved", and from (5/6, 1/6) to (1/6, 5/6) for "lost".
    assert_report_rows(
        lambda features_df: monitoring.compute_input_drift(
            features_df, ["moved", "steady", "lost"]
        ),
        table(spark, "dep_date date, moved int, steady int, lost double", rows),
        [
            ("moved", 2, 2, math.log(5) / 3),
            ("steady", 2, 2, 0.0),
            ("lost", 2, 2, 4 * math.log(5) / 3),
        ],
    )


def test_disruption_streak_spans_months_and_ends_on_undisrupted_or_low_volume_day(
    spark,
):
    daily_counts = {31: (3, 1), 32: (10, 3), 33: (4, 1), 34: (3, 3), 35: (2, 2)}
    rows = [
        make_flight_on_day(day, cancelled=str(int(i < cancelled)))
        for day, (total, cancelled) in daily_counts.items()
        for i in range(total)
    ]
    assert_report_rows(
        monitoring.disrupted_spells,
        flights(spark, rows + [make_flight_on_day(1, origin=None, cancelled="1")] * 3),
        [
            ("AAA", date(2024, 3, 31), date(2024, 4, 1), 2, 13, 4),
            ("AAA", date(2024, 4, 3), date(2024, 4, 3), 1, 3, 3),
        ],
    )


def test_scorecard_totals_aggregate_over_flights_not_months(spark):
    schema = """origin string, dep_ts timestamp_ntz, actual_departure_delay_minutes double, difficult int,
        turn_slack double, scheduled_ground_time_minutes double, minimum_turn_minutes double, fds double"""
    rows = [
        ("A", MARCH, 60, 1, -1, 30, 40, 80),
        ("A", MARCH, 0, 0, 5, 40, 40, None),
        ("A", APRIL, None, 0),
    ]
    expected_totals = (3, 30.0, 100 / 3, 1 / 3, 1, 2, 1, 80.0)
    assert_report_rows(
        overview.scorecard,
        table(spark, schema, [*rows, (None, MARCH, 9, 1), ("A", None, 9, 1)]),
        [
            ("A", "2024-03", 2, 30.0, 50.0, 0.5, 1, 2, 1, 80.0),
            ("A", "2024-04", 1, None, None, 0.0, 0, 0, 0, None),
        ]
        + [("A", "all", *expected_totals), ("all", "all", *expected_totals)],
        [("all", "all", 0, None, None, None, 0, 0, 0, None)],
    )


def test_key_coverage_counts_duplicates_and_excludes_incomplete_keys(spark):
    def make_rows(*flight_numbers):
        return [
            make_flight_on_day(1, flight_number=number) for number in flight_numbers
        ]

    bookings_df = standardize_bookings(
        make_raw_table(spark, "bookings", make_rows("1", "1", "2", "5", None))
    )
    bags_df = standardize_bags(make_raw_table(spark, "bags", make_rows("1", "3")))
    count_columns = (
        "flight_rows",
        "departures",
        "repeated_rows",
        "booking_rows",
        "bag_rows",
    )
    assert_report_rows(
        lambda flights_df: audit.compute_key_coverage(
            flights_df, bookings_df, bags_df
        ).select("flight_number", *count_columns, "coverage"),
        flights(
            spark,
            [*make_rows("1", "1", "2", "3", "4", None), make_flight_on_day(2), {}],
        ),
        [
            ("1", 4, 2, 1, 2, 1, "matched"),
            ("2", 1, 1, 0, 1, 0, "no_bags"),
            ("3", 1, 1, 0, 0, 1, "no_bookings"),
        ]
        + [("4", 1, 1, 0, 0, 0, "no_loads"), ("5", 0, 0, 0, 1, 0, "not_flown")],
        [
            (number, 0, 0, 0, *load_counts, "not_flown")
            for number, load_counts in zip("1235", [(2, 1), (1, 0), (0, 1), (1, 0)])
        ],
    )


def test_quality_profile_distinguishes_missing_from_unparseable_values(spark):
    rows = [
        ("2", "Y"),
        (" N/A ", "maybe"),
        ("12 min", "2"),
        (None, "false"),
        ("inf", "0"),
    ]
    assert_report_rows(
        lambda raw_df: audit.profile_column_quality({"bookings": raw_df}).drop(
            "table_name"
        ),
        table(spark, "total_pax string, is_child string", rows),
        [("total_pax", 5, 2, 2), ("is_child", 5, 0, 2)],
        [("total_pax", 0, 0, 0), ("is_child", 0, 0, 0)],
    )


def test_type_rates_group_by_month_across_years_and_skip_null_keys(spark):
    rows = [
        make_flight_on_day(1, cancelled="1"),
        make_flight_on_day(370),
        make_flight_on_day(40),
        {"cancelled": "1"},
    ]
    assert_report_rows(
        lambda flights_df: seasons.with_type_rate(
            flights_df, seasons.type_rates(flights_df)
        ).select("flight_id", "type_diff_rate"),
        flights(
            spark, [*(row | {"fleet_type": "X"} for row in rows), make_flight_on_day(1)]
        ),
        enumerate([0.5, 0.5, 0.0, None, None], start=1),
    )


@pytest.mark.parametrize(
    ("series", "rate", "events"),
    [
        (history.arrival_history, "arr_delay_rate_roll28", 2),
        (history.route_history, "route_delay_rate_roll28", 2),
        (history.route_history, "route_cxl_rate_roll28", 1),
    ],
)
def test_rolling_rates_require_7_flight_dates_and_use_at_most_28(
    spark, series, rate, events
):
    rows = [
        make_flight_on_day(1, cancelled="1"),
        make_flight_on_day(1, diversion_flag="1"),
        *(make_flight_on_day(1 + 3 * step) for step in range(1, 29)),
    ]
    flights_df = flights(
        spark,
        [
            row | {"arr": row["dep"]}
            for row in (*rows, make_flight_on_day(2, dest=None, cancelled="1"))
        ],
    )
    assert collect_column(series(flights_df), rate, "dep_date") == [
        *[None] * 6,
        *(events / count for count in range(8, 30)),
        0,
    ]
    assert series(flights_df.limit(0)).collect() == []


def test_transfer_routes_rank_by_median_then_name(spark):
    rows = [
        ("B", "C", 1),
        ("B", "C", 2),
        ("B", "C", None),
        ("A", "C", 1.5),
        ("A", "D", None),
    ]
    rows += [("C", "A", 0), ("C", "A", 0), ("C", "A", 90)]
    assert_report_rows(
        overview.transfer_heavy_routes,
        table(spark, "origin string, dest string, transfer_checked_ratio double", rows),
        [(1, "A→C", 1, 1.5), (2, "B→C", 2, 1.5), (3, "C→A", 3, 0.0)],
    )


def test_top_destinations_are_selected_by_rank_and_sorted_by_ascending_difficulty_rate(
    spark,
):
    rows = [
        (1, "A", 0.5, 0.5),
        (2, None, 0.4, 0.75),
        (3, "C", 0.3, 0.5),
        (4, "D", 0.1, 0.1),
    ]
    assert_report_rows(
        lambda ranking_df: destinations.top_destinations_for_display(ranking_df, 3),
        table(
            spark,
            "dest_rank int, arr_ap string, consistency_score double, pct_difficult double",
            rows,
        ),
        [(1, "A", 0.5, 50.0, 1), (3, "C", 0.3, 50.0, 2), (2, None, 0.4, 75.0, 3)],
    )


def test_correlation_matrix_fills_missing_with_zero_and_excludes_lower_ranked_destinations(
    spark,
):
    ranking_df = table(
        spark, "dest_rank int, arr_ap string", [(1, "A"), (2, "B"), (11, "C")]
    )
    rows = [("A", "turn_slack", -0.5), ("A", "total_seats", 0.25), ("C", "red_eye", 1)]
    assert_report_rows(
        lambda correlations_df: drivers.build_correlation_matrix(
            correlations_df, ranking_df
        ),
        table(
            spark,
            f"arr_ap string, feature string, {drivers.CORRELATION_COLUMN} double",
            rows,
        ),
        [("A", -0.5, *[0.0] * 15, 0.25)],
    )


def test_network_drivers_rank_by_absolute_spearman_correlation_with_ties(spark):
    rows = [(1, 1, 0, 5, 1), (2, 1, 0, 5, 1), (3, 0, 1, 5, 0), (4, 0, 1, None, 0)]
    features_df = table(
        spark,
        "turn_slack double, red_eye int, bank_window int, total_seats double, difficult int",
        rows,
    )
    ranked_df = drivers.rank_network_drivers(features_df)
    assert_same_rows(
        ranked_df.filter("strength_rank <= 3 OR flights > 0"),
        [
            ("bank_window", 4, -1.0, 1),
            ("red_eye", 4, 1.0, 2),
            ("turn_slack", 4, -2 / 5**0.5, 3),
        ]
        + [("total_seats", 3, None, 15)],
    )
    empty_input_ranked_df = drivers.rank_network_drivers(features_df.limit(0))
    assert collect_column(empty_input_ranked_df, "feature", "strength_rank") == sorted(
        drivers.CANDIDATE_FEATURES
    )


def test_bucket_totals_use_inclusive_upper_bounds_and_include_empty_buckets(spark):
    risks_df = table(
        spark,
        "probability double",
        [(-1,), (0.3333,), (0.3334,), (float("nan"),), (None,)],
    )
    assert_report_rows(
        lambda df: scores.flights_per_bucket(scores.compute_risk_scores(df)),
        risks_df,
        [("Low", 1, 2), ("Medium", 2, 1), ("High", 3, 0)],
        [("Low", 1, 0), ("Medium", 2, 0), ("High", 3, 0)],
    )


def test_monthly_quality_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [
        (1, MARCH, 80, 1),
        (2, MARCH, 80, 0),
        (3, MARCH, 20, 0),
        (4, APRIL, 10, 1),
        (5, None, 99, 0),
    ]
    assert_report_rows(
        scores.monthly_quality,
        table(spark, SCORED_SCHEMA, rows),
        [
            ("2024-03", 3, 1, 0.75, 0.24, 0.5, 1.0),
            ("2024-04", 1, 1, None, 0.81, None, 0.0),
        ]
        + [("all", 4, 2, 0.375, 0.3825, 0.5, 0.5)],
        [("all", 0, 0, None, None, None, None)],
    )
