"""Test reports on handwritten edge cases, and against reference computations where there is no SQL equivalent."""

import numpy as np
import pytest

from rampwise.features.flights import build_labelled_flights
from rampwise.queries import exploration, scores
from rampwise.queries.extract_sql import BOOKINGS, FLIGHTS, SCORED
from rampwise.queries.features_sql import FLIGHT_LOADS
from rampwise.reports import destinations, drivers, network
from rampwise.reports.load_effects import LoadBins, fit_ssr_effect
from rampwise.reports.overview import compute_headline_metrics
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    make_raw_table,
    table,
)

LOADS_SCHEMA = "pnr_rows long, ssr_rate double, difficult int"
METRICS_SCHEMA = """actual_departure_delay_minutes double, turn_slack double, transfer_checked_ratio double,
    special_bag_ratio double, pnr_rows long, difficult int"""
MONTHLY_SCHEMA = "arr_ap string, dep_month string, flights long, pct_difficult double, mean_fds double"


@pytest.fixture(scope="module")
def duck(medium_extract):
    return connect_duckdb(medium_extract)


def test_headline_metrics_count_null_delays_as_not_late(spark):
    rows = [
        (10, -1, None, 0.5, 3, 0),
        (-4, 5, None, 0.1, 3, 1),
        (None, None, None, None, 3, 0),
        (0, 6, None, 0, 3, 0),
    ]
    assert_same_rows(
        compute_headline_metrics(table(spark, METRICS_SCHEMA, rows)),
        [(2.0, 25.0, 1, 2, 4, 0.2, None)],
    )
    assert_same_rows(
        compute_headline_metrics(table(spark, METRICS_SCHEMA, rows[2:3])),
        [(None, None, 0, 0, 1, None, None)],
    )


def test_load_bins_include_empty_bins_and_null_loads(spark):
    bins = LoadBins.of(
        table(spark, LOADS_SCHEMA, [(10, 0.1, 0), (20, 0.3, 1), (None, None, 1)])
    )
    assert_same_rows(
        bins.requests_by_load().drop("corr_ssr_dense_difficult"),
        [
            (0, None, None, 1, 1.0, 0.0),
            (1, 10.0, 12.0, 1, 0.0, 0.1),
            (5, 18.0, 20.0, 1, 1.0, 0.3),
        ]
        + [
            (bin_id, 8.0 + 2 * bin_id, 10.0 + 2 * bin_id, 0, None, None)
            for bin_id in (2, 3, 4)
        ],
    )
    assert_same_rows(bins.difficulty_curve(), [(1, 1, 10.0, 0.0), (2, 1, 20.0, 1.0)])


def test_constant_load_produces_no_bins_and_null_estimates(spark):
    flights = table(spark, LOADS_SCHEMA, [(10, 0.1, 0), (10, 0.3, 1), (None, None, 1)])
    bins = LoadBins.of(flights)
    assert bins.requests_by_load().isEmpty() and bins.request_curve().isEmpty()
    assert bins.assign().select(
        "load_bin", "lower_edge", "upper_edge"
    ).distinct().collect() == [(None, None, None)]
    assert_same_rows(
        fit_ssr_effect(flights),
        [(term, None, None, 2) for term in ("intercept", "log_load", "ssr_rate")],
    )


def test_ssr_effect_matches_maximum_likelihood_estimate(spark, duck, medium_extract):
    flights = duck.sql(
        f"FROM ({FLIGHTS}) JOIN ({FLIGHT_LOADS}) USING (flight_id) WHERE pnr_rows > 0"
    ).df()
    design_matrix = np.column_stack(
        [np.ones(len(flights)), np.log(flights.pnr_rows), flights.ssr_rate]
    )
    beta = np.zeros(3)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ beta))
        covariance = np.linalg.inv(
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        )
        beta += covariance @ design_matrix.T @ (flights.difficult - probs)
    expected = zip(
        ("intercept", "log_load", "ssr_rate"),
        beta,
        np.sqrt(np.diag(covariance)),
        [len(flights)] * 3,
    )
    assert_same_rows(exploration.ssr_effect_given_load(spark, medium_extract), expected)


def test_consistency_weights_months_equally_and_ranks_null_destination_last_on_ties(
    spark,
):
    months = [
        ("A", "01", 1, 0.2, 10),
        ("A", "02", 99, 0.6, 10),
        (None, "01", 5, 0.3, 20),
        ("B", "01", 5, 0.3, 20),
    ]
    ranking = destinations.rank_by_consistency(table(spark, MONTHLY_SCHEMA, months))
    assert_same_rows(
        ranking.select(
            "arr_ap", "dest_rank", "pct_difficult", "diff_cv", "consistency_score"
        ),
        [
            ("B", 1, 0.3, None, 0.3),
            (None, 2, 0.3, None, 0.3),
            ("A", 3, 0.4, 0.49999875, 0.2000005),
        ],
    )


def test_missing_label_falls_back_to_bucket_then_score(spark):
    rows = [(10, "High"), (20, "Difficult"), (30, "Medium"), (40, None), (50, "Low")]
    scored = table(spark, "fds double, fds_bucket string", rows)
    assert collect_column(
        destinations.with_fallback_label(scored), "difficult", "fds"
    ) == [1, 1, 0, 0, 0]
    assert collect_column(
        destinations.with_fallback_label(scored.drop("fds_bucket")), "difficult", "fds"
    ) == [0, 0, 0, 0, 1]


def test_priorities_rank_by_signed_correlation_by_default_and_keep_destinations_without_drivers(
    spark,
):
    ranking = table(spark, "arr_ap string, dest_rank int", [("A", 1), (None, 2)])
    rows = [
        ("A", "turn_slack", -0.9),
        ("A", "red_eye", 0.2),
        ("A", "bank_window", 0.2),
        ("A", "ssr_rate", 0.1),
    ]
    correlations = table(
        spark,
        f"arr_ap string, feature string, {drivers.CORRELATION_COLUMN} double",
        rows,
    )
    playbook = drivers.default_playbook(spark)

    focus = "bank_window, red_eye, ssr_rate"
    advice = drivers.DEFAULT_PLAYBOOK
    assert_same_rows(
        drivers.recommend_priority_actions(correlations, ranking, playbook).select(
            "dest_rank", "driver_rank", "advice", "focus"
        ),
        [
            (1, 1, None, focus),
            (1, 2, advice["red_eye"], focus),
            (1, 3, advice["ssr_rate"], focus),
            (2, 0, None, ""),
        ],
    )
    by_strength = drivers.recommend_priority_actions(
        correlations, ranking, playbook, by_strength=True
    )
    assert (
        collect_column(by_strength, "focus", "dest_rank")[0]
        == "turn_slack, bank_window, red_eye"
    )


def test_exposure_propagates_through_paths_and_cycles_within_each_month(spark):
    legs = [
        ("A", "B", "03", "1"),
        ("B", "C", "03", "0"),
        ("C", "C", "03", "0"),
        ("A", "B", "04", "0"),
    ]
    rows = [
        {"origin": src, "dest": dst, "dep": f"2024-{month}-01 10:00", "cancelled": flag}
        for src, dst, month, flag in legs
    ]
    flights = build_labelled_flights(
        make_raw_table(spark, "flights", [*rows, {}, rows[0] | {"dest": None}])
    )
    assert_same_rows(
        network.monthly_exposure(flights).select("dep_month", "airport", "exposure"),
        [("2024-03", "A", 1.0), ("2024-03", "B", 0.5), ("2024-03", "C", 1 / 6)]
        + [("2024-04", "A", 0.0), ("2024-04", "B", 0.0)],
    )


def test_exposure_satisfies_fixed_point_equations(spark, duck, medium_extract):
    duck.register(
        "result", exploration.knock_on_exposure(spark, medium_extract).toArrow()
    )
    max_error, airport_coverage = duck.sql(f"""
        WITH inbound AS (
            SELECT year_month AS dep_month, dest AS airport, count(*) AS flights, avg(exposure) AS brought
            FROM ({FLIGHTS}) f JOIN result ON result.dep_month = f.year_month AND result.airport = f.origin
            WHERE dest IS NOT NULL GROUP BY year_month, dest
        )
        SELECT max(abs(exposure - coalesce((own_rate + brought) / 2, own_rate)) + abs(arrivals - coalesce(flights, 0))),
            count(exposure) / count(*)
        FROM result FULL JOIN inbound USING (dep_month, airport)
        """).fetchall()[0]
    assert max_error < 1e-10 and airport_coverage == 1


@pytest.mark.parametrize(
    ("query", "groups", "shares", "rank_error"),
    [
        (
            scores.approx_score_cutoffs,
            f"""SELECT period, list(fds) FROM (
                SELECT unnest([year_month, 'all']) AS period, fds FROM ({SCORED}) WHERE dep_ts IS NOT NULL
            ) GROUP BY ALL""",
            (0.5, 0.8, 0.95),
            0.001,
        ),
        (
            exploration.approx_typical_turns,
            f"SELECT aircraft_type, origin, dep_hour, list(actual_ground_time_minutes) FROM ({FLIGHTS}) GROUP BY ALL",
            (0.5, 0.9),
            0.01,
        ),
        (
            exploration.approx_route_delays,
            f"""SELECT origin, dest, list(actual_departure_delay_minutes) FROM ({FLIGHTS})
            WHERE origin || dest || actual_departure_delay_minutes IS NOT NULL GROUP BY ALL""",
            (0.5, 0.9, 0.99),
            0.005,
        ),
    ],
    ids=["scores", "turns", "delays"],
)
def test_approx_percentiles_stay_within_rank_error(
    spark, duck, medium_extract, query, groups, shares, rank_error
):
    values_by_key = {
        tuple(key): [x for x in values if x is not None]
        for *key, values in duck.sql(groups).fetchall()
    }
    result = query(spark, medium_extract).collect()
    assert len(result) == len(values_by_key)
    for row in result:
        *key, count = row[: -len(shares)]
        values = np.array(values_by_key[tuple(key)])
        assert count == len(values)
        for quantile, estimate in zip(shares, row[-len(shares) :]):
            if count == 0:
                assert estimate is None
            else:
                assert estimate in values
                assert (values < estimate).sum() <= (quantile + rank_error) * count + 1
                assert (values <= estimate).sum() >= (quantile - rank_error) * count - 1


def test_approx_distinct_bookings_are_within_tolerance(spark, duck, medium_extract):
    exact = duck.sql(
        f"""SELECT dest, period, count(*), count(DISTINCT record_locator) FROM (
            SELECT *, unnest([strftime(service_date, '%Y-%m'), 'all']) AS period FROM ({BOOKINGS})
            WHERE dest || record_locator || service_date IS NOT NULL
        ) GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    estimated = sorted(
        exploration.approx_distinct_bookings(spark, medium_extract).collect()
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )
