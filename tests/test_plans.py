"""End-to-end job tests covering outputs, input validation and failure recovery."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.plans.corrections import DepartureTable
from rampwise.plans.exploration import publish_charts
from rampwise.plans.insights import INSIGHT_REPORTS, publish_insights
from rampwise.plans.rankings import StoredRankings, publish_rankings
from rampwise.sources import stored_table
from rampwise.sources.csv_reports import write_report
from rampwise.sources.score_file import read_score_file
from rampwise.sources.tables import read_raw_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    make_raw_table,
    table,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def report(output_dir: str, name: str) -> list[dict]:
    part_files = sorted(Path(f"{output_dir}/{name}.csv").glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def list_part_files(output_dir: str, name: str) -> set[Path]:
    return set(Path(output_dir, name).glob("part-*"))


@pytest.mark.parametrize("job", [publish_rankings, publish_insights])
def test_jobs_raise_when_score_file_is_missing(spark, job, output):
    with pytest.raises(InputError, match="flight_scores.csv is absent"):
        job(spark, f"{output}/flight_scores.csv", output)


def test_rankings_from_external_score_file_are_written_in_order(
    spark, tmp_path, output, many_slices
):
    header = "company_id,flight_number,scheduled_departure_station_code,scheduled_arrival_station_code"
    lines = [f"{header},scheduled_departure_datetime_local,fds,fds_bucket"]
    lines += [
        f"ZZ,{flight_number},A,B,2024-03-02 08:00:00,20,Low"
        for flight_number in range(12)
    ]
    lines += [
        "ZZ,late,A,B,2024-03-01 08:00:00,70,High",
        "ZZ,early,A,B,2024-03-01 07:00:00,70,High",
    ]
    lines += ["ZZ,undated,A,B,,99,High", "ZZ,unscored,A,B,2024-03-01 07:00:00,nan,nan"]
    (tmp_path / "scores.csv").write_text("\n".join(lines))

    publish_rankings(spark, str(tmp_path / "scores.csv"), output)
    expected_order = ["early", "late", *map(str, range(12))]
    assert [
        row["flight_number"] for row in report(output, "daily_rankings")
    ] == expected_order
    assert [
        row["flight_number"] for row in report(output, "daily_rankings_top10")
    ] == expected_order[:12]
    assert report(output, "daily_bucket_counts") == [
        {"dep_date": "2024-03-01", "High": "2", "Low": "0", "Medium": "0"},
        {"dep_date": "2024-03-02", "High": "0", "Low": "12", "Medium": "0"},
    ]


def test_insights_handle_score_file_with_minimal_columns(spark, tmp_path, output):
    lines = [
        "scheduled_arrival_station_code,scheduled_departure_date_local,fds,total_seats"
    ]
    lines += [f"BBB,2024-03-01,{10 * i},{100 + i}" for i in range(1, 6)]
    (tmp_path / "scores.csv").write_text("\n".join(lines))

    (priority,) = publish_insights(
        spark, str(tmp_path / "scores.csv"), output
    ).collect()
    assert (priority.arr_ap, priority.focus) == ("BBB", "total_seats")
    assert priority.spearman_with_difficult == pytest.approx(0.5**0.5)
    assert [len(report(output, name)) for name in INSIGHT_REPORTS] == [
        1,
        1,
        1,
        1,
        15,
        1,
    ]


def test_charts_skip_missing_scores_and_include_existing_feature_importances(
    spark, small_extract, output
):
    importances = table(
        spark,
        "feature string, importance_gain double",
        [(f"f{n}", n / 190) for n in range(20)],
    )
    write_report(importances, output, "feature_importance")
    charts = set(
        collect_column(
            publish_charts(read_raw_tables(spark, small_extract), None, output),
            "chart",
            "chart",
        )
    )
    assert len(charts) == 6 and not charts & {
        "score_histogram",
        "fds_buckets",
        "top_features",
    }
    assert [row["label"] for row in report(output, "charts/top_features")] == [
        f"f{n}" for n in range(19, 4, -1)
    ]


def test_refresh_is_atomic_idempotent_and_rewrites_only_affected_partitions(
    spark, output, monkeypatch
):
    def make_scores(*rows):
        flights = [
            (flight_id, datetime(2024, 3, day, 8), fds) for flight_id, day, fds in rows
        ]
        return table(spark, "flight_id long, dep_ts timestamp_ntz, fds double", flights)

    def list_first_day_files():
        return [
            file
            for file in rankings.read().inputFiles()
            if "dep_date=2024-03-01" in file
        ]

    rankings = StoredRankings(spark, output)
    late_batch = make_scores((4, 2, 50), (5, 3, 10))
    rankings.add(make_scores((1, 1, 10), (2, 2, 90), (3, 2, 20)))
    original_files = list_first_day_files()

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(stored_table, "publish_note", stop)
        rankings.add(late_batch)
    assert collect_column(rankings.read(), "rank_in_day") == [1, 1, 2]

    for _ in range(2):
        rankings.add(late_batch)
        assert_same_rows(
            rankings.read().drop("dep_date", "fds"),
            [
                (1, 1, 1, False),
                (2, 1, 1, True),
                (3, 3, 2, True),
                (4, 2, None, True),
                (5, 1, None, True),
            ],
        )
    assert original_files and list_first_day_files() == original_files


def test_refresh_upserts_changed_score_and_rejects_missing_flight_ids(
    spark, tmp_path, output
):
    def refresh(filename, csv_text):
        (tmp_path / filename).write_text(csv_text)
        StoredRankings(spark, output).add(
            read_score_file(spark, str(tmp_path / filename))
        )

    header = "scheduled_departure_datetime_local,fds"
    refresh(
        "first.csv", f"{header},flight_id\n2024-03-01 08:00,10,1\n2024-03-01 08:00,20,2"
    )
    refresh("second.csv", f"{header},flight_id\n2024-03-01 08:00,99,1")
    ranks = (
        StoredRankings(spark, output)
        .read()
        .select("flight_id", "fds", "rank_in_day", "previous_rank")
    )
    assert_same_rows(ranks, [(1, 99.0, 1, 2), (2, 20.0, 2, 1)])
    for filename, columns in (
        ("no ids.csv", header),
        ("empty ids.csv", f"{header},flight_id"),
    ):
        with pytest.raises(InputError, match="flight_id"):
            refresh(filename, f"{columns}\n2024-03-01 08:00,99")


@pytest.mark.parametrize(
    "loads",
    [[(1, 4), (2, 3, 5)], [(3, 5), (1, 2, 4), (3, 5)]],
    ids=["in order", "shuffled"],
)
def test_merge_keeps_latest_departure_version_regardless_of_batching(
    spark, loads, output
):
    received_later = {"received_at": datetime(2024, 3, 9)}
    rows = [
        {"dep": "2024-03-01 10:00", "left": "2024-03-01 12:00"},
        {"dep": "2024-03-01T10:00:00Z", "left": "2024-03-01 11:00"} | received_later,
        {"dep": "2024-03-01 10:00:00", "origin": " aaa"} | received_later,
        {"dep": "TBD"},
        {"dep": "2024-04-01 10:00", "cancelled": "1"},
    ]
    flights = make_raw_table(spark, "flights", rows)
    departures = DepartureTable(spark, output)
    for flight_ids in loads:
        departures.merge(flights.filter(F.col("flight_id").isin(*flight_ids)))
    current = departures.read().select(
        "flight_id", "actual_departure_delay_minutes", "difficult"
    )
    assert_same_rows(current, [(3, None, 0), (5, None, 1)])
    assert_same_rows(departures.quarantined(), flights.filter("flight_id = 4"))
