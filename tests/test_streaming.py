"""Tests for streaming jobs. `follow` fails one micro-batch twice: before the write and before the checkpoint commit."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rampwise.errors import InputError
from rampwise.features.flights import build_labelled_flights
from rampwise.features.history import route_history
from rampwise.features.loads import booking_totals
from rampwise.model.forecast import fit_forecaster, with_forecast
from rampwise.sources.standard import standardize_bookings
from rampwise.sources.stored_table import StoredTable
from rampwise.sources.tables import read_table
from rampwise.streaming.forecasts import LiveScores
from rampwise.streaming.live_table import read_raw_stream
from rampwise.streaming.loads import BagTotals, BookingTotals
from rampwise.streaming.scores import BucketOutcomes, FlightsById, WatchLists
from rampwise.streaming.traffic import HourlyCongestion, RouteRates
from tests.support import (
    assert_same_rows,
    collect_column,
    pairwise_roc_auc,
    make_raw_table,
)

START = datetime(2024, 3, 1)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that writes input batches in order and runs the job to completion after each."""

    def run(job, *input_batches, static_dfs=()):
        def process_available():
            streams = [
                read_raw_stream(spark, str(tmp_path / name), name)
                for name in input_batches[0]
            ]
            job.start(*streams, *static_dfs).awaitTermination()

        def fail_after_write(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        def fail_before_write(batch_df, batch_id):
            batch_df.collect()
            raise RuntimeError("stopped on purpose")

        for input_batch in input_batches:
            for name, rows in input_batch.items():
                make_raw_table(spark, name, rows).write.parquet(
                    str(tmp_path / name), mode="append"
                )
            for failing_apply in (
                (fail_before_write, fail_after_write)
                if input_batch is input_batches[1]
                else ()
            ):
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    patch.setattr(job, "apply", failing_apply)
                    process_available()
            process_available()
        return job.read()

    return run


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of each StoredTable scan, in call order."""
    files_per_scan = []
    original_scan = StoredTable._scan

    def record_scan(*args):
        files_per_scan.append((df := original_scan(*args)).inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    return files_per_scan


def read_batch_output(spark, output_dir, batch_id):
    return spark.read.parquet(
        *map(str, Path(output_dir, "data").glob(f"write=v{batch_id}-*"))
    )


def test_new_booking_does_not_read_or_rewrite_other_keys(
    spark, follow, output, files_read
):
    history = [{"flight_number": str(number)} for number in range(50)]
    assert (
        follow(
            BookingTotals(spark, output), {"bookings": history}, {"bookings": [{}]}
        ).count()
        == 50
    )
    assert not any(files_read[:-1]) and collect_column(
        read_batch_output(spark, output, 1), "pnr_rows", "dest"
    ) == [2]


def test_late_flight_reads_and_updates_only_affected_rolling_windows(
    spark, follow, output, files_read
):
    history = [
        {"dep": f"{START + timedelta(day):%F %R}", "dest": dest}
        for day in range(365)
        for dest in ("BBB", "CCC")
    ]
    late_rows = [{"dep": "2024-07-27 10:00", "cancelled": "1"}]
    rates_df = follow(
        RouteRates(spark, output), {"flights": history}, {"flights": late_rows}
    )
    assert_same_rows(
        rates_df,
        route_history(
            build_labelled_flights(
                make_raw_table(spark, "flights", history + late_rows)
            )
        ),
    )
    scanned_partitions = {
        Path(file).parent.name
        for files in files_read[:-1]
        for file in files
        if "/calendar/" not in file
    }
    assert scanned_partitions == {"part=2024-06", "part=2024-07", "part=2024-08"}
    assert read_batch_output(spark, output, 1).count() == 28


def test_flight_lookup_reads_only_matching_id_range(spark):
    flight_lookup = FlightsById(
        spark.range(800).selectExpr("id * id AS flight_id", "id"), flights_per_range=100
    )
    joined_df = flight_lookup.join(spark.range(1).selectExpr("250000L AS flight_id"))
    assert (
        joined_df.collect() == [(250_000, 500)]
        and spark.read.parquet(*joined_df.inputFiles()).count() <= 150
    )


def test_streaming_booking_totals_match_batch_result(spark, follow, output):
    first_batch = [
        {"total_pax": "2"},
        {"company_id": None},
        {"flight_number": "2", "is_child": "Y"},
    ]
    second_batch = [
        {"total_pax": "2"},
        {"company_id": "NA", "ssr_wheelchair": "1"},
        {"origin": "aaa ", "total_pax": "?"},
    ]
    totals_df = follow(
        BookingTotals(spark, output),
        {"bookings": first_batch},
        {"bookings": second_batch},
    )
    assert_same_rows(
        totals_df,
        booking_totals(
            standardize_bookings(
                make_raw_table(spark, "bookings", first_batch + second_batch)
            )
        ),
    )


def test_bag_messages_are_deduplicated_regardless_of_lateness(spark, follow, output):
    message = {
        "bag_tag_number": "1",
        "bag_count": "3",
        "transfer_bag_count": "1",
        "checked_bag_count": "2",
    }
    first_batch = [message, message, message | {"date": "TBD"}, message | {"dest": ""}]
    second_batch = [
        message | {"received_at": datetime(2030, 1, 1)},
        message | {"origin": "aaa"},
    ]
    totals_df = follow(
        BagTotals(spark, output),
        {"bags": first_batch},
        {"bags": second_batch},
        {"bags": first_batch + second_batch},
    )
    assert_same_rows(
        totals_df, [("ZZ", "1", "AAA", "BBB", date(2024, 3, 1), 2, 6.0, 2.0, 4.0, 0.5)]
    )
    state_df = (
        spark.read.format("statestore")
        .load(f"{output}/checkpoint")
        .select("key.*", "value.*")
    )
    assert [dtype for _, dtype in state_df.dtypes] == ["binary", "timestamp"]


def test_congestion_counts_departures_and_arrivals_independently(spark, follow, output):
    first_batch = [{"dep": "2024-03-10 02:30", "arr": "2024-04-01 00:59"}]
    second_batch = [
        {"dep": "2024-03-10 02:00", "cancelled": "1"},
        {"origin": None, "dest": "AAA", "arr": "2024-03-10 02:59"},
    ]
    congestion_df = follow(
        HourlyCongestion(spark, output),
        {"flights": first_batch},
        {"flights": second_batch},
    )
    assert_same_rows(
        congestion_df,
        [
            ("AAA", datetime(2024, 3, 10, 2), 1, 2, 1),
            ("BBB", datetime(2024, 4, 1), 1, 0, 0),
        ],
    )


def test_late_flight_updates_route_rates_in_later_months(spark, follow, output):
    first_batch = [
        {"dep": f"{START + timedelta(7 * week):%F %R}", "cancelled": str(week % 3)}
        for week in range(35)
    ]
    second_batch = [
        {"dep": "2024-04-02 10:00", "diversion_flag": "1"},
        first_batch[9],
        first_batch[0] | {"dest": "CCC"},
        {},
    ]
    rates_df = follow(
        RouteRates(spark, output), {"flights": first_batch}, {"flights": second_batch}
    )
    assert_same_rows(
        rates_df,
        route_history(
            build_labelled_flights(
                make_raw_table(spark, "flights", first_batch + second_batch)
            )
        ),
    )


def test_late_score_evicts_lowest_ranked_flight_from_watch_list(spark, follow, output):
    flights_df = make_raw_table(
        spark, "flights", [{"dep": "2024-03-01 10:00"}] * 13 + [{}]
    )
    first_batch = [
        {"flight_id": flight_id, "probability": 0.5} for flight_id in range(1, 12)
    ]
    late_scores = {12: 0.9, 13: float("nan"), 14: 1.0, 99: 1.0}
    second_batch = [
        {"flight_id": flight_id, "probability": probability}
        for flight_id, probability in late_scores.items()
    ]
    watch_list_df = follow(
        WatchLists(spark, output),
        {"flight_risks": first_batch},
        {"flight_risks": second_batch},
        static_dfs=[flights_df],
    )
    assert collect_column(watch_list_df, "flight_id", "rank_at_origin") == [
        12,
        *range(1, 10),
    ]


def test_scores_join_outcomes_across_batches_within_seven_days(spark, follow, output):
    def make_flight(flight_id, **offset):
        received_at = START + timedelta(**offset)
        return {
            "flight_id": flight_id,
            "dep": "2024-03-01 10:00",
            "cancelled": str(flight_id),
            "received_at": received_at,
        }

    def make_risk(flight_id, **offset):
        return {
            "flight_id": flight_id,
            "probability": flight_id / 20,
            "received_at": START + timedelta(**offset),
        }

    # Days 5 to 12 span the start of daylight saving time in the session time zone.
    outcomes_df = follow(
        BucketOutcomes(spark, output),
        {
            "flights": [make_flight(1, days=5), make_flight(3, days=5)],
            "flight_risks": [make_risk(2, days=5)],
        },
        {
            "flights": [make_flight(2, days=12)],
            "flight_risks": [make_risk(1, days=12), make_risk(3, days=12, seconds=1)],
        },
        {"flights": [make_flight(6, days=90)], "flight_risks": [make_risk(6, days=90)]},
    )
    assert_same_rows(outcomes_df, [(date(2024, 3, 1), "Low", 3, 1, 1 / 3, 15.0)])


def test_rows_beyond_allowed_lateness_are_reported(spark, follow, output):
    def make_batch(flight_id, day):
        row = {"flight_id": flight_id, "received_at": START + timedelta(day)}
        return {
            "flights": [row | {"dep": "2024-03-01 10:00"}],
            "flight_risks": [row | {"probability": 0.1}],
        }

    job = BucketOutcomes(spark, output)
    assert (
        follow(job, make_batch(1, 10), make_batch(2, 7), make_batch(3, 9.5))
        .first()
        .flights
        == 2
    )
    assert_same_rows(
        job.late_rows().select("stream", "flight_id"),
        [("flights", 2), ("flight_risks", 2)],
    )


def test_streaming_scores_match_in_memory_model(
    spark, medium_extract, tmp_path, output
):
    flights_df = read_table(spark, medium_extract, "flights")
    is_new = F.year("received_at") > 2024
    history_df = flights_df.where(~is_new)
    new_df = flights_df.where(is_new)
    source_dir = str(tmp_path / "flights")
    job = LiveScores(spark, output)
    with pytest.raises(InputError, match="train one first"):
        job.forecaster()

    for batch_filter in ("month(received_at) = 1", "month(received_at) > 1"):
        new_df.where(batch_filter).write.parquet(source_dir, mode="append")
        job.train_once(history_df)
        job.start(read_raw_stream(spark, source_dir, "flights")).awaitTermination()
    assert len(list(Path(output).glob("model-*"))) == 1

    expected_df = with_forecast(
        build_labelled_flights(new_df),
        fit_forecaster(build_labelled_flights(history_df)),
    )
    assert_same_rows(
        job.read().select("flight_id", "fds"),
        expected_df.selectExpr("flight_id", "100 * forecast_probability AS fds"),
    )
    scores_pdf = job.read().toPandas()
    assert pairwise_roc_auc(scores_pdf.fds, scores_pdf.difficult) > 0.6


def test_forecaster_trained_on_single_class_scores_fifty(spark, tmp_path, output):
    make_raw_table(spark, "flights", [{"cancelled": "1"}]).write.parquet(
        str(tmp_path / "flights")
    )
    job = LiveScores(spark, output)
    job.train_once(make_raw_table(spark, "flights", [{}, {}]))
    job.start(
        read_raw_stream(spark, str(tmp_path / "flights"), "flights")
    ).awaitTermination()
    assert job.read().collect() == [(1, 1, 50, "Medium")]
