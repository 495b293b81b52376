from datetime import datetime
from pathlib import Path

import pytest

from rampwise import cli
from rampwise.model.ensemble import DifficultyModel
from rampwise.sources.score_file import read_score_file
from rampwise.streaming.loads import BookingTotals
from tests.support import make_raw_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_commands_share_artifacts_through_output_folder(small_extract, output):
    cli.main(["train", small_extract, output, "--trees", "10"])
    cli.main(["explain", output])
    cli.main(["rank", output])
    written_tables = {marker.parent.stem for marker in Path(output).glob("*/_SUCCESS")}
    assert {
        "features",
        "model",
        "feature_importance",
        "score_explanations",
        "daily_rankings",
    } <= written_tables


def write_synthetic_extract(folder: Path, month: int) -> str:
    """Write a synthetic CSV extract in which small aircraft depart 35 minutes late, and return its path."""
    folder.mkdir()
    key_columns = "carrier,flight,origin,dest,scheduled_departure_date_local"
    flights = [
        f"{key_columns},scheduled_departure_datetime_local,actual_departure_datetime_local,total_seats,gate.no"
    ]
    for day in range(1, 29):
        for hour, minute, seats in ((4, 35, 50), (5, 0, 200), (6, 35, 50), (7, 0, 200)):
            departure_times = (
                f"{month}/{day}/2024 {hour}:00,{month}/{day}/2024 {hour}:{minute:02}"
            )
            flights.append(
                f"ZZ,1,AAA,BBB,2024-0{month}-{day:02},{departure_times},{seats},007"
            )
    (folder / "flights.csv").write_text("\n".join(flights))
    for name in ("pnr_flights", "bags"):
        (folder / f"{name}.csv").write_text(
            f"{key_columns}\nZZ,1,AAA,BBB,2024-0{month}-01\nZZ,1,AAA,BBB,2024-0{month}-02"
        )
    (folder / "airports.csv").write_text("airport_iata_code,city\nAAA,Alpha")
    return str(folder)


def test_model_trained_with_custom_options_scores_new_extract(spark, tmp_path, output):
    options = [
        "--time-formats",
        "M/d/yyyy H:mm",
        "--delay-minutes",
        "30",
        "--dated-loads",
        "--keep-columns",
    ]
    model_path = str(tmp_path / "model")
    new_extract = write_synthetic_extract(tmp_path / "new", 9)
    with pytest.raises(SystemExit, match="model.parquet is absent"):
        cli.main(["predict", model_path, new_extract, output])
    cli.main(
        [
            "train",
            write_synthetic_extract(tmp_path / "old", 8),
            model_path,
            *options,
            "--inputs",
            "total_seats",
        ]
    )
    cli.main(["predict", model_path, new_extract, output, *options])

    assert DifficultyModel.load(spark, model_path).inputs == ["total_seats"]
    scored = (
        read_score_file(spark, f"{output}/flight_scores.csv")
        .orderBy("dep_ts")
        .collect()
    )
    assert [(row.difficult, row.fds_bucket) for row in scored] == [
        (1, "High"),
        (0, "Low"),
    ] * 56
    first_row = [
        scored[0][name]
        for name in ("dep_ts", "pnr_rows", "gate.no", "dep_city", "arr_city")
    ]
    assert first_row == [datetime(2024, 9, 1, 4), 1, "007", "Alpha", None]


def test_follow_processes_available_data_and_stops(spark, tmp_path, output):
    make_raw_table(spark, "bookings", [{}, {}]).write.parquet(
        str(tmp_path / "bookings")
    )
    cli.main(["follow", "booking-totals", str(tmp_path), output])
    assert BookingTotals(spark, output).read().first().pnr_rows == 2


def test_show_prints_query_result(small_extract, capsys):
    cli.main(["show", "bucket_totals", small_extract])
    assert "Medium" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(output):
    with pytest.raises(SystemExit, match="rampwise: .* is absent"):
        cli.main(["insights", output])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["show", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in cli.QUERIES.items()
    )
