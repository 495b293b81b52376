"""Tests for file sources and stored tables. All file contents are synthetic, and some are deliberately malformed."""

import csv
import gzip
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rampwise.errors import InputError, MissingColumnsError
from rampwise.session import changed_settings, run_concurrently
from rampwise.sources.csv_folder import CsvFolder
from rampwise.sources.csv_records import read_text_csv
from rampwise.sources.csv_reports import read_report, report_path, write_report
from rampwise.sources.score_file import read_score_file, write_score_file
from rampwise.sources.standard import (
    normalize_timestamps,
    standardize_airports,
    standardize_bookings,
    standardize_flights,
)
from rampwise.sources.stored_table import StoredTable
from rampwise.storage import (
    CHECKPOINT_DIR_KEY,
    exists,
    materialize_with_cleanup,
    materialize,
    publish_note,
    read_text_file,
    new_scratch_path,
    staged,
)
from tests.support import assert_same_rows, collect_column, make_raw_table, table


def read_report_text(report_dir: str) -> str:
    return "".join(part.read_text() for part in sorted(Path(report_dir).glob("part-*")))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark, spark.range(1, numPartitions=1)) as df:
        (file,) = df.inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)


def test_cleanup_keeps_result_and_deletes_scratch_tables_from_worker_threads(spark):
    scratch_files = []

    def job():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_with_cleanup(spark, job).count() == 3
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)


def test_large_text_file_is_read_without_truncation(spark, output):
    publish_note(spark, output, "é" * 100_000)
    assert read_text_file(spark, output) == "é" * 100_000


def test_publish_note_does_not_overwrite_existing_file(spark, output):
    publish_note(spark, output, "first")
    with pytest.raises(FileExistsError):
        publish_note(spark, output, "second")
    assert read_text_file(spark, output) == "first"


def test_standardize_flights_resolves_aliases_and_defaults_missing_columns(spark):
    header = [
        "Airline ID",
        "FlightNo",
        "sched.org",
        "Destination",
        "Scheduled Dep Time Local",
    ]
    raw_df = table(
        spark,
        "a string, b int, c string, d string, e string",
        [(" zz ", 7, " aaa", "b", "2024-03-01T10:00Z")],
    )
    flight = standardize_flights(raw_df.toDF(*header)).first()
    assert (flight.company_id, flight.flight_number, flight.origin, flight.dest) == (
        "zz",
        "7",
        "AAA",
        "B",
    )
    assert (flight.dep_ts, flight.arr_ts, flight.total_seats) == (
        datetime(2024, 3, 1, 10),
        None,
        None,
    )
    assert (flight.actual_departure_delay_minutes, flight.cancellation_flag) == (
        None,
        0,
    )
    assert flight.flight_id is not None


def test_normalize_timestamps_accepts_custom_formats(spark):
    timestamps = [
        "3/10/2024 2:30",
        "2024-03-10 02:30:00.250",
        "2024-03-10T02:30Z",
        "2/30/2024 2:30",
    ]
    raw_df = make_raw_table(
        spark, "flights", [{"dep": timestamp} for timestamp in timestamps]
    )
    raw_df = normalize_timestamps(
        raw_df,
        ["scheduled_departure_datetime_local"],
        ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss.SSS"],
    )
    assert collect_column(standardize_flights(raw_df), "dep_ts") == [
        datetime(2024, 3, 10, 2, 30)
    ] * 3 + [None]


def test_missing_key_error_names_table_and_columns(spark):
    raw_df = table(spark, "carrier string, origin string, dest string", [])
    with pytest.raises(
        MissingColumnsError, match=r"bookings lacks the columns \['flight_number'\]"
    ):
        standardize_bookings(raw_df)
    with pytest.raises(
        MissingColumnsError,
        match=r"flights .*'flight_number', 'scheduled_departure_datetime_local'",
    ):
        standardize_flights(raw_df)


def test_airports_are_deduplicated_by_raw_code_keeping_first_row(spark):
    rows = [
        (2, "AAA", "US"),
        (1, "AAA", "NA"),
        (3, "aaa ", ""),
        (4, "aaa ", "XX"),
        (5, "", "XX"),
        (6, None, "XX"),
    ]
    raw_df = table(
        spark,
        "airport_row long, ` airport_iata_code` string, `iso_country_code\t` string",
        rows,
    )
    assert_same_rows(
        standardize_airports(raw_df), [(1, "AAA", "NA", None), (3, "aaa ", None, None)]
    )


def test_string_airport_row_numbers_are_sorted_numerically(spark):
    schema = "airport_row string, airport_iata_code string, iso_country_code string"
    airport = standardize_airports(
        table(spark, schema, [("10", "AAA", "XX"), ("9", "AAA", "US")])
    ).first()
    assert airport.iso_country_code == "US"


@pytest.mark.parametrize("value", ["one line", "two\nlines"])
def test_score_file_is_splittable_unless_values_contain_newlines(spark, output, value):
    df = spark.range(500, numPartitions=1).select(
        F.expr("double(id) AS fds"), F.lit(value).alias("note")
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        written_df = read_score_file(spark, write_score_file(df, output)).select(
            *df.columns
        )
        assert (written_df.rdd.getNumPartitions() > 1) == ("\n" not in value)
        assert_same_rows(written_df, df)


def test_write_report_overwrites_and_keeps_header_when_empty(spark, output):
    df = table(spark, "a int, b string", [(1, "x")])
    write_report(df, output, "report")
    assert write_report(df.filter("a > 1").orderBy("a"), output, "report").isEmpty()
    assert read_report_text(report_path(output, "report")) == "a,b\n"


@pytest.mark.parametrize("value", ['São, "x"', "two\nlines"])
def test_gzip_files_are_read_transparently(spark, output, value):
    df = table(spark, "fds string, note string", [("1.5", value), ("2.5", None)])
    path = write_score_file(df, output, compressed=True)
    assert all(
        gzip.decompress(part.read_bytes()).startswith(b"company_id,")
        for part in Path(path).glob("part-*")
    )
    assert_same_rows(read_text_csv(spark, path).select("fds", "note"), df)
    assert collect_column(read_score_file(spark, path), "note", "fds") == [value, None]


def test_large_compressed_report_is_read_in_multiple_partitions(spark, output):
    written_df = write_report(
        spark.range(300_000, numPartitions=1), output, "numbers", compressed=True
    )
    assert written_df.rdd.getNumPartitions() > 1 and written_df.count() == 300_000


def test_read_report_rejects_missing_and_partially_written_reports(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        read_report(spark, str(tmp_path / "report.csv"))
    (tmp_path / "part-0.csv").write_text("a\n1\n")
    with pytest.raises(InputError, match="half-written"):
        read_report(spark, str(tmp_path))


def test_score_file_round_trip_preserves_values(spark, output):
    schema = """company_id string, flight_number string, origin string, dest string, dep_ts timestamp_ntz,
        arr_ts timestamp_ntz, fds double, fds_bucket string, flight_id long, dep_date date, pnr_rows long,
        dep_iso_country_code string, route_ab string"""
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 1)
    min_ts = datetime(1, 1, 1)
    rows = [
        (
            "#z",
            "0042",
            'a"b',
            "c,d",
            dst_gap_ts,
            min_ts,
            100 / 7,
            "Low",
            2**62 + 1,
            date(999, 1, 1),
            3,
            "NA",
            "É→B",
        ),
        (
            "a\nb",
            "a\r\nb",
            "a\rb",
            "a\\",
            None,
            None,
            1e-20,
            "Low",
            2,
            None,
            None,
            " X ",
            '""',
        ),
        (None, None, None, None, None, None, 0.0, None, 3, None, None, None, None),
    ]
    scored_df = table(spark, schema, rows)
    assert_same_rows(
        read_score_file(spark, write_score_file(scored_df, output)), scored_df
    )


def test_score_file_writes_leading_columns_even_if_missing(spark, output):
    path = write_score_file(
        table(spark, "note string, fds double, dest string", [("x", 1.5, "BBB")]),
        output,
    )
    assert read_report_text(path).splitlines() == [
        "company_id,flight_number,scheduled_departure_airport_code,scheduled_arrival_airport_code,"
        "scheduled_departure_datetime_local,scheduled_arrival_datetime_local,fds,fds_bucket,note",
        ",,,BBB,,,1.5,,x",
    ]


def test_csv_reader_detects_encoding_per_part_and_numbers_rows_in_order(
    spark, tmp_path
):
    folder = tmp_path / "Cities [new] 100%+.csv"
    folder.mkdir()
    parts = {
        "part-0": "city,code\r\nSão,007\r\n\r\n".encode("latin-1"),
        "part-1": '\ufeffcity,code\n"Tromsø, ""north""",NA\n'.encode(),
        "part-2": '\ufeffcity,code\n"two\nlines", 1\nshort\n'.encode(),
        "_SUCCESS": b"",
    }
    for name, content in parts.items():
        (folder / name).write_bytes(content)
    df = read_text_csv(spark, str(folder), row_number="row")
    assert df.columns == ["city", "code", "row"]
    expected = [
        ("São", "007", 1),
        ('Tromsø, "north"', "NA", 2),
        ("two\nlines", " 1", 3),
        ("short", None, 4),
    ]
    assert_same_rows(df, expected)


def test_large_csv_rows_are_numbered_in_order_across_partitions(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("n\n" + "".join(f"{n}\n" for n in range(1, 2001)))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert read_text_csv(spark, str(path)).rdd.getNumPartitions() > 4
        assert collect_column(read_text_csv(spark, str(path), "row"), "n", "row") == [
            str(n) for n in range(1, 2001)
        ]


def test_long_csv_header_preserves_all_columns(spark, tmp_path):
    column_names = [
        *(f"{'n' * 2000}{i}" for i in range(100)),
        'a "quoted", name',
        "cancellation_flag",
    ]
    with open(tmp_path / "wide.csv", "w", newline="") as file:
        csv.writer(file).writerows([column_names, range(len(column_names))])
    df = read_text_csv(spark, file.name)
    assert df.columns == column_names and df.first().cancellation_flag == "101"


@pytest.mark.parametrize("records", ["1,2\n3,4,5", '"1,1",2,', '"1\n1",2\n3,"4\n4",5'])
def test_csv_reader_rejects_records_with_extra_fields(spark, tmp_path, records):
    (tmp_path / "bad.csv").write_text(f"a,b\n{records}\n")
    with pytest.raises(
        InputError, match="bad.csv has an overlong record: 3 fields, not 2"
    ):
        read_text_csv(spark, str(tmp_path / "bad.csv"))


def test_csv_with_quote_in_unquoted_field_remains_splittable(spark, tmp_path):
    path = tmp_path / "bags.csv"
    path.write_text("n,size\n" + '1,24" bag\n2,"a, b"\n' * 500)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_text_csv(spark, str(path))
        assert df.inputFiles() == [path.as_uri()] and df.rdd.getNumPartitions() > 4
        assert_same_rows(df, [("1", '24" bag'), ("2", "a, b")] * 500)


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, many_slices):
    rng = random.Random(4)
    tokens = ["a", ",", '"', "\n", "\r\n", " "]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(3)]
        for _ in range(400)
    ]
    records[200][1] = "longer than a split\n" * 150
    with open(tmp_path / "remarks.csv", "w", newline="") as file:
        csv.writer(file).writerows([["a", "b\nb", "c"], *records])
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_text_csv(spark, file.name, row_number="row")
    assert_same_rows(
        df,
        [(*record, row_number) for row_number, record in enumerate(records, start=1)],
    )


def test_csv_folder_maps_files_to_tables_and_rejects_missing_or_ambiguous_files(
    spark, tmp_path
):
    for name in (
        "Flight Level Data.csv",
        "PNR+Flight+Level+Data.csv",
        "Bag+Level+Data.csv",
    ):
        (tmp_path / name).touch()
    with pytest.raises(InputError, match=r"airports file is missing.*Bag\+Level"):
        CsvFolder.find(spark, str(tmp_path))

    (tmp_path / "Airports Data.csv").touch()
    csv_folder = CsvFolder.find(spark, str(tmp_path))
    assert csv_folder.paths["flights"] == f"{tmp_path}/Flight Level Data.csv"
    assert csv_folder.playbook() is None

    (tmp_path / "Copy of Flight Level Data.csv").touch()
    with pytest.raises(InputError, match="flights file is ambiguous"):
        CsvFolder.find(spark, str(tmp_path))


class TestStoredTable:
    SCHEMA = "month string, key string, value int"

    @pytest.fixture
    def stored(self, spark, output):
        stored = StoredTable(spark, output, "month")
        stored.upsert(
            table(
                spark, self.SCHEMA, [("01", "a", 1), ("02", "b", 2), ("02", None, 3)]
            ),
            ["key"],
        )
        return stored

    def test_upsert_rewrites_only_affected_partitions(self, spark, stored):
        unaffected_files = stored.read(["01"]).inputFiles()
        stored.upsert(
            table(spark, self.SCHEMA, [("02", None, 4), ("03", "c", 5)]), ["key"]
        )
        assert_same_rows(
            stored.read(),
            [("01", "a", 1), ("02", "b", 2), ("02", None, 4), ("03", "c", 5)],
        )
        assert stored.read(["01"]).inputFiles() == unaffected_files

    def test_superseded_paths_exclude_current_version(self, spark, stored):
        (old_partition_dir,) = {
            str(Path(file.removeprefix("file://")).parent)
            for file in stored.read(["02"]).inputFiles()
        }
        stored.upsert(table(spark, self.SCHEMA, [("02", "b", 4)]), ["key"])
        assert stored.superseded() == [
            old_partition_dir,
            f"{stored.path}/manifests/0.json",
        ]

    def test_failed_update_preserves_previous_version(self, spark, stored):
        with pytest.raises(PySparkException):
            updates_df = table(spark, self.SCHEMA, [("02", "b", 9)])
            stored.update(
                updates_df,
                lambda old_df, new_df: old_df.withColumn(
                    "value", F.raise_error("stopped").cast("int")
                ),
            )
        assert collect_column(stored.read(), "value", "value") == [1, 2, 3]

    def test_update_is_idempotent_per_version(self, spark, stored):
        for _ in range(2):
            stored.update(
                table(spark, self.SCHEMA, [("01", "a", 7)]),
                lambda old_df, new_df: old_df.union(new_df),
                version=5,
            )
        assert (stored.version(), collect_column(stored.read(), "value", "value")) == (
            5,
            [1, 2, 3, 7],
        )

    @pytest.mark.parametrize(
        ("month", "version"),
        [("01", 1), (None, 9)],
        ids=["old version", "no partition"],
    )
    def test_upsert_rejects_stale_version_or_null_partition(
        self, spark, stored, month, version
    ):
        stored.upsert(table(spark, self.SCHEMA, [("01", "a", 1)]), ["key"], version=2)
        with pytest.raises(InputError):
            stored.upsert(
                table(spark, self.SCHEMA, [(month, "c", 4)]), ["key"], version
            )

    def test_append_compacts_folders_only_at_merge_threshold(
        self, spark, output, monkeypatch
    ):
        def sum_by_key(df):
            return df.groupBy("month", "key").agg(
                F.sum("value").cast("int").alias("value")
            )

        monkeypatch.setattr("rampwise.sources.stored_table.FOLDERS_PER_MERGE", 2)
        stored = StoredTable(spark, output, "month")
        snapshots = []
        for _ in range(6):
            stored.append(table(spark, self.SCHEMA, [("01", "a", 1)]), sum_by_key)
            snapshots.append(collect_column(stored.read(), "value", "value"))
        assert snapshots == [[1], [2], [1, 2], [4], [1, 4], [2, 4]]

    def test_empty_upsert_initializes_table(self, spark, output):
        stored = StoredTable(spark, output, "month")
        with pytest.raises(InputError):
            stored.read()
        stored.upsert(table(spark, self.SCHEMA, []), ["key"])
        assert_same_rows(stored.read(), table(spark, self.SCHEMA, []))
