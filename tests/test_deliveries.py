"""Test CSV ingestion against Python's csv module. The inline files are synthetic and intentionally malformed."""

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rampwise.columns import FLIGHT_KEY
from rampwise.features.flights import with_difficulty
from rampwise.features.loads import bag_totals, booking_totals
from rampwise.functions.parsing import MISSING_MARKERS
from rampwise.plans.ingest import extract_cells, ingest
from rampwise.sources.csv_files import read_inbox
from rampwise.sources.csv_reports import read_report, report_path
from rampwise.sources.deliveries import Deliveries
from rampwise.sources.discovery import select_source_files
from rampwise.sources.headers import (
    AIRCRAFT,
    ARRIVAL,
    COMPANY,
    DEPARTURE,
    DEST,
    KEY_FIELDS,
    SCHEDULE_FIELDS,
)
from rampwise.sources.standard import DELAYS
from rampwise.sources.tables import read_table
from rampwise.storage import materialize
from tests.plain_python import flag, number, text, time
from tests.support import assert_same_rows, table

SCHEMA = "file_id long, folder string, file_name string, file_bytes binary"
KEY_HEADER = b"carrier,Flight,Origin,Destination"
VALID_FILES = {
    "Flight Level Data.csv": KEY_HEADER
    + b",Scheduled Dep Time Local\n zz ,007,aaa,BBB,2024-03-01 10:00\n,,,,\n",
    "PNR+Flight+Level+Data.csv": KEY_HEADER
    + b",WCH,ssr_wheelchair,total_pax,total_pax\nzz,007,AAA,BBB,Y,0,2,9\nzz\n",
    "bags.csv": KEY_HEADER + b",transfer_bag\r\n",
}
QUOTES_AND_BLANKS = '\ufeff\n\na,"b,\r\nc",a\r\n\r\n"NA", NA,007\n""\n \n"""x""","y\r\n\nz",é\u2028\n,\n"$1\\"'
EDGE_CASE_FOLDERS = {
    "sound": VALID_FILES
    | {"old flights.csv": b"ignored", "bags.CSV": b"", "bags.csv.bak": b""},
    "no bags": {
        name: content for name, content in VALID_FILES.items() if name != "bags.csv"
    },
    "two bags": VALID_FILES | {"more bags.csv": b"", "Flight Level Data.csv": b""},
    "overlong": VALID_FILES
    | {"bags.csv": KEY_HEADER + b"\na,b,c,d,\n", "Flight Level Data.csv": KEY_HEADER},
    "no key": VALID_FILES | {"bags.csv": b"carrier,Flight,weight\n"},
    "strays": {
        "empty.csv": b"",
        "blank.csv": b"\xef\xbb\xbf\r\n\n",
        "latin.csv": b"\xef\xbb\xbfcity,\nS\xe3o,\x85\n",
        "marks.csv": QUOTES_AND_BLANKS.encode(),
        "long.csv": b'note\n"' + b'a""\n' * 20_000 + b'"\n',
    },
}


def parse_csv(content: bytes):
    """Return the encoding, header and records, or None if the file is unreadable."""
    try:
        encoding, decoded = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, decoded = "latin-1", content.decode("latin-1")
    rows = [row for row in csv.reader(io.StringIO(decoded, newline="")) if row]
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    return (
        encoding,
        rows[0],
        [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]],
    )


def find_matching_column(header, *patterns):
    """Return the first column name that contains every word of any pattern, or None."""
    matches = (
        name
        for name in header
        for pattern in patterns
        if all(word in name.lower() for word in pattern.split())
    )
    return next(matches, None)


@pytest.fixture(scope="module")
def file_rows(medium_extract):
    edge_cases = [
        (folder, name, content)
        for folder, files in EDGE_CASE_FOLDERS.items()
        for name, content in files.items()
    ]
    extract_rows = pq.read_table(f"{medium_extract}/csv_files.parquet").to_pylist()
    return [tuple(row.values()) for row in extract_rows] + [
        (-i, *row) for i, row in enumerate(edge_cases, start=1)
    ]


@pytest.fixture(scope="module")
def files(spark, file_rows):
    return materialize(table(spark, SCHEMA, file_rows))


@pytest.fixture(scope="module")
def deliveries(files):
    return Deliveries.inspect(files)


@pytest.fixture(scope="module")
def chosen(files, file_rows):
    """Return the ID, header and records of each readable selected file, keyed by folder and role."""
    parsed = {file_id: parse_csv(content) for file_id, _, _, content in file_rows}
    folders = defaultdict(dict)
    for source_file in select_source_files(files).collect():
        if parsed.get(source_file.file_id):
            folders[source_file.folder][source_file.file_role] = (
                source_file.file_id,
                *parsed[source_file.file_id][1:],
            )
    return folders


@pytest.fixture(scope="module")
def accepted(chosen):
    return {
        folder: roles
        for folder, roles in chosen.items()
        if len(roles) == 3
        and DEPARTURE.find(roles["flights"][1])
        and all(
            field.find(header)
            for _, header, _ in roles.values()
            for field in KEY_FIELDS
        )
    }


def get_keyed_records(accepted, role):
    """Yield (folder, flight key, record number, values) for a role, using the first of any duplicate columns."""
    for folder, roles in accepted.items():
        _, header, records = roles[role]
        for record_no, record in enumerate(records, start=1):
            values = {name: record[header.index(name)] for name in header}
            company, flight, *codes = (
                text(values[field.find(header)]) for field in KEY_FIELDS
            )
            yield folder, (
                company,
                flight,
                *(code and code.upper() for code in codes),
            ), record_no, values


def group_records(accepted, role):
    groups = defaultdict(list)
    for folder, key, _, values in get_keyed_records(accepted, role):
        groups[folder, *key].append(values)
    return groups.items()


def sum_column(records, column):
    return float(sum(number(record.get(column)) or 0 for record in records))


def count_true_flags(records, column):
    return sum(flag(record.get(column)) for record in records)


def test_header_matching_prefers_exact_name_then_pattern_order_then_column_order():
    assert COMPANY.find(["carrier", "Airline ID", "company_id"]) == "company_id"
    assert COMPANY.find(["carrier", "Airline ID"]) == "Airline ID"
    assert (
        DEST.find(["alternate_dest", "scheduled_arrival_station_code"])
        == "scheduled_arrival_station_code"
    )
    assert DEST.find(["alternate_dest", "Destination"]) == "alternate_dest"
    assert AIRCRAFT.find([" aircraft"]) is None


def test_extract_cells_preserves_content_and_reports_unreadable_files(
    spark, files, file_rows, output
):
    expected, unreadable_ids = [], set()
    for file_id, _, name, content in file_rows:
        if name.endswith(".csv") and (parsed := parse_csv(content)):
            encoding, header, records = parsed
            expected += [
                (
                    file_id,
                    record_no,
                    column_no,
                    column,
                    None if cell in ("", *MISSING_MARKERS) else cell,
                    encoding,
                )
                for record_no, record in enumerate(records, start=1)
                for column_no, (column, cell) in enumerate(zip(header, record), start=1)
            ]
        elif name.endswith(".csv"):
            unreadable_ids.add(str(file_id))
    assert_same_rows(extract_cells(files, output), expected)

    report = read_report(spark, report_path(output, "unreadable_files")).collect()
    assert {row.file_id for row in report} == unreadable_ids
    assert {("strays", "no_header"), ("overlong", "overlong_record")} <= {
        (row.folder, row.problem) for row in report
    }


def test_header_mapping_is_resolved_per_file(deliveries, chosen):
    expected = [
        (file_id, field.name, field.find(header), field.required)
        for roles in chosen.values()
        for role, (file_id, header, _) in roles.items()
        for field in KEY_FIELDS + (SCHEDULE_FIELDS if role == "flights" else ())
    ]
    assert_same_rows(deliveries.header_mapping(), expected)


def test_ingest_is_idempotent_and_all_or_nothing_per_folder(
    spark, files, accepted, output
):
    ingest(files, output)
    summary = ingest(files, output)
    expected = [
        (
            folder,
            "loaded",
            *(len(roles[role][2]) for role in ("flights", "bookings", "bags")),
        )
        for folder, roles in accepted.items()
    ]
    assert_same_rows(summary.filter("status = 'loaded'"), expected)
    assert_same_rows(
        summary.filter(summary.folder.isin(*EDGE_CASE_FOLDERS)),
        [
            ("sound", "loaded", 2, 2, 0),
            ("no bags", "missing_file", None, None, None),
            ("two bags", "ambiguous_file", None, None, None),
            ("overlong", "unreadable_file", None, None, None),
            ("no key", "missing_key", None, None, None),
            ("strays", "missing_file", None, None, None),
        ],
    )
    stored = (
        read_table(spark, output, "flights")
        .filter("folder = 'sound' AND record_no = 1")
        .first()
    )
    assert (stored.file_name, stored.flight_number) == ("Flight Level Data.csv", "007")
    assert (stored.company_id, stored.scheduled_departure_airport_code) == ("zz", "AAA")


def test_rejections_list_available_files_and_columns(deliveries):
    rejections = deliveries.rejections().filter("folder IN ('no bags', 'no key')")
    missing = "scheduled_departure_airport_code, scheduled_arrival_airport_code"
    assert_same_rows(
        rejections,
        [
            ("no bags", "bags", "missing_file", None, None, name)
            for name in EDGE_CASE_FOLDERS["no bags"]
        ]
        + [
            ("no key", "bags", "missing_key", "bags.csv", missing, name)
            for name in ("carrier", "Flight", "weight")
        ],
    )


def test_delivered_flights_use_columns_available_in_each_file(deliveries, accepted):
    def get_delay_minutes(values, direction, scheduled):
        if f"actual_{direction}_delay_minutes" in values:
            return number(values[f"actual_{direction}_delay_minutes"])
        actual = time(values.get(f"actual_{direction}_datetime_local"))
        return (
            (actual - scheduled).total_seconds() / 60 if actual and scheduled else None
        )

    expected = []
    for folder, key, record_no, values in get_keyed_records(accepted, "flights"):
        dep_ts, arr_ts = (
            time(values.get(field.find(list(values)))) for field in (DEPARTURE, ARRIVAL)
        )
        dep_delay = get_delay_minutes(values, "departure", dep_ts)
        turn = number(
            values.get(
                "planned_ground_time_minutes",
                values.get("scheduled_ground_time_minutes"),
            )
        )
        difficult = (
            (dep_delay or 0) >= 45
            or flag(values.get("cancellation_flag"))
            or flag(values.get("diversion_flag"))
        )
        expected.append(
            (
                folder,
                record_no,
                *key,
                dep_ts,
                dep_delay,
                get_delay_minutes(values, "arrival", arr_ts),
                turn,
                int(difficult),
            )
        )
    columns = [
        "folder",
        "record_no",
        *FLIGHT_KEY,
        "dep_ts",
        *DELAYS,
        "planned_turn_minutes",
        "difficult",
    ]
    assert_same_rows(with_difficulty(deliveries.flights()).select(columns), expected)


def test_delivered_bookings_match_special_request_columns_by_name(deliveries, accepted):
    expected = []
    for key, records in group_records(accepted, "bookings"):
        header = list(records[0])
        wheelchairs = count_true_flags(
            records, find_matching_column(header, "ssr", "wheelchair", "wch")
        )
        minors = count_true_flags(
            records, find_matching_column(header, "umnr", "unaccompanied")
        )
        passengers = (
            sum_column(records, "total_pax")
            if "total_pax" in header
            else float(len(records))
        )
        child_counts = count_true_flags(records, "is_child"), sum_column(
            records, "lap_child_count"
        )
        expected.append(
            (
                *key,
                len(records),
                passengers,
                *child_counts,
                wheelchairs,
                minors,
                wheelchairs / len(records),
            )
        )
    assert_same_rows(
        booking_totals(deliveries.bookings(), ["folder", *FLIGHT_KEY]), expected
    )


def test_delivered_bag_transfer_metrics_require_transfer_and_checked_columns(
    deliveries, accepted
):
    expected = []
    for key, records in group_records(accepted, "bags"):
        header = list(records[0])
        total_bags = (
            sum_column(records, "bag_count")
            if "bag_count" in header
            else float(len(records))
        )
        special_bags = count_true_flags(records, "special_bag_flag")
        columns = find_matching_column(header, "transfer bag"), find_matching_column(
            header, "checked bag"
        )
        transfer, checked = (sum_column(records, column) for column in columns)
        transfer_metrics = (
            (transfer, checked, checked and transfer / checked)
            if all(columns)
            else (None, None, None)
        )
        expected.append(
            (
                *key,
                total_bags,
                special_bags,
                total_bags and special_bags / total_bags,
                *transfer_metrics,
            )
        )
    assert_same_rows(bag_totals(deliveries.bags(), ["folder", *FLIGHT_KEY]), expected)


def test_read_inbox_reads_nested_folders(spark, tmp_path):
    folder = tmp_path / "partner é" / "week 1"
    folder.mkdir(parents=True)
    for name, content in VALID_FILES.items():
        (folder / name).write_bytes(content)
    inbox = read_inbox(spark, str(tmp_path))
    assert_same_rows(
        inbox.drop("file_id"),
        [(f"file:{folder}", name, content) for name, content in VALID_FILES.items()],
    )


def test_empty_inbox_file_is_reported_as_unreadable_not_missing(spark, tmp_path):
    for i, (name, content) in enumerate(VALID_FILES.items()):
        (tmp_path / name).write_bytes(content if i else b"")
    inspected = Deliveries.inspect(read_inbox(spark, str(tmp_path)), keep_records=False)
    assert inspected.folders().collect() == [(f"file:{tmp_path}", "unreadable_file")]
