import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rampwise.features.table import build_feature_table
from rampwise.session import changed_settings, start_session
from rampwise.sources.tables import read_raw_tables
from rampwise.storage import materialize
from tests.support import get_extract_folder

# Synthetic edge cases for parsing, sorting and CSV handling.
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "NA",
        "all",
        'a"b',
        "x,y",
        "two\r\nlines",
        "back\\",
        "#c",
        "\N{GRINNING FACE}",
        "é\N{EM SPACE}",
    ),
    *(
        "1e3",
        "-0",
        "+1",
        ".5",
        "1e999",
        "0x10",
        "-5",
        "2024-02-30",
        "1582-10-10 10:00",
        "2024-03-10 02:30",
    ),
)
EDGE_CASE_PROBABILITIES = (None, float("nan"), float("inf"), -0.0, 0.3333, 0.6666, 5.0)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = start_session("local[4]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as a large table would."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def small_extract():
    return get_extract_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_extract():
    return get_extract_folder("sf0.01")


@pytest.fixture(scope="session")
def dirty_extract(medium_extract, tmp_path_factory):
    """Copy the medium extract in random row order, replacing 1% of string and float values with edge cases."""
    output_dir = tmp_path_factory.mktemp("dirty")
    rng = random.Random(1)
    edge_cases_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_PROBABILITIES,
    }
    clean_tables = ("csv_files", "driver_playbook", "airport_time_zones")
    link_tables = ("flight_aircraft", "bag_owners")
    for name in (
        "flights",
        "bookings",
        "bags",
        "booking_remarks",
        "flight_risks",
        "airports",
        *clean_tables,
        *link_tables,
    ):
        table = pq.read_table(f"{medium_extract}/{name}.parquet")
        rows = rng.sample(table.to_pylist(), table.num_rows)
        for field in table.schema:
            if field.type in edge_cases_by_type and name not in clean_tables:
                for row in rng.sample(rows, len(rows) // 100):
                    row[field.name] = rng.choice(edge_cases_by_type[field.type])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def features(spark, medium_extract):
    return materialize(build_feature_table(read_raw_tables(spark, medium_extract)))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
