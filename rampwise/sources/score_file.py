"""Read and write the score file, which passes scored flights and all their features to downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.columns import (
    FEATURE_TYPES,
    FLIGHT_KEY,
    PUBLISHED_NAMES,
    SHORT_NAMES,
    quoted,
)
from rampwise.errors import require_columns
from rampwise.functions.parsing import as_date, as_number, as_time
from rampwise.sources.csv_records import read_text_csv
from rampwise.sources.csv_reports import (
    mark_splittable,
    read_report,
    report_path,
    write_report,
)
from rampwise.storage import is_folder

SCORE_FILE = "flight_scores"
LEADING_COLUMNS = (*FLIGHT_KEY, "dep_ts", "arr_ts", "fds", "fds_bucket")
_TYPES = FEATURE_TYPES | {"fds": "double", "fds_bucket": "string"}
_STATION_CODES = {
    "scheduled_departure_station_code": "origin",
    "scheduled_arrival_station_code": "dest",
}


def reorder_score_columns(scored_df: DataFrame) -> DataFrame:
    """Move the key, timestamp, score and bucket columns to the front, adding missing ones as nulls."""
    null_columns = {
        name: F.lit(None).cast(_TYPES[name])
        for name in LEADING_COLUMNS
        if name not in scored_df.columns
    }
    extra_columns = [
        quoted(name) for name in scored_df.columns if name not in LEADING_COLUMNS
    ]
    return scored_df.withColumns(null_columns).select(*LEADING_COLUMNS, *extra_columns)


def write_score_file(
    scored_df: DataFrame, folder: str, compressed: bool = False
) -> str:
    """Write the score file, overwriting any existing one, and return its path."""
    write_report(
        reorder_score_columns(scored_df).withColumnsRenamed(PUBLISHED_NAMES),
        folder,
        SCORE_FILE,
        compressed,
    )
    path = report_path(folder, SCORE_FILE)
    mark_splittable(scored_df.sparkSession, path)
    return path


def _parse_column(name: str) -> Column:
    if name == "flight_id":
        return F.col(name).cast(_TYPES[name])
    parse = {"timestamp_ntz": as_time, "date": as_date}.get(_TYPES[name], as_number)
    return parse(name).try_cast(_TYPES[name])


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file, possibly written by another tool, and rename its columns to their short names.

    Known columns are cast by name and all others remain strings. The schema is not inferred, so flight
    number ``0042`` and country ``NA`` are preserved. Missing airport code columns fall back to station codes.
    """
    # A report is already split into part files, whereas a single file must be inspected before it can be split.
    reader = read_report if is_folder(spark, path) else read_text_csv
    df = reader(spark, path).withColumnsRenamed(SHORT_NAMES)
    require_columns(SCORE_FILE, df.columns, "fds")
    df = df.withColumnsRenamed(
        {
            alias: name
            for alias, name in _STATION_CODES.items()
            if name not in df.columns
        }
    )
    columns_to_parse = [
        name for name in df.columns if _TYPES.get(name, "string") != "string"
    ]
    return df.withColumns({name: _parse_column(name) for name in columns_to_parse})


def select_score_columns(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the leading columns followed by ``extra_columns``, renamed to their published names."""
    return scored_df.select(*LEADING_COLUMNS, *extra_columns).withColumnsRenamed(
        PUBLISHED_NAMES
    )
