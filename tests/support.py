"""Test helpers for comparing results and building small raw tables. All rows built here are synthetic."""

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rampwise.sources.tables import RAW_SCHEMAS

_DEFAULT_LEG = {
    "company_id": "ZZ",
    "flight_number": "1",
    "scheduled_departure_date_local": "2024-03-01",
    "scheduled_departure_station_code": "AAA",
    "scheduled_arrival_station_code": "BBB",
    "received_at": datetime(2024, 3, 1),
}
# Short aliases that tests can use for raw column names.
_RAW_COLUMN_NAMES = {
    "origin": "scheduled_departure_station_code",
    "dest": "scheduled_arrival_station_code",
    "date": "scheduled_departure_date_local",
    "dep": "scheduled_departure_datetime_local",
    "arr": "scheduled_arrival_datetime_local",
    "left": "actual_departure_datetime_local",
    "cancelled": "cancellation_flag",
}


def get_extract_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_rows(rows: list[dict]) -> list[dict]:
    """Build raw rows by applying each row's overrides to the default flight leg."""
    return [
        _DEFAULT_LEG
        | {"flight_id": flight_id}
        | {_RAW_COLUMN_NAMES.get(name, name): value for name, value in row.items()}
        for flight_id, row in enumerate(rows, start=1)
    ]


def make_raw_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return table(spark, RAW_SCHEMAS[table_name], make_raw_rows(rows))


def collect_column(df: DataFrame, column: str, order_by: str = "flight_id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def pairwise_roc_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def floats_last_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(actual, expected) -> None:
    """Compare DataFrames, Arrow tables or tuple lists, ignoring row order. Also compare schemas if both have one."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        schemas = [
            [(field.name, field.type) for field in rows.schema]
            for rows in (actual, expected)
        ]
        assert schemas[0] == schemas[1], schemas
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
