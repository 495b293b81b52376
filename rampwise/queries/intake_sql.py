"""DuckDB SQL equivalents of the same-named queries in ``intake``."""

from rampwise.queries.extract_sql import (
    BAGS,
    BOOKINGS,
    KEY_NOT_NULL,
    FLIGHTS,
    KEY_COLUMNS,
    date,
    number,
    text,
    time,
)
from rampwise.sources.tables import COLUMN_KINDS

FIND_SOURCE_FILES = r"""
WITH search_keys (file_role, role_no, key_no, search_key) AS (
    VALUES ('bookings', 1, 1, 'pnrflightleveldata'), ('bookings', 1, 2, 'pnrflightlevel'),
        ('bookings', 1, 3, 'pnrflight'),
        ('flights', 2, 1, 'flightleveldata'), ('flights', 2, 2, 'flights'),
        ('bags', 3, 1, 'bagleveldata'), ('bags', 3, 2, 'bags')
), matches AS (
    SELECT folder, file_id, file_role, key_no
    FROM csv_files JOIN search_keys
        ON contains(regexp_replace(lower(file_name), '[^\pL\pN]', '', 'g'), search_key)
    WHERE ends_with(file_name, '.csv')
    QUALIFY role_no = min(role_no) OVER (PARTITION BY file_id)
), best AS (
    SELECT * FROM matches QUALIFY key_no = min(key_no) OVER (PARTITION BY folder, file_role)
), wanted AS (
    SELECT DISTINCT folder, unnest(['bookings', 'flights', 'bags']) AS file_role FROM csv_files
)
SELECT folder, file_role,
    CASE count(best.file_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    count(best.file_id) AS candidates,
    CASE WHEN count(best.file_id) = 1 THEN min(best.file_id) END AS file_id
FROM wanted LEFT JOIN best USING (folder, file_role)
GROUP BY folder, file_role
"""

AIRPORT_DIMENSION = """
SELECT airport_iata_code, nullif(iso_country_code, '') AS iso_country_code,
    nullif(airport_name, '') AS airport_name, airport_row
FROM airports
WHERE airport_iata_code <> ''
QUALIFY airport_row = min(airport_row) OVER (PARTITION BY airport_iata_code)
"""

TYPED_FLIGHTS = f"""
SELECT flight_id, {KEY_COLUMNS}, aircraft_type, dep_ts, arr_ts, actual_dep_ts, actual_arr_ts, total_seats,
    minimum_turn_minutes, scheduled_ground_time_minutes, actual_ground_time_minutes,
    actual_taxi_out_minutes, cancellation_flag, diversion_flag
FROM ({FLIGHTS})
"""


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    if kind == "flag":
        is_valid_sql = f"{number(column)} IN (0, 1) OR lower({text(column)}) IN ('y', 'n', 'true', 'false')"
    else:
        is_valid_sql = {"text": text, "number": number, "date": date, "time": time}[
            kind
        ](column) + " IS NOT NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
    count(*) FILTER ({text(column)} IS NULL) AS missing_values,
    count({text(column)}) FILTER (({is_valid_sql}) IS NOT TRUE) AS invalid_values
FROM {table}
"""


INPUT_QUALITY_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, column, kind)
    for table, kinds in COLUMN_KINDS.items()
    for column, kind in kinds.items()
)

FLIGHT_KEY_COVERAGE = f"""
WITH keyed AS (
    SELECT 'flights' AS source, {KEY_COLUMNS}, dep_ts FROM ({FLIGHTS})
    UNION ALL SELECT 'bookings', {KEY_COLUMNS}, NULL FROM ({BOOKINGS})
    UNION ALL SELECT 'bags', {KEY_COLUMNS}, NULL FROM ({BAGS})
)
SELECT {KEY_COLUMNS},
    count(*) FILTER (source = 'flights') AS flight_rows,
    count(DISTINCT dep_ts) AS departures,
    count(dep_ts) - count(DISTINCT dep_ts) AS repeated_rows,
    count(*) FILTER (source = 'bookings') AS booking_rows,
    count(*) FILTER (source = 'bags') AS bag_rows,
    CASE WHEN flight_rows = 0 THEN 'not_flown' WHEN booking_rows + bag_rows = 0 THEN 'no_loads'
        WHEN booking_rows = 0 THEN 'no_bookings' WHEN bag_rows = 0 THEN 'no_bags'
        ELSE 'matched' END AS coverage
FROM keyed WHERE {KEY_NOT_NULL} GROUP BY {KEY_COLUMNS}
"""
