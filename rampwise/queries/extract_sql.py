"""DuckDB SQL for the typed base tables used by the other SQL modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(column: str) -> str:
    """Return SQL that trims a raw column and converts null markers to NULL."""
    return f"(CASE WHEN {_trim_sql(column)} NOT IN ({_NULL_MARKERS}) THEN {_trim_sql(column)} END)"


def number(column: str) -> str:
    """Return SQL that parses a raw column as a finite double."""
    value = f"TRY_CAST({_trim_sql(column)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"(CASE WHEN regexp_full_match({_trim_sql(column)}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def flag(column: str) -> str:
    """Return SQL that parses a raw column as a 0/1 flag."""
    return f"(CASE WHEN {number(column)} = 1 OR lower({_trim_sql(column)}) IN ('y', 'true') THEN 1 ELSE 0 END)"


def _parse_datetime_sql(column: str, pattern: str, sql_type: str) -> str:
    value = _trim_sql(column)
    return f"""(CASE WHEN regexp_full_match({value}, '{pattern}') AND {value} >= '0001'
        THEN TRY_CAST(rtrim({value}, 'Z') AS {sql_type}) END)"""


def date(column: str) -> str:
    """Return SQL that parses a raw column as a date."""
    return _parse_datetime_sql(column, _DATE_PATTERN, "DATE")


def time(column: str) -> str:
    """Return SQL that parses a raw column as a timestamp without time zone."""
    return _parse_datetime_sql(
        column, _DATE_PATTERN + r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?Z?", "TIMESTAMP"
    )


KEY_COLUMNS = "company_id, flight_number, origin, dest"
KEY_NOT_NULL = "company_id IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"

_LEG_COLUMNS = f"""
    {text("company_id")} AS company_id,
    {text("flight_number")} AS flight_number,
    upper({text("scheduled_departure_station_code")}) AS origin,
    upper({text("scheduled_arrival_station_code")}) AS dest,
    {date("scheduled_departure_date_local")} AS service_date"""

FLIGHTS = f"""
WITH parsed AS MATERIALIZED (
    SELECT flight_id, received_at, {_LEG_COLUMNS},
        {text("fleet_type")} AS aircraft_type,
        {time("scheduled_departure_datetime_local")} AS dep_ts,
        {time("scheduled_arrival_datetime_local")} AS arr_ts,
        {time("actual_departure_datetime_local")} AS actual_dep_ts,
        {time("actual_arrival_datetime_local")} AS actual_arr_ts,
        {number("total_seats")} AS total_seats,
        {number("minimum_turn_minutes")} AS minimum_turn_minutes,
        {number("scheduled_ground_time_minutes")} AS scheduled_ground_time_minutes,
        {number("actual_ground_time_minutes")} AS actual_ground_time_minutes,
        {number("actual_taxi_out_minutes")} AS actual_taxi_out_minutes,
        {flag("cancellation_flag")} AS cancellation_flag,
        {flag("diversion_flag")} AS diversion_flag
    FROM flights
)
SELECT *,
    date_diff('second', dep_ts, actual_dep_ts) / 60 AS actual_departure_delay_minutes,
    date_diff('second', arr_ts, actual_arr_ts) / 60 AS actual_arrival_delay_minutes,
    CASE WHEN actual_departure_delay_minutes >= 45 OR cancellation_flag = 1 OR diversion_flag = 1
        THEN 1 ELSE 0 END AS difficult,
    dep_ts::DATE AS dep_date,
    hour(dep_ts)::INT AS dep_hour,
    hour(arr_ts)::INT AS arr_hour,
    month(dep_ts)::INT AS dep_month,
    strftime(dep_ts, '%Y-%m') AS year_month
FROM parsed
"""

BOOKINGS = f"""
SELECT {_LEG_COLUMNS},
    {text("record_locator")} AS record_locator,
    {number("total_pax")} AS total_pax,
    {number("lap_child_count")} AS lap_child_count,
    {flag("is_child")} AS is_child,
    {flag("ssr_wheelchair")} AS ssr_wheelchair,
    {flag("umnr_flag")} AS umnr_flag
FROM bookings
"""

BAG_COLUMNS = f"""{_LEG_COLUMNS},
    {number("bag_count")} AS bag_count,
    {number("transfer_bag_count")} AS transfer_bag_count,
    {number("checked_bag_count")} AS checked_bag_count,
    {flag("special_bag_flag")} AS special_bag_flag"""

BAGS = f"SELECT {BAG_COLUMNS} FROM bags"

SCORED = f"""
SELECT f.*, r.probability, r.received_at AS score_received_at,
    least(greatest(100 * r.probability, 0), 100) AS fds,
    CASE WHEN fds <= 33.33 THEN 'Low' WHEN fds <= 66.66 THEN 'Medium' ELSE 'High' END AS fds_bucket
FROM ({FLIGHTS}) f JOIN flight_risks r USING (flight_id)
WHERE NOT isnan(r.probability)
"""
