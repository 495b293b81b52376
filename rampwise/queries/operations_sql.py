"""DuckDB SQL for the queries of the same names in ``operations``."""

from rampwise.queries.extract_sql import (
    BAG_COLUMNS,
    BOOKINGS,
    KEY_NOT_NULL,
    FLIGHTS,
    KEY_COLUMNS,
    text,
)
from rampwise.queries.features_sql import FLIGHT_TURN_SLACK, HUBS

_CURRENT_FLIGHTS = f"""
FROM ({FLIGHTS}) WHERE {KEY_NOT_NULL} AND dep_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS}, dep_ts ORDER BY received_at DESC, flight_id DESC) = 1
"""

MISSED_CONNECTIONS = f"""
WITH flown AS (
    SELECT * REPLACE (dep_date AS service_date) FROM ({_CURRENT_FLIGHTS})
    QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS}, dep_date) = 1
), booked AS (
    SELECT record_locator, {KEY_COLUMNS}, service_date, coalesce(sum(total_pax), 0) AS passengers
    FROM ({BOOKINGS}) GROUP BY ALL
), owned AS (
    SELECT record_locator, {KEY_COLUMNS}, service_date, sum(transfer_bag_count) AS pieces
    FROM (SELECT {text("bag_tag_number")} AS tag, {BAG_COLUMNS} FROM bags)
    JOIN (
        SELECT DISTINCT {text("bag_tag_number")} AS tag, {text("record_locator")} AS record_locator FROM bag_owners
    ) USING (tag)
    GROUP BY ALL
), legs AS MATERIALIZED (
    FROM booked JOIN flown USING ({KEY_COLUMNS}, service_date) LEFT JOIN owned USING (record_locator, {KEY_COLUMNS}, service_date)
)
SELECT i.record_locator, i.flight_id AS inbound_flight_id, o.flight_id AS outbound_flight_id, i.dest AS hub,
    CASE WHEN 1 NOT IN (i.cancellation_flag, o.cancellation_flag, i.diversion_flag)
        THEN date_diff('second', i.actual_arr_ts, o.actual_dep_ts) / 60 END AS available_minutes,
    coalesce(available_minutes < 30 AND i.actual_arrival_delay_minutes > 0, false) AS missed,
    o.passengers, coalesce(o.pieces, 0) AS bags
FROM legs i JOIN legs o ON o.record_locator = i.record_locator AND o.origin = i.dest AND o.flight_id <> i.flight_id
WHERE date_diff('second', i.arr_ts, o.dep_ts) / 60 BETWEEN 30 AND 1440 AND i.dest IN ({HUBS})
QUALIFY row_number() OVER (PARTITION BY i.record_locator, i.flight_id ORDER BY o.dep_ts, o.flight_id) = 1
"""

STRANDING_ARRIVALS = f"""
SELECT inbound_flight_id, hub, count(*) AS missed_connections, count(DISTINCT outbound_flight_id) AS outbound_flights,
    sum(passengers) AS stranded_passengers, sum(bags) AS stranded_bags
FROM ({MISSED_CONNECTIONS}) WHERE missed GROUP BY ALL
"""


def _delay_carryover_sql(group_expr: str) -> str:
    return f"""
WITH turned AS (
    SELECT origin, turn_slack, actual_departure_delay_minutes AS delay,
        lag(actual_arrival_delay_minutes) OVER rotation AS inbound_delay
    FROM ({_CURRENT_FLIGHTS}) f
    JOIN ({FLIGHT_TURN_SLACK}) USING (flight_id)
    JOIN (SELECT flight_id, {text("tail_number")} AS tail FROM flight_aircraft) USING (flight_id)
    JOIN airport_time_zones ON airport_iata_code = origin
    WHERE cancellation_flag = 0 AND tail IS NOT NULL
    WINDOW rotation AS (PARTITION BY tail ORDER BY dep_ts - to_minutes(utc_offset_minutes), flight_id)
    QUALIFY lag(diversion_flag) OVER rotation = 0 AND lag(dest) OVER rotation = origin
        AND date_diff('second', lag(arr_ts) OVER rotation, dep_ts) / 60 BETWEEN 0 AND 1440
)
SELECT {group_expr}, count(*) AS turns, count(*) FILTER (inbound_delay > 0) AS late_inbounds,
    coalesce(sum(inbound_delay) FILTER (inbound_delay > 0), 0) AS inbound_minutes,
    coalesce(sum(least(greatest(delay, 0), inbound_delay)) FILTER (inbound_delay > 0), 0) AS carried_minutes,
    carried_minutes / nullif(inbound_minutes, 0) AS carryover_share
FROM turned WHERE delay IS NOT NULL AND inbound_delay IS NOT NULL GROUP BY 1
"""


ROTATION_DELAY_CARRYOVER = _delay_carryover_sql(
    """CASE WHEN turn_slack IS NULL THEN 'unknown' WHEN turn_slack < 0 THEN 'negative' WHEN turn_slack <= 5 THEN 'tight'
        WHEN turn_slack <= 30 THEN 'moderate' ELSE 'ample' END AS slack_band"""
)

STATION_DELAY_CARRYOVER = _delay_carryover_sql("origin")

ROUTE_BLOCK_TIMES = f"""
WITH blocks AS (
    SELECT origin, dest, year_month, there.utc_offset_minutes - here.utc_offset_minutes AS shift,
        (date_diff('second', dep_ts, arr_ts) - 60 * shift) / 60 AS scheduled,
        (date_diff('second', actual_dep_ts, actual_arr_ts) - 60 * shift) / 60 AS actual
    FROM ({_CURRENT_FLIGHTS})
    JOIN airport_time_zones here ON here.airport_iata_code = origin
    JOIN airport_time_zones there ON there.airport_iata_code = dest
    WHERE cancellation_flag = 0 AND diversion_flag = 0
)
SELECT origin, dest, year_month AS dep_month, count(*) AS flights, median(scheduled) AS scheduled_block_median,
    median(actual) AS actual_block_median, avg(actual - scheduled) AS mean_overrun_minutes,
    avg((actual > scheduled)::INT) AS overrun_share
FROM blocks WHERE scheduled > 0 AND actual > 0 GROUP BY ALL
"""
