"""DuckDB SQL equivalents of the same-named queries in ``features``."""

from rampwise.columns import FEATURE_TYPES
from rampwise.queries.extract_sql import (
    BAGS,
    BOOKINGS,
    KEY_NOT_NULL,
    FLIGHTS,
    KEY_COLUMNS,
    text,
)
from rampwise.queries.intake_sql import AIRPORT_DIMENSION, TYPED_FLIGHTS

FLIGHT_DELAY_LABELS = f"""
SELECT flight_id, actual_departure_delay_minutes, actual_arrival_delay_minutes, difficult FROM ({FLIGHTS})
"""

SCHEDULE_FEATURES = f"""
SELECT flight_id, dep_date, dep_hour, (isodow(dep_ts) - 1)::INT AS dep_dow, dep_month,
    arr_hour, (isodow(arr_ts) - 1)::INT AS arr_dow, month(arr_ts)::INT AS arr_month,
    CASE WHEN dep_hour NOT BETWEEN 6 AND 21 THEN 1 ELSE 0 END AS red_eye,
    CASE WHEN dep_hour BETWEEN 6 AND 9 THEN 1 WHEN dep_hour BETWEEN 17 AND 21 THEN 2
        ELSE 0 END AS bank_window,
    origin || '→' || dest AS route_ab
FROM ({FLIGHTS})
"""

PEAK_SEASON_FLAGS = f"""
WITH f AS ({FLIGHTS}), peaks AS (
    SELECT dep_month FROM f WHERE dep_month IS NOT NULL
    GROUP BY dep_month ORDER BY count(*) DESC, dep_month LIMIT 4
)
SELECT flight_id, dep_month, CASE WHEN dep_month IN (FROM peaks) THEN 1 ELSE 0 END AS is_peak_season FROM f
"""

TYPE_DIFFICULTY_RATE = f"""
SELECT flight_id, aircraft_type, dep_month,
    CASE WHEN aircraft_type IS NOT NULL AND dep_month IS NOT NULL
        THEN avg(difficult) OVER (PARTITION BY aircraft_type, dep_month) END AS type_diff_rate
FROM ({FLIGHTS})
"""

BOOKING_ROLLUP = f"""
SELECT {KEY_COLUMNS}, count(*) AS pnr_rows, coalesce(sum(total_pax), 0) AS pax_proxy,
    sum(is_child)::BIGINT AS children, coalesce(sum(lap_child_count), 0) AS infants,
    sum(ssr_wheelchair)::BIGINT AS ssr_wch, sum(umnr_flag)::BIGINT AS umnr, ssr_wch / pnr_rows AS ssr_rate
FROM ({BOOKINGS}) GROUP BY {KEY_COLUMNS}
"""

BAG_ROLLUP = f"""
SELECT {KEY_COLUMNS}, coalesce(sum(bag_count), 0) AS total_bags, sum(special_bag_flag)::BIGINT AS special_bags,
    coalesce(special_bags / nullif(total_bags, 0), 0) AS special_bag_ratio,
    coalesce(sum(transfer_bag_count), 0) AS transfer_bags,
    coalesce(sum(checked_bag_count), 0) AS checked_bags,
    coalesce(transfer_bags / nullif(checked_bags, 0), 0) AS transfer_checked_ratio
FROM ({BAGS}) GROUP BY {KEY_COLUMNS}
"""

FLIGHT_LOADS = f"""
SELECT flight_id, booked.* EXCLUDE ({KEY_COLUMNS}), checked.* EXCLUDE ({KEY_COLUMNS})
FROM ({FLIGHTS}) f
LEFT JOIN ({BOOKING_ROLLUP}) booked USING ({KEY_COLUMNS})
LEFT JOIN ({BAG_ROLLUP}) checked USING ({KEY_COLUMNS})
"""

DATED_FLIGHT_LOADS = f"""
WITH f AS ({FLIGHTS}), seats AS (
    SELECT {KEY_COLUMNS}, service_date, count(*) AS day_flights, coalesce(sum(total_seats), 0) AS day_seats
    FROM f GROUP BY ALL
), booked AS (
    SELECT {KEY_COLUMNS}, service_date, count(*) AS pnr_rows, coalesce(sum(total_pax), 0) AS pax
    FROM ({BOOKINGS}) GROUP BY ALL
), checked AS (
    SELECT {KEY_COLUMNS}, service_date, coalesce(sum(bag_count), 0) AS total_bags FROM ({BAGS}) GROUP BY ALL
)
SELECT flight_id, day_flights, day_seats, pnr_rows, pax, total_bags,
    pax / nullif(day_seats, 0) AS load_factor, total_bags / nullif(pax, 0) AS bags_per_pax
FROM f
LEFT JOIN seats USING ({KEY_COLUMNS}, service_date)
LEFT JOIN booked USING ({KEY_COLUMNS}, service_date)
LEFT JOIN checked USING ({KEY_COLUMNS}, service_date)
"""

REMARK_SERVICE_REQUESTS = f"""
WITH remarks AS (
    SELECT {text("record_locator")} AS record_locator, {text("flight_number")} AS flight_number,
        translate(special_service_request, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS wording
    FROM booking_remarks
)
SELECT {KEY_COLUMNS}, count(DISTINCT record_locator) AS distinct_bookings,
    count(DISTINCT record_locator) FILTER (regexp_matches(wording, 'wheelchair|wch')) AS wheelchair_bookings,
    count(DISTINCT record_locator) FILTER (regexp_matches(wording, 'umnr|unaccompanied')) AS umnr_bookings,
    coalesce(wheelchair_bookings / nullif(distinct_bookings, 0), 0) AS wheelchair_share
FROM ({BOOKINGS}) LEFT JOIN remarks USING (record_locator, flight_number)
WHERE {KEY_NOT_NULL} GROUP BY {KEY_COLUMNS}
"""

TYPICAL_TURN_TIMES = f"""
SELECT aircraft_type, origin, dep_hour, count(*) AS flights, count(actual_ground_time_minutes) AS known_turns,
    median(actual_ground_time_minutes) AS std_turn_minutes
FROM ({FLIGHTS}) GROUP BY ALL
"""

FLIGHT_TURN_SLACK = f"""
SELECT flight_id, scheduled_ground_time_minutes AS planned_turn_minutes,
    median(actual_ground_time_minutes) OVER (PARTITION BY aircraft_type, origin, dep_hour)
        AS std_turn_minutes,
    planned_turn_minutes - std_turn_minutes AS turn_slack
FROM ({FLIGHTS})
"""

INTERNATIONAL_FLAGS = f"""
WITH known AS ({AIRPORT_DIMENSION})
SELECT flight_id, dep.iso_country_code AS dep_iso_country_code, dep.airport_name AS dep_airport_name,
    arr.iso_country_code AS arr_iso_country_code, arr.airport_name AS arr_airport_name,
    CASE WHEN dep.iso_country_code = arr.iso_country_code THEN 0 ELSE 1 END AS intl_flag
FROM ({FLIGHTS}) f
LEFT JOIN known dep ON dep.airport_iata_code = f.origin
LEFT JOIN known arr ON arr.airport_iata_code = f.dest
"""

HUBS = f"""
SELECT origin AS hub
FROM (SELECT origin, count(*) AS departures FROM ({FLIGHTS}) WHERE origin IS NOT NULL GROUP BY origin)
QUALIFY departures >= round(quantile_cont(departures, 0.95) OVER (), 6)
"""

HUB_FLAGS = f"""
WITH hubs AS ({HUBS})
SELECT flight_id, CASE WHEN origin IN (FROM hubs) THEN 1 ELSE 0 END AS dep_hub_flag,
    CASE WHEN dest IN (FROM hubs) THEN 1 ELSE 0 END AS arr_hub_flag
FROM ({FLIGHTS})
"""

SAME_HOUR_ARRIVALS = f"""
WITH f AS ({FLIGHTS})
SELECT leaving.flight_id, count(landing.flight_id) AS arrivals_same_hour
FROM f leaving LEFT JOIN f landing
    ON landing.dest = leaving.origin
    AND date_trunc('hour', landing.arr_ts) = date_trunc('hour', leaving.dep_ts)
GROUP BY leaving.flight_id
"""


def _daily_counts_sql(first_key: str, second_key: str) -> str:
    return f"""
SELECT {first_key}, {second_key}, dep_date, count(*) AS flights, sum(difficult)::BIGINT AS difficult_flights,
    sum(cancellation_flag)::BIGINT AS cancelled_flights, avg(actual_taxi_out_minutes) AS taxi_out_avg
FROM ({FLIGHTS})
WHERE {first_key} IS NOT NULL AND {second_key} IS NOT NULL AND dep_date IS NOT NULL GROUP BY ALL
"""


def _share(numerator: str) -> str:
    return f"CASE WHEN count(*) OVER recent >= 7 THEN sum({numerator}) OVER recent / sum(flights) OVER recent END"


ROLLING_DEPARTURE_RATES = f"""
SELECT origin, dep_hour, dep_date, flights, difficult_flights,
    {_share("difficult_flights")} AS dep_delay_rate_roll28
FROM ({_daily_counts_sql("origin", "dep_hour")})
WINDOW recent AS (PARTITION BY origin, dep_hour ORDER BY dep_date ROWS 27 PRECEDING)
"""

ROLLING_ARRIVAL_RATES = f"""
SELECT dest, arr_hour, dep_date, flights, difficult_flights,
    {_share("difficult_flights")} AS arr_delay_rate_roll28
FROM ({_daily_counts_sql("dest", "arr_hour")})
WINDOW recent AS (PARTITION BY dest, arr_hour ORDER BY dep_date ROWS 27 PRECEDING)
"""

ROLLING_ROUTE_RATES = f"""
SELECT origin, dest, dep_date, flights, difficult_flights, cancelled_flights,
    {_share("difficult_flights")} AS route_delay_rate_roll28,
    {_share("cancelled_flights")} AS route_cxl_rate_roll28
FROM ({_daily_counts_sql("origin", "dest")})
WINDOW recent AS (PARTITION BY origin, dest ORDER BY dep_date ROWS 27 PRECEDING)
"""

TAXI_OUT_TREND = f"""
SELECT origin, dep_hour, dep_date, taxi_out_avg,
    CASE WHEN count(taxi_out_avg) OVER recent >= 3 THEN avg(taxi_out_avg) OVER recent END AS taxi_out_roll7,
    CASE WHEN count(taxi_out_avg) OVER usual >= 30 THEN median(taxi_out_avg) OVER usual END AS taxi_out_long,
    taxi_out_roll7 - taxi_out_long AS taxi_out_delta
FROM ({_daily_counts_sql("origin", "dep_hour")})
WINDOW recent AS (PARTITION BY origin, dep_hour ORDER BY dep_date ROWS 6 PRECEDING),
    usual AS (PARTITION BY origin, dep_hour ORDER BY dep_date ROWS 89 PRECEDING)
"""


def _prior_rate_sql(first_key: str, second_key: str) -> str:
    return f"""
SELECT flight_id, CASE WHEN count(earlier.dep_date) >= 7 THEN sum(difficult_flights) / sum(flights) END AS rate
FROM f LEFT JOIN ({_daily_counts_sql(first_key, second_key)}) earlier
    ON earlier.{first_key} = f.{first_key} AND earlier.{second_key} = f.{second_key}
    AND earlier.dep_date BETWEEN f.dep_date - 28 AND f.dep_date - 1
GROUP BY flight_id
"""


PRIOR_DAY_HISTORY = f"""
WITH f AS ({FLIGHTS})
SELECT flight_id, dep.rate AS prior_dep_rate, arr.rate AS prior_arr_rate, route.rate AS prior_route_rate
FROM ({_prior_rate_sql("origin", "dep_hour")}) dep
JOIN ({_prior_rate_sql("dest", "arr_hour")}) arr USING (flight_id)
JOIN ({_prior_rate_sql("origin", "dest")}) route USING (flight_id)
"""

BUILD_FEATURE_TABLE = f"""
SELECT {", ".join(FEATURE_TYPES)}
FROM ({TYPED_FLIGHTS})
JOIN ({FLIGHT_LOADS}) USING (flight_id)
JOIN ({SCHEDULE_FEATURES}) USING (flight_id)
JOIN (SELECT flight_id, is_peak_season FROM ({PEAK_SEASON_FLAGS})) USING (flight_id)
JOIN ({FLIGHT_TURN_SLACK}) USING (flight_id)
JOIN ({FLIGHT_DELAY_LABELS}) USING (flight_id)
JOIN ({INTERNATIONAL_FLAGS}) USING (flight_id)
JOIN ({HUB_FLAGS}) USING (flight_id)
JOIN (SELECT flight_id, type_diff_rate FROM ({TYPE_DIFFICULTY_RATE})) USING (flight_id)
JOIN ({SAME_HOUR_ARRIVALS}) USING (flight_id)
LEFT JOIN ({ROLLING_DEPARTURE_RATES}) USING (origin, dep_hour, dep_date)
LEFT JOIN ({TAXI_OUT_TREND}) USING (origin, dep_hour, dep_date)
LEFT JOIN ({ROLLING_ARRIVAL_RATES}) USING (dest, arr_hour, dep_date)
LEFT JOIN ({ROLLING_ROUTE_RATES}) USING (origin, dest, dep_date)
"""
