"""DuckDB SQL equivalents of the same-named queries in ``monitoring``."""

from rampwise.queries.extract_sql import FLIGHTS, SCORED
from rampwise.queries.features_sql import BUILD_FEATURE_TABLE
from rampwise.queries.models_sql import INPUT_NAMES
from rampwise.queries.scores_sql import ORDER_BY_DIFFICULTY

SCORE_RELIABILITY = f"""
SELECT least(1 + floor(fds * 10 / 100), 10)::INT AS band, count(*) AS flights, avg(fds) AS mean_fds,
    100 * avg(difficult) AS percent_difficult, mean_fds - percent_difficult AS gap
FROM ({SCORED}) GROUP BY band
"""

WATCH_LIST_HIT_RATE = f"""
WITH marked AS (
    SELECT year_month, difficult, row_number() OVER (PARTITION BY dep_date {ORDER_BY_DIFFICULTY}) <= 10 AS watched
    FROM ({SCORED}) WHERE dep_date IS NOT NULL
)
SELECT year_month AS dep_month, count(*) AS flights, sum(difficult)::BIGINT AS difficult_flights,
    count(*) FILTER (watched) AS watched_flights, count(*) FILTER (watched AND difficult = 1) AS hits,
    hits / watched_flights AS hit_rate, hit_rate / nullif(avg(difficult), 0) AS lift,
    hits / nullif(difficult_flights, 0) AS caught_share
FROM marked GROUP BY year_month
"""

INPUT_DRIFT = f"""
WITH pairs AS (
    SELECT recent, unnest({INPUT_NAMES}) AS feature, round(unnest([{", ".join(INPUT_NAMES)}]), 9) AS x
    FROM (SELECT *, dep_date > max(dep_date) OVER () - 28 AS recent FROM ({BUILD_FEATURE_TABLE}))
    WHERE dep_date IS NOT NULL
), placed AS (
    SELECT *,
        count(*) FILTER (NOT recent) OVER (PARTITION BY feature, x IS NULL ORDER BY x)
            - count(*) FILTER (NOT recent) OVER (PARTITION BY feature, x) AS earlier_below,
        count(*) FILTER (NOT recent) OVER (PARTITION BY feature, x IS NULL) AS earlier_alike
    FROM pairs
), bins AS (
    SELECT feature, count(*) FILTER (NOT recent) AS old, count(*) FILTER (recent) AS new
    FROM placed GROUP BY feature, x IS NULL, least(earlier_below * 10 // greatest(earlier_alike, 1), 9)
), shares AS (
    SELECT *, (old + 0.5e0) / sum(old + 0.5e0) OVER (PARTITION BY feature) AS old_share,
        (new + 0.5e0) / sum(new + 0.5e0) OVER (PARTITION BY feature) AS new_share
    FROM bins
)
SELECT feature, sum(old)::BIGINT AS earlier_flights, sum(new)::BIGINT AS recent_flights,
    CASE WHEN sum(old) > 0 THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS stability_index
FROM shares GROUP BY feature
"""

DISRUPTION_SPELLS = f"""
WITH bad_days AS (
    SELECT origin, dep_date, count(*) AS departures, sum(difficult) AS troubled,
        lag(dep_date) OVER (PARTITION BY origin ORDER BY dep_date) IS DISTINCT FROM dep_date - 1 AS begins
    FROM ({FLIGHTS}) WHERE origin IS NOT NULL AND dep_date IS NOT NULL
    GROUP BY origin, dep_date HAVING departures >= 3 AND 10 * troubled >= 3 * departures
)
SELECT origin, min(dep_date) AS first_date, max(dep_date) AS last_date, count(*) AS days,
    sum(departures)::BIGINT AS flights, sum(troubled)::BIGINT AS difficult_flights
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY origin ORDER BY dep_date) AS spell FROM bad_days)
GROUP BY origin, spell
"""
