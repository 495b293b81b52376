"""DuckDB SQL for the queries of the same names in ``scores``."""

from rampwise.queries.extract_sql import SCORED
from rampwise.queries.features_sql import FLIGHT_LOADS, FLIGHT_TURN_SLACK

ORDER_BY_DIFFICULTY = "ORDER BY fds DESC, dep_ts, flight_id"
_PUBLISHED_KEY = """company_id, flight_number,
    origin AS scheduled_departure_airport_code, dest AS scheduled_arrival_airport_code"""


def histogram_sql(source_sql: str, column: str, num_bins: int) -> str:
    """Build SQL that counts the non-null values of a column of ``source_sql`` in equal-width bins."""
    return f"""
WITH known AS (
    SELECT {column} AS x, CASE WHEN min(x) OVER () = max(x) OVER () THEN 0.5 ELSE 0 END AS margin,
        min(x) OVER () - margin AS lo, max(x) OVER () + margin AS hi
    FROM ({source_sql}) WHERE {column} IS NOT NULL
), every_bin AS (
    SELECT unnest(range(1, {num_bins} + 1))::INT AS bin_no, lo, hi FROM (SELECT DISTINCT lo, hi FROM known)
), counts AS (
    SELECT least(1 + floor(((x - lo) * {num_bins}) / (hi - lo)), {num_bins})::INT AS bin_no, count(*) AS found
    FROM known GROUP BY ALL
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / {num_bins} AS lower_edge,
    lo + bin_no * (hi - lo) / {num_bins} AS upper_edge, coalesce(found, 0) AS flights
FROM every_bin LEFT JOIN counts USING (bin_no)
"""


PUBLISH_FLIGHT_SCORES = f"""
SELECT {_PUBLISHED_KEY}, dep_ts AS scheduled_departure_datetime_local,
    arr_ts AS scheduled_arrival_datetime_local, fds, fds_bucket, flight_id, difficult,
    origin || '→' || dest AS route_ab, pnr_rows, turn_slack
FROM ({SCORED}) JOIN ({FLIGHT_LOADS}) USING (flight_id) JOIN ({FLIGHT_TURN_SLACK}) USING (flight_id)
"""

PUBLISH_DAILY_RANKINGS = f"""
SELECT dep_date, (row_number() OVER (PARTITION BY dep_date {ORDER_BY_DIFFICULTY}))::INT AS rank_in_day,
    {_PUBLISHED_KEY}, fds, fds_bucket, flight_id
FROM ({SCORED}) WHERE dep_date IS NOT NULL
"""

REFRESH_DAILY_RANKINGS = f"""
WITH dated AS (
    SELECT *, score_received_at >= max(dep_date) OVER () AS added FROM ({SCORED}) WHERE dep_date IS NOT NULL
)
SELECT flight_id, dep_date, fds,
    (row_number() OVER (PARTITION BY dep_date {ORDER_BY_DIFFICULTY}))::INT AS rank_in_day,
    CASE WHEN NOT added THEN row_number() OVER (PARTITION BY dep_date, added {ORDER_BY_DIFFICULTY}) END::INT
        AS previous_rank,
    bool_or(added) OVER (PARTITION BY dep_date) AS date_refreshed
FROM dated
"""

DAILY_TOP_FLIGHTS = f"SELECT * FROM ({PUBLISH_DAILY_RANKINGS}) WHERE rank_in_day <= 10"

DAILY_BUCKET_COUNTS = f"""
SELECT dep_date, count(*) FILTER (fds_bucket = 'High') AS "High",
    count(*) FILTER (fds_bucket = 'Low') AS "Low", count(*) FILTER (fds_bucket = 'Medium') AS "Medium"
FROM ({SCORED}) WHERE dep_date IS NOT NULL GROUP BY dep_date
"""

BUCKET_TOTALS = f"""
SELECT fds_bucket, severity, count(flight_id) AS flights
FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) buckets (fds_bucket, severity)
LEFT JOIN ({SCORED}) USING (fds_bucket)
GROUP BY ALL
"""

SCORE_HISTOGRAM = histogram_sql(SCORED, "fds", 30)

FALLBACK_LABELS = f"""
SELECT flight_id, fds, quantile_cont(fds, 0.8) OVER () AS cutoff,
    (fds_bucket = 'High')::INT AS difficult_by_bucket,
    (round(fds, 9) >= round(cutoff, 9))::INT AS difficult_by_score
FROM ({SCORED})
"""

SCORE_QUALITY_BY_MONTH = f"""
WITH periods AS (
    SELECT unnest([year_month, 'all']) AS period, fds, fds_bucket, difficult
    FROM ({SCORED}) WHERE dep_date IS NOT NULL
    UNION ALL SELECT 'all', NULL, NULL, NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY period ORDER BY fds)
        + (count(*) OVER (PARTITION BY period, fds) - 1) / 2 AS mean_rank
    FROM periods
)
SELECT period AS dep_month, count(fds) AS flights, count(*) FILTER (difficult = 1) AS difficult_flights,
    (sum(mean_rank * difficult) - difficult_flights * (difficult_flights + 1) / 2)
        / nullif(difficult_flights * (flights - difficult_flights), 0) AS roc_area,
    avg(pow(fds / 100 - difficult, 2)) AS brier_score,
    avg(difficult) FILTER (fds_bucket = 'High') AS high_precision,
    avg((fds_bucket = 'High')::INT) FILTER (difficult = 1) AS high_recall
FROM ranked GROUP BY period
"""
