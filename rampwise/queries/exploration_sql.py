"""DuckDB reference SQL for the queries of the same names in ``exploration``."""

from rampwise.queries.extract_sql import FLIGHTS, SCORED
from rampwise.queries.features_sql import FLIGHT_LOADS, FLIGHT_TURN_SLACK, HUBS
from rampwise.queries.scores_sql import BUCKET_TOTALS, SCORE_HISTOGRAM, histogram_sql

_FLIGHTS_WITH_LOADS = (
    f"SELECT * FROM ({FLIGHTS}) JOIN ({FLIGHT_LOADS}) USING (flight_id)"
)
_DELAY_METRICS = """avg(actual_departure_delay_minutes) AS avg_dep_delay_min,
    100 * sum((actual_departure_delay_minutes > 0)::INT) / count(*) AS pct_departure_late"""
_TURN_METRICS = """count(*) FILTER (turn_slack < 0) AS turn_slack_lt_0,
    count(*) FILTER (turn_slack <= 5) AS turn_slack_le_5"""


def _difficulty_correlation_sql(column: str) -> str:
    return f"""CASE WHEN count(DISTINCT {column}) > 1 AND NOT isnan(corr({column}, difficult))
        THEN corr({column}, difficult) END"""


def _load_bin_ctes(num_bins_expr: str) -> str:
    """Return the ``f``, ``bins`` and ``binned`` CTEs. ``num_bins_expr`` is a SQL aggregate for the bin count."""
    return f"""
f AS MATERIALIZED ({_FLIGHTS_WITH_LOADS}), loads AS (
    SELECT list(pnr_rows ORDER BY pnr_rows) AS sorted, {num_bins_expr} AS q FROM f WHERE pnr_rows IS NOT NULL
), edges AS (
    SELECT DISTINCT sorted[scaled // q + 1]
        + coalesce(sorted[scaled // q + 2] - sorted[scaled // q + 1], 0) * (scaled % q) / q AS edge
    FROM (SELECT sorted, q, unnest(range(q + 1)) * (len(sorted) - 1) AS scaled FROM loads)
), bins AS (
    SELECT (row_number() OVER (ORDER BY edge))::INT AS load_bin, edge AS lower_edge,
        lead(edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges QUALIFY upper_edge IS NOT NULL
), binned AS (
    SELECT * FROM f LEFT JOIN bins ON pnr_rows <= upper_edge AND (pnr_rows > lower_edge OR load_bin = 1)
)"""


PUBLISH_EXPLORATORY_REPORTS = f"""
SELECT {_DELAY_METRICS}, {_TURN_METRICS}, count(*) AS total_flights,
    coalesce(avg(transfer_checked_ratio), avg(special_bag_ratio)) AS avg_transfer_to_checked_bag_ratio,
    {_difficulty_correlation_sql("pnr_rows")} AS corr_pnr_rows_vs_difficult
FROM ({_FLIGHTS_WITH_LOADS}) JOIN ({FLIGHT_TURN_SLACK}) USING (flight_id)
"""

STATION_SCORECARD = f"""
SELECT coalesce(f.origin, 'all') AS origin, coalesce(year_month, 'all') AS dep_month, count(*) AS flights,
    {_DELAY_METRICS}, avg(difficult) AS difficult_share, {_TURN_METRICS},
    count(*) FILTER (scheduled_ground_time_minutes < minimum_turn_minutes) AS below_minimum_turn,
    avg(fds) AS mean_fds
FROM ({FLIGHTS}) f
JOIN ({FLIGHT_TURN_SLACK}) USING (flight_id)
LEFT JOIN (SELECT flight_id, fds FROM ({SCORED})) USING (flight_id)
WHERE f.origin IS NOT NULL AND dep_date IS NOT NULL
GROUP BY ROLLUP (f.origin, year_month)
"""

TURN_SLACK_HISTOGRAM = histogram_sql(FLIGHT_TURN_SLACK, "turn_slack", 40)

TOP_TRANSFER_ROUTES = f"""
SELECT (row_number() OVER (ORDER BY round(median_ratio, 9) DESC, origin, dest))::INT AS route_rank,
    origin || '→' || dest AS route_ab, flights, median_ratio
FROM (
    SELECT origin, dest, count(*) AS flights, median(transfer_checked_ratio) AS median_ratio
    FROM ({_FLIGHTS_WITH_LOADS}) WHERE transfer_checked_ratio IS NOT NULL GROUP BY ALL
)
QUALIFY route_rank <= 10
"""

LOAD_QUINTILES = f"""
WITH {_load_bin_ctes("5")}
SELECT flight_id, pnr_rows, load_bin, lower_edge, upper_edge FROM binned
"""

SSR_BY_LOAD = f"""
WITH {_load_bin_ctes("5")}, densities AS (
    SELECT coalesce(load_bin, 0) AS load_bin, difficult, coalesce(ssr_wch / pnr_rows, 0) AS density
    FROM binned WHERE EXISTS (FROM bins)
)
SELECT load_bin, lower_edge, upper_edge, count(difficult) AS flights, avg(difficult) AS mean_difficult,
    avg(density) AS mean_ssr_dense, {_difficulty_correlation_sql("density")} AS corr_ssr_dense_difficult
FROM bins FULL JOIN densities USING (load_bin) GROUP BY ALL
"""

LOAD_DIFFICULTY_CURVE = f"""
WITH {_load_bin_ctes("least(8, count(DISTINCT pnr_rows))")}
SELECT load_bin, count(*) AS flights, avg(pnr_rows) AS mean_load, avg(difficult) AS mean_diff
FROM binned WHERE load_bin IS NOT NULL GROUP BY load_bin
"""

SSR_DIFFICULTY_CURVE = f"""
WITH {_load_bin_ctes("least(5, count(DISTINCT pnr_rows))")}
SELECT load_bin, count(*) AS flights, avg(ssr_wch / pnr_rows) AS mean_ssr, avg(difficult) AS mean_diff
FROM binned WHERE load_bin IS NOT NULL GROUP BY load_bin
"""

PUBLISH_CHART_TABLES = f"""
WITH figures AS MATERIALIZED ({PUBLISH_EXPLORATORY_REPORTS})
SELECT 'turn_slack_histogram' AS chart, bin_no AS point_no, NULL::VARCHAR AS label, lower_edge AS x,
    flights::DOUBLE AS y
FROM ({TURN_SLACK_HISTOGRAM})
UNION ALL SELECT 'score_histogram', bin_no, NULL, lower_edge, flights FROM ({SCORE_HISTOGRAM})
UNION ALL SELECT 'load_difficulty_curve', load_bin, NULL, mean_load, mean_diff FROM ({LOAD_DIFFICULTY_CURVE})
UNION ALL SELECT 'ssr_difficulty_curve', load_bin, NULL, mean_ssr, mean_diff FROM ({SSR_DIFFICULTY_CURVE})
UNION ALL SELECT 'top_transfer_routes', route_rank, route_ab, NULL, median_ratio FROM ({TOP_TRANSFER_ROUTES})
UNION ALL SELECT 'fds_buckets', severity, fds_bucket, NULL, flights FROM ({BUCKET_TOTALS})
UNION ALL SELECT 'delay_summary', 1, 'avg_dep_delay_min', NULL, avg_dep_delay_min FROM figures
UNION ALL SELECT 'delay_summary', 2, 'pct_departure_late', NULL, pct_departure_late FROM figures
UNION ALL SELECT 'turn_slack_counts', 1, 'turn_slack_lt_0', NULL, turn_slack_lt_0 FROM figures
UNION ALL SELECT 'turn_slack_counts', 2, 'turn_slack_le_5', NULL, turn_slack_le_5 FROM figures
"""

LEGS_FROM_HUB = f"""
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT DISTINCT origin, dest FROM ({FLIGHTS})
), places AS MATERIALIZED (
    SELECT origin AS airport FROM routes UNION SELECT dest FROM routes
), hubs AS MATERIALIZED ({HUBS}), paths (hub, airport, steps) AS (
    SELECT hub, hub, 0 FROM hubs
    UNION
    SELECT hub, dest, steps + 1 FROM paths JOIN routes ON origin = airport
    WHERE steps < (SELECT count(*) FROM places)
)
SELECT airport, min(steps) AS legs, first(hub ORDER BY steps, hub) AS nearest_hub
FROM places LEFT JOIN paths USING (airport) WHERE airport IS NOT NULL GROUP BY airport
"""
