"""DuckDB SQL equivalents of the same-named queries in ``insights``."""

from rampwise.queries.extract_sql import SCORED
from rampwise.queries.features_sql import BUILD_FEATURE_TABLE
from rampwise.reports.drivers import CANDIDATE_FEATURES

DESTINATION_MONTHLY = f"""
SELECT dest AS arr_ap, year_month AS dep_month, count(*) AS flights, avg(difficult) AS pct_difficult,
    avg(fds) AS mean_fds
FROM ({SCORED}) WHERE dep_date IS NOT NULL GROUP BY dest, year_month
"""

DESTINATION_CONSISTENCY = f"""
WITH destinations AS (
    SELECT arr_ap, sum(m.flights)::BIGINT AS flights, avg(m.mean_fds) AS mean_fds,
        avg(m.pct_difficult) AS pct_difficult, count(*) AS mo_count,
        CASE WHEN count(*) > 1 THEN stddev_pop(m.mean_fds) / (avg(m.mean_fds) + 1e-6) END AS fds_cv,
        CASE WHEN count(*) > 1 THEN stddev_pop(m.pct_difficult) / (avg(m.pct_difficult) + 1e-6) END AS diff_cv
    FROM ({DESTINATION_MONTHLY}) m GROUP BY arr_ap
)
SELECT *, pct_difficult * (1 - least(coalesce(diff_cv, 0), 1)) AS consistency_score,
    (row_number() OVER (
        ORDER BY round(consistency_score, 9) DESC, round(pct_difficult, 9) DESC, flights DESC,
            arr_ap NULLS LAST
    ))::INT AS dest_rank
FROM destinations
"""

TOP_DESTINATIONS = f"""
SELECT dest_rank, arr_ap, consistency_score, 100 * pct_difficult AS percent_difficult,
    (row_number() OVER (ORDER BY round(pct_difficult, 9), dest_rank))::INT AS display_order
FROM ({DESTINATION_CONSISTENCY}) WHERE dest_rank <= 15
"""


def _spearman_sql(flights_sql: str, group_keys: str) -> str:
    def average_rank_sql(column: str) -> str:
        return f"""rank() OVER (PARTITION BY {group_keys} ORDER BY {column})
            + (count(*) OVER (PARTITION BY {group_keys}, {column}) - 1) / 2"""

    return f"""
WITH pairs AS (
    SELECT dest AS arr_ap, difficult, unnest({list(CANDIDATE_FEATURES)}) AS feature,
        round(unnest([{", ".join(CANDIDATE_FEATURES)}]), 9) AS x
    FROM ({flights_sql})
), ranked AS (
    SELECT *, {average_rank_sql("x")} AS x_rank, {average_rank_sql("difficult")} AS y_rank FROM pairs WHERE x IS NOT NULL
)
SELECT {group_keys}, count(*) AS known,
    CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(difficult) < max(difficult)
        THEN corr(x_rank, y_rank) END AS spearman_with_difficult
FROM ranked GROUP BY {group_keys}
"""


_TOP_DESTINATION_FLIGHTS = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE})
WHERE flight_id IN (SELECT flight_id FROM flight_risks WHERE NOT isnan(probability))
    AND dest IN (SELECT arr_ap FROM ({DESTINATION_CONSISTENCY}) WHERE dest_rank <= 20)
"""

DESTINATION_DRIVERS = f"""
SELECT arr_ap, feature, spearman_with_difficult FROM ({_spearman_sql(_TOP_DESTINATION_FLIGHTS, "arr_ap, feature")})
WHERE spearman_with_difficult IS NOT NULL
"""

_MATRIX_COLUMNS = ", ".join(
    f"coalesce(max(spearman_with_difficult) FILTER (feature = '{name}'), 0) AS {name}"
    for name in CANDIDATE_FEATURES
)

DRIVER_MATRIX = f"""
SELECT arr_ap, {_MATRIX_COLUMNS}
FROM ({DESTINATION_DRIVERS}) JOIN ({DESTINATION_CONSISTENCY}) USING (arr_ap)
WHERE dest_rank <= 10 GROUP BY arr_ap
"""

NETWORK_DRIVERS = f"""
SELECT feature, coalesce(known, 0) AS flights, spearman_with_difficult,
    (row_number() OVER (ORDER BY round(abs(spearman_with_difficult), 9) DESC NULLS LAST, feature))::INT
        AS strength_rank
FROM (SELECT unnest({list(CANDIDATE_FEATURES)}) AS feature)
LEFT JOIN ({_spearman_sql(BUILD_FEATURE_TABLE, "feature")}) USING (feature)
"""

PUBLISH_DESTINATION_INSIGHTS = f"""
WITH strongest AS (
    SELECT *, row_number() OVER (PARTITION BY arr_ap ORDER BY round(spearman_with_difficult, 9) DESC, feature)
        AS place
    FROM ({DESTINATION_DRIVERS}) QUALIFY place <= 3
), lists AS (
    SELECT arr_ap, string_agg(feature, ', ' ORDER BY place) AS listed FROM strongest GROUP BY arr_ap
)
SELECT dest_rank, arr_ap, coalesce(place, 0)::INT AS driver_rank, feature, spearman_with_difficult, advice,
    coalesce(listed, '') AS focus
FROM ({DESTINATION_CONSISTENCY})
LEFT JOIN strongest USING (arr_ap)
LEFT JOIN lists USING (arr_ap)
LEFT JOIN driver_playbook ON driver = feature
WHERE dest_rank <= 10
"""
