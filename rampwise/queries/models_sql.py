"""DuckDB SQL equivalents of the same-named queries in ``models``."""

from rampwise.columns import FEATURE_TYPES
from rampwise.model.inputs import EXCLUDED_INPUTS
from rampwise.queries.extract_sql import FLIGHTS
from rampwise.queries.features_sql import BUILD_FEATURE_TABLE

INPUT_NAMES = [
    name
    for name, dtype in FEATURE_TYPES.items()
    if dtype in ("int", "bigint", "double") and name not in EXCLUDED_INPUTS
]
_FILLED_INPUTS = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in INPUT_NAMES
)

MODEL_INPUTS = (
    f"SELECT flight_id, difficult, {_FILLED_INPUTS} FROM ({BUILD_FEATURE_TABLE})"
)

CLASS_BALANCE = f"""
SELECT count(*) FILTER (difficult = 1) AS positives, count(*) FILTER (difficult = 0) AS negatives,
    least(greatest(coalesce(avg(difficult), 0.5), 1e-6), 1 - 1e-6) AS prior_share,
    greatest(1, negatives / greatest(positives, 1)) AS positive_weight,
    positives = 0 OR negatives = 0 AS single_class
FROM ({FLIGHTS})
"""

TIME_FOLDS = f"""
WITH placed AS (
    SELECT flight_id, row_number() OVER (ORDER BY dep_ts NULLS LAST, flight_id) AS flight_position,
        count(*) OVER () AS n, n // 5 AS stretch
    FROM ({FLIGHTS})
), folds AS (
    SELECT *, n - (4 - fold) * stretch AS trained FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM placed)
)
SELECT flight_id, flight_position,
    min(fold) FILTER (flight_position > trained AND flight_position <= trained + stretch) AS calibration_fold,
    (count(*) FILTER (stretch > 0 AND flight_position <= trained))::INT AS training_folds
FROM folds GROUP BY ALL
"""
