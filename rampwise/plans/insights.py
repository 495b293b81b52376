"""Report consistently difficult destinations, their drivers and recommended actions from the score file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import require_columns
from rampwise.reports.destinations import (
    DEPARTURE_COLUMNS,
    rank_by_consistency,
    top_destinations_for_display,
    monthly_difficulty,
    with_fallback_label,
)
from rampwise.reports.drivers import (
    CANDIDATE_FEATURES,
    CORRELATION_COLUMN,
    default_playbook,
    drivers_by_destination,
    recommend_priority_actions,
    build_correlation_matrix,
)
from rampwise.session import limit_codegen_method_size
from rampwise.sources.csv_reports import write_reports
from rampwise.sources.score_file import SCORE_FILE, read_score_file
from rampwise.storage import materialize_with_cleanup, materialize

INSIGHT_REPORTS = (
    "destination_consistency",
    "destination_drivers",
    "top_destinations",
    "driver_matrix",
    "recommended_actions",
    "recommended_priorities",
)
_USED_COLUMNS = (
    "dest",
    "difficult",
    "fds",
    "fds_bucket",
    *DEPARTURE_COLUMNS,
    *CANDIDATE_FEATURES,
)


def publish_insights(
    spark: SparkSession, score_file: str, output: str, playbook: DataFrame | None = None
) -> DataFrame:
    """Write the ``INSIGHT_REPORTS`` and return the recommended priority actions.

    The score file requires only a destination, a departure time or date, and ``fds``. Missing driver
    columns are skipped, and a missing label is derived from the scores.
    """
    with limit_codegen_method_size(spark):
        return materialize_with_cleanup(
            spark, lambda: _write_insights(spark, score_file, output, playbook)
        )


def _write_insights(
    spark: SparkSession, score_file: str, output: str, playbook: DataFrame | None
) -> DataFrame:
    scored_df = read_score_file(spark, score_file)
    require_columns(SCORE_FILE, scored_df.columns, "dest")
    scored_df = with_fallback_label(
        materialize(
            scored_df.select(
                *(name for name in _USED_COLUMNS if name in scored_df.columns)
            )
        )
    )
    playbook = default_playbook(spark) if playbook is None else playbook

    ranking_df = materialize(rank_by_consistency(monthly_difficulty(scored_df)))
    drivers_df = materialize(drivers_by_destination(scored_df, ranking_df))
    recommendations_df = materialize(
        recommend_priority_actions(drivers_df, ranking_df, playbook)
    )
    # Sort reports with a fixed number of destinations in one partition to skip the range-partitioning sampling job.
    reports = (
        ranking_df.orderBy("dest_rank"),
        drivers_df.coalesce(1).orderBy("arr_ap", F.desc(CORRELATION_COLUMN), "feature"),
        top_destinations_for_display(ranking_df),
        build_correlation_matrix(drivers_df, ranking_df).coalesce(1).orderBy("arr_ap"),
        playbook,
        recommendations_df.coalesce(1).orderBy("dest_rank", "driver_rank"),
    )
    write_reports(spark, dict(zip(INSIGHT_REPORTS, reports)), output)
    return recommendations_df
