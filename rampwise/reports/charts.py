"""Data for the overview charts, with columns ``point_no``, ``label``, ``x`` and ``y``. No charts are rendered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.reports.load_effects import LoadBins
from rampwise.reports.overview import (
    compute_headline_metrics,
    transfer_heavy_routes,
    build_turn_slack_histogram,
)
from rampwise.reports.scores import flights_per_bucket, build_score_histogram
from rampwise.session import run_concurrently
from rampwise.storage import materialize


def select_chart_points(
    df: DataFrame, point_no: str, y: str, x: str | None = None, label: str | None = None
) -> DataFrame:
    """Select the given columns and cast them to the chart schema."""
    column_specs = {
        "point_no": (point_no, "int"),
        "label": (label, "string"),
        "x": (x, "double"),
        "y": (y, "double"),
    }
    return df.select(
        *(
            (F.col(source) if source else F.lit(None)).cast(dtype).alias(name)
            for name, (source, dtype) in column_specs.items()
        )
    )


def _build_bar_chart(summary_df: DataFrame, *metric_columns: str) -> DataFrame:
    metric_map = F.map_from_arrays(
        F.lit(list(metric_columns)), F.array(*metric_columns)
    )
    bars = summary_df.select(F.posexplode(metric_map)).withColumn(
        "bar", F.col("pos") + 1
    )
    return select_chart_points(bars, "bar", y="value", label="key")


def _build_load_curves(features: DataFrame) -> list[DataFrame]:
    load_bins = LoadBins.of(features)
    return run_concurrently(
        features.sparkSession, load_bins.difficulty_curve, load_bins.request_curve
    )


def build_feature_charts(features: DataFrame) -> dict[str, DataFrame]:
    """Build chart data from a materialized feature table, keyed by chart name."""
    metrics, slack_histogram, transfer_routes, (load_curve, ssr_curve) = (
        run_concurrently(
            features.sparkSession,
            lambda: materialize(compute_headline_metrics(features)),
            lambda: build_turn_slack_histogram(features),
            lambda: transfer_heavy_routes(features),
            lambda: _build_load_curves(features),
        )
    )
    return {
        "delay_summary": _build_bar_chart(
            metrics, "avg_dep_delay_min", "pct_departure_late"
        ),
        "turn_slack_counts": _build_bar_chart(
            metrics, "turn_slack_lt_0", "turn_slack_le_5"
        ),
        "turn_slack_histogram": select_chart_points(
            slack_histogram, "bin_no", x="lower_edge", y="flights"
        ),
        "top_transfer_routes": select_chart_points(
            transfer_routes, "route_rank", label="route_ab", y="median_ratio"
        ),
        "load_difficulty_curve": select_chart_points(
            load_curve, "load_bin", x="mean_load", y="mean_diff"
        ),
        "ssr_difficulty_curve": select_chart_points(
            ssr_curve, "load_bin", x="mean_ssr", y="mean_diff"
        ),
    }


def build_score_charts(scored_flights: DataFrame) -> dict[str, DataFrame]:
    """Build chart data from scored flights, keyed by chart name."""
    return {
        "score_histogram": select_chart_points(
            build_score_histogram(scored_flights), "bin_no", x="lower_edge", y="flights"
        ),
        "fds_buckets": select_chart_points(
            flights_per_bucket(scored_flights),
            "severity",
            label="fds_bucket",
            y="flights",
        ),
    }
