"""Build the feature table, exploratory reports and chart data from raw tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.features.table import ExtractSettings, build_feature_table
from rampwise.model.explain import IMPORTANCE_REPORT, get_top_features
from rampwise.reports.charts import (
    build_feature_charts,
    select_chart_points,
    build_score_charts,
)
from rampwise.reports.load_effects import LoadBins
from rampwise.reports.overview import HEADLINE_REPORTS, compute_headline_metrics
from rampwise.session import run_concurrently
from rampwise.sources.csv_reports import (
    read_report,
    report_path,
    write_report,
    write_reports,
)
from rampwise.sources.tables import RawTables, write_table
from rampwise.storage import exists, materialize, scratch_scope

FEATURE_TABLE = "features"
SSR_REPORT = "eda_ssr_vs_delay_by_load"
EXPLORATORY_REPORTS = (*HEADLINE_REPORTS, SSR_REPORT)


def publish_features(
    raw: RawTables, output: str, settings: ExtractSettings = ExtractSettings()
) -> DataFrame:
    """Write the feature table and return a DataFrame backed by the written files."""
    with scratch_scope(raw.flights.sparkSession):
        return write_table(build_feature_table(raw, settings), output, FEATURE_TABLE)


def write_exploratory_reports(features_df: DataFrame, output: str) -> DataFrame:
    """Write the ``EXPLORATORY_REPORTS`` for a persisted feature table and return the headline metrics as one row."""
    spark = features_df.sparkSession
    metrics_df, ssr_by_load_df = run_concurrently(
        spark,
        lambda: materialize(compute_headline_metrics(features_df)),
        lambda: LoadBins.of(features_df).requests_by_load(),
    )
    reports = {
        name: metrics_df.select(*columns) for name, columns in HEADLINE_REPORTS.items()
    }
    write_reports(
        spark, reports | {SSR_REPORT: ssr_by_load_df.orderBy("load_bin")}, output
    )
    return metrics_df


def explore(
    raw: RawTables, output: str, settings: ExtractSettings = ExtractSettings()
) -> DataFrame:
    """Write the feature table and exploratory reports, and return the headline metrics."""
    return write_exploratory_reports(publish_features(raw, output, settings), output)


def publish_charts(
    raw: RawTables,
    scored_df: DataFrame | None,
    output: str,
    settings: ExtractSettings = ExtractSettings(),
) -> DataFrame:
    """Write each chart's data under ``charts`` and return the union of the points read back from those files.

    The two score charts are skipped if ``scored_df`` is None. If the output folder contains feature
    importances from training, their chart is also written, but not returned.
    """
    spark = raw.flights.sparkSession
    feature_charts, score_charts = run_concurrently(
        spark,
        lambda: build_feature_charts(publish_features(raw, output, settings)),
        lambda: {} if scored_df is None else build_score_charts(scored_df),
    )
    charts_dir = f"{output}/charts"
    sorted_charts = {
        name: chart.orderBy("point_no")
        for name, chart in (feature_charts | score_charts).items()
    }
    charts = write_reports(spark, sorted_charts, charts_dir)

    importance_path = report_path(output, IMPORTANCE_REPORT)
    if exists(spark, importance_path):
        top_df = get_top_features(
            read_report(
                spark, importance_path, "feature string, importance_gain double"
            )
        )
        write_report(
            select_chart_points(
                top_df, "importance_rank", label="feature", y="importance_gain"
            ),
            charts_dir,
            "top_features",
        )
    return reduce(
        DataFrame.union,
        (
            chart.select(F.lit(name).alias("chart"), "*")
            for name, chart in charts.items()
        ),
    )
