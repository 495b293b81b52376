"""Resumable end-to-end pipeline from a folder of CSV files to rankings and insights.

Each stage writes a completion marker recording the exact upstream run it consumed. On restart, a stage
is skipped only if its marker still matches and its outputs are complete. New input or a retrained model
therefore invalidates all downstream stages, and outputs of different models are never mixed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.features.table import ExtractSettings
from rampwise.model.boosting import BoostingSettings
from rampwise.model.ensemble import MODEL_TABLE, DifficultyModel
from rampwise.model.explain import IMPORTANCE_REPORT
from rampwise.plans.exploration import (
    EXPLORATORY_REPORTS,
    FEATURE_TABLE,
    publish_features,
    write_exploratory_reports,
)
from rampwise.plans.insights import INSIGHT_REPORTS, publish_insights
from rampwise.plans.rankings import RANKING_REPORTS, publish_rankings
from rampwise.plans.scoring import write_model_scores
from rampwise.session import run_concurrently
from rampwise.sources.csv_folder import CsvFolder
from rampwise.sources.csv_reports import read_report, report_path
from rampwise.sources.score_file import SCORE_FILE
from rampwise.sources.tables import read_table, table_path
from rampwise.storage import (
    exists,
    read_text_file,
    require_complete,
    scratch_scope,
    write_text_file,
)

MAIN_OUTPUTS = (
    *EXPLORATORY_REPORTS,
    SCORE_FILE,
    IMPORTANCE_REPORT,
    *RANKING_REPORTS,
    "destination_consistency",
    "destination_drivers",
)


@dataclass(frozen=True)
class _StageTracker:
    spark: SparkSession
    output: str

    def run_once(
        self,
        stage: str,
        fingerprint: str,
        output_paths: Sequence[str],
        stage_fn: Callable[[], object],
    ) -> str:
        """Run ``stage_fn`` unless complete for ``fingerprint``. Return the marker, used as the downstream fingerprint."""
        marker_path = f"{self.output}/receipts/{stage}"
        marker = read_text_file(self.spark, marker_path) or ""
        if marker.startswith(f"{fingerprint}\n") and all(
            exists(self.spark, f"{path}/_SUCCESS") for path in output_paths
        ):
            return marker
        write_text_file(self.spark, marker_path, "")
        with scratch_scope(self.spark):
            stage_fn()
        marker = f"{fingerprint}\n{stage} {uuid4().hex}"
        write_text_file(self.spark, marker_path, marker)
        return marker


def _row_count(spark: SparkSession, output: str, name: str) -> DataFrame:
    report_df = read_report(spark, report_path(output, name))
    return report_df.agg(
        F.lit(name).alias("output_name"), F.count("*").alias("row_count")
    )


def run_all(
    spark: SparkSession,
    folder: str,
    output: str,
    boosting: BoostingSettings = BoostingSettings(),
    settings: ExtractSettings = ExtractSettings(),
    feature_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Run incomplete or stale stages and return the row count of each of the ``MAIN_OUTPUTS``."""
    source = CsvFolder.find(spark, folder)
    features_path = table_path(output, FEATURE_TABLE)
    score_file = report_path(output, SCORE_FILE)

    def get_report_paths(*names: str) -> list[str]:
        return [report_path(output, name) for name in names]

    def read_features() -> DataFrame:
        require_complete(spark, features_path)
        return read_table(spark, output, FEATURE_TABLE)

    def build_features() -> None:
        publish_features(source.tables(), output, settings)

    def train() -> None:
        DifficultyModel.train(read_features(), boosting, feature_cols).save(
            spark, output
        )

    def score() -> None:
        write_model_scores(DifficultyModel.load(spark, output), read_features(), output)

    def build_insights() -> None:
        publish_insights(spark, score_file, output, source.playbook())

    run_stage = _StageTracker(spark, output).run_once
    features_marker = run_stage(
        "features",
        f"{source.fingerprint()}\n{settings}",
        [features_path],
        build_features,
    )
    run_stage(
        "exploration",
        features_marker,
        get_report_paths(*EXPLORATORY_REPORTS),
        lambda: write_exploratory_reports(read_features(), output),
    )
    training_marker = run_stage(
        "training",
        f"{features_marker}\n{boosting} {feature_cols}",
        [table_path(output, MODEL_TABLE)],
        train,
    )
    scoring_marker = run_stage(
        "scoring",
        training_marker,
        get_report_paths(SCORE_FILE, IMPORTANCE_REPORT),
        score,
    )
    run_stage(
        "rankings",
        scoring_marker,
        get_report_paths(*RANKING_REPORTS),
        lambda: publish_rankings(spark, score_file, output),
    )
    run_stage(
        "insights", scoring_marker, get_report_paths(*INSIGHT_REPORTS), build_insights
    )
    row_counts = run_concurrently(
        spark, *(partial(_row_count, spark, output, name) for name in MAIN_OUTPUTS)
    )
    return reduce(DataFrame.union, row_counts)
