"""Publish daily rankings in full from a score file, or update them incrementally with late-arriving scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.errors import InputError, require_columns
from rampwise.reports.rankings import (
    TOP_FLIGHTS,
    count_daily_buckets,
    daily_rankings,
    filter_rankable_flights,
    with_rank_in_day,
)
from rampwise.sources.csv_reports import write_reports
from rampwise.sources.score_file import (
    SCORE_FILE,
    read_score_file,
    reorder_score_columns,
)
from rampwise.sources.standard import with_flight_id
from rampwise.sources.stored_table import NO_VERSION, StoredTable
from rampwise.storage import materialize, scratch_scope

RANKING_REPORTS = ("daily_rankings", "daily_rankings_top10", "daily_bucket_counts")
_RANKING_KEY = ["flight_id", "dep_date"]


def publish_rankings(spark: SparkSession, score_file: str, output: str) -> DataFrame:
    """Write the ``RANKING_REPORTS`` and return the full ranking, including ``flight_id``."""
    scored_df = read_score_file(spark, score_file)
    require_columns(SCORE_FILE, scored_df.columns, "dep_ts", "fds_bucket")
    ranking_df = daily_rankings(reorder_score_columns(with_flight_id(scored_df)))
    report_df = ranking_df.drop("flight_id")
    top_flights_df = report_df.filter(F.col("rank_in_day") <= TOP_FLIGHTS)
    reports = (
        report_df,
        top_flights_df,
        count_daily_buckets(ranking_df).orderBy("dep_date"),
    )
    write_reports(spark, dict(zip(RANKING_REPORTS, reports)), output)
    return ranking_df


def _rerank_with_new_flights(stored: DataFrame | None, added: DataFrame) -> DataFrame:
    if stored is None:
        return with_rank_in_day(added).withColumns(
            {"previous_rank": F.col("rank_in_day"), "date_refreshed": F.lit(False)}
        )
    existing_df = stored.select(
        *added.columns, F.col("rank_in_day").alias("previous_rank")
    )
    updates_df = added.join(
        existing_df.select(*_RANKING_KEY, "previous_rank"), _RANKING_KEY, "left"
    )
    merged_df = existing_df.join(added, _RANKING_KEY, "left_anti").unionByName(
        updates_df
    )
    return (
        with_rank_in_day(merged_df)
        .withColumn("date_refreshed", F.lit(True))
        .select(*stored.columns)
    )


@dataclass(frozen=True)
class StoredRankings:
    """Incrementally maintained rankings, partitioned by ``dep_date`` and always equivalent to a full rebuild.

    ``date_refreshed`` indicates whether a date has received new flights or scores since the initial load.
    ``previous_rank`` is a flight's rank before the latest such update, or null if that update inserted it.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, "dep_date")

    def add(self, scored_df: DataFrame) -> None:
        """Upsert flights that are new to their date or rescored, reranking and rewriting only the affected dates.

        Flights are matched on ``flight_id``, so scores without one are rejected.
        """
        require_columns("scores", scored_df.columns, "flight_id", "dep_ts", "fds")
        table = self._table
        with scratch_scope(self.spark):
            flights_df = materialize(
                filter_rankable_flights(scored_df).select(
                    *_RANKING_KEY, "dep_ts", "fds"
                )
            )
            if not flights_df.filter(F.isnull("flight_id")).isEmpty():
                raise InputError("some scores have no flight_id")
            if table.version() != NO_VERSION:
                flights_df = flights_df.join(
                    table.read(table.partitions_of(flights_df)),
                    flights_df.columns,
                    "left_anti",
                )
            table.update(flights_df, _rerank_with_new_flights)

    def read(self) -> DataFrame:
        """Return the current rankings."""
        return self._table.read().drop("dep_ts")
