"""Streaming score tables: the most difficult flights per airport and observed outcomes per score bucket."""

import json
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.features.flights import build_labelled_flights
from rampwise.functions.calendar import as_instant, year_month
from rampwise.operators.keyed import drop_null_rows
from rampwise.operators.ordering import top_n_per_group
from rampwise.reports.rankings import TOP_FLIGHTS, difficulty_sort_order
from rampwise.reports.scores import compute_risk_scores
from rampwise.sources.stored_table import NO_VERSION, StoredTable
from rampwise.storage import read_text_file, new_scratch_path, staged, write_text_file
from rampwise.streaming.live_table import (
    PARTITION_COLUMN,
    StreamingSumTable,
    StreamingTable,
)

FLIGHTS_PER_RANGE = 1_000_000
WATERMARK_DELAY = "24 hours"


class FlightsById:
    """A static lookup table, range-partitioned by ``flight_id`` so that joins can prune partitions."""

    def __init__(self, flights: DataFrame, flights_per_range: int = FLIGHTS_PER_RANGE):
        spark = flights.sparkSession
        self._table = StoredTable(spark, new_scratch_path(spark, "flights"), "id_range")
        with staged(spark, flights) as staged_df:
            num_ranges = max(2, math.ceil(staged_df.count() / flights_per_range))
            quantiles = staged_df.approxQuantile(
                "flight_id",
                [i / num_ranges for i in range(1, num_ranges)],
                0.25 / num_ranges,
            )
            splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
            self._ranges = Bucketizer(
                splits=splits, inputCol="flight_id", outputCol="id_range"
            )
            self._table.update(self._with_range(staged_df), lambda _, df: df)

    def _with_range(self, df: DataFrame) -> DataFrame:
        bucketized_df = self._ranges.transform(df.dropna(subset="flight_id"))
        return bucketized_df.withColumn("id_range", F.col("id_range").cast("int"))

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join the already materialized ``df`` to the flights on ``flight_id``."""
        pruned_flights = self._table.read(
            self._table.partitions_of(self._with_range(df))
        )
        return df.join(pruned_flights.drop("id_range"), "flight_id")


class WatchLists(StreamingTable):
    """The most difficult flights per origin airport and date. The stored rankings are the only state."""

    keys = ("origin", "dep_date")
    output_mode = "append"
    _flights: FlightsById

    def changes(self, risks: DataFrame, flights: DataFrame) -> DataFrame:
        """Return scores for the ``risks`` stream. Also parse and store the static ``flights`` table once."""
        valid_flights = drop_null_rows(
            build_labelled_flights(flights), self.keys
        ).withColumn(PARTITION_COLUMN, year_month("dep_date"))
        self._flights = FlightsById(
            valid_flights.select(*self.keys, "flight_id", "dep_ts", PARTITION_COLUMN)
        )
        return compute_risk_scores(risks).select("flight_id", "fds", "fds_bucket")

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep the top flights by difficulty for each key and assign ``rank_at_origin``."""
        return top_n_per_group(
            df, self.keys, difficulty_sort_order(), TOP_FLIGHTS, "rank_at_origin"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's top flights, to be ranked against the stored ones on merge."""
        with staged(self.table.spark, batch_df) as scores:
            self.table.append(
                self.merge(self._flights.join(scores)), self.merge, batch_id
            )

    def read(self) -> DataFrame:
        """Read the watch lists, including each flight's ``rank_at_origin``."""
        return (
            super()
            .read()
            .select(*self.keys, "rank_at_origin", "flight_id", "fds", "fds_bucket")
        )


class BucketOutcomes(StreamingSumTable):
    """Observed share of difficult flights per score bucket and departure date.

    A stream-stream join matches a score to its flight if they were received within ``match_within`` of each
    other, after which their state is evicted. Each stream must be ordered by ``received_at`` to within the
    watermark delay ``disorder``; later rows may go unmatched and are reported by ``late_rows``. Totals are
    aggregated in the table, so results for a date do not have to wait for the watermark.
    """

    keys = ("dep_date", "fds_bucket")
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        match_within: str = "168 hours",
        disorder: str = WATERMARK_DELAY,
    ):
        super().__init__(spark, path)
        self.match_within = match_within
        self.disorder = disorder
        self._late = StoredTable(spark, f"{path}/late", "stream")

    def changes(self, flights: DataFrame, risks: DataFrame) -> DataFrame:
        """Return increments for matched flights with a departure date, plus an event for each input row."""
        outcomes = self._watermarked(
            build_labelled_flights(flights), "reported_at", "dep_date", "difficult"
        )
        scores = self._watermarked(
            compute_risk_scores(risks), "scored_at", "fds", "fds_bucket"
        )
        tolerance = F.expr(f"INTERVAL {self.match_within}")
        within_tolerance = F.col("scored_at").between(
            F.col("reported_at") - tolerance, F.col("reported_at") + tolerance
        )
        matched = outcomes.join(
            scores, (outcomes["flight_id"] == scores["flight_id"]) & within_tolerance
        )
        increments = drop_null_rows(matched, ["dep_date"]).select(
            *self.keys,
            year_month("dep_date").alias(PARTITION_COLUMN),
            F.lit(1).alias("flights"),
            F.col("difficult").alias("difficult_flights"),
            F.col("fds").alias("total_fds"),
        )
        flight_events, risk_events = (
            df.select(F.lit(name).alias("stream"), "flight_id", "received_at")
            for name, df in (("flights", flights), ("flight_risks", risks))
        )
        return increments.unionByName(
            flight_events.union(risk_events), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch's increments to the totals and record its late events."""
        event_cols = ("stream", "flight_id", "received_at")
        with staged(self.table.spark, batch_df) as staged_df:
            self._record_late(
                staged_df.dropna(subset="stream").select(*event_cols), batch_id
            )
            super().apply(
                staged_df.filter(F.isnull("stream")).drop(*event_cols), batch_id
            )

    def _record_late(self, events: DataFrame, batch_id: int) -> None:
        # Alternate between two state files so a replayed batch can still read the previous batch's max event times.
        spark, (current_path, previous_path) = self.table.spark, (
            f"{self._late.path}/seen-{(batch_id - lag) % 2}" for lag in (0, 1)
        )
        max_event_times = json.loads(read_text_file(spark, previous_path) or "{}")
        event_time = as_instant("received_at")
        if max_event_times:
            max_micros = F.coalesce(
                *(
                    F.when(F.col("stream") == name, micros)
                    for name, micros in max_event_times.items()
                )
            )
            late_events = events.filter(
                event_time
                <= F.timestamp_micros(max_micros) - F.expr(f"INTERVAL {self.disorder}")
            )
            if not late_events.isEmpty():
                self._late.append(late_events, lambda df: df, batch_id)
        for name, micros in (
            events.dropna()
            .groupBy("stream")
            .agg(F.unix_micros(F.max(event_time)))
            .collect()
        ):
            max_event_times[name] = max(micros, max_event_times.get(name, micros))
        write_text_file(spark, current_path, json.dumps(max_event_times))

    def late_rows(self) -> DataFrame:
        """Return rows at least ``disorder`` behind the max event time of earlier batches in their ``stream``."""
        if self._late.version() == NO_VERSION:
            return self.table.spark.createDataFrame(
                [], "stream string, flight_id bigint, received_at timestamp_ntz"
            )
        return self._late.read()

    def read(self) -> DataFrame:
        """Read the counts and add the observed share of difficult flights and the mean score."""
        means = {
            "observed_share": F.col("difficult_flights") / F.col("flights"),
            "mean_fds": F.col("total_fds") / F.col("flights"),
        }
        return super().read().withColumns(means).drop("total_fds")

    def _watermarked(
        self, df: DataFrame, event_time_col: str, *columns: str
    ) -> DataFrame:
        timestamped_df = df.select(
            "flight_id", *columns, as_instant("received_at").alias(event_time_col)
        )
        return timestamped_df.withWatermark(event_time_col, self.disorder)
