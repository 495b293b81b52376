"""Airport congestion and route history, updated incrementally from the flight stream.

Late-arriving records are always counted. The state holds one row per airport and hour, or per route and
date, so it grows with the route network and the date range but not with the number of flights.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.features.flights import build_labelled_flights
from rampwise.features.history import (
    RATE_DATES,
    aggregate_daily_route_counts,
    with_route_rates,
)
from rampwise.functions.calendar import hour_start, year_month
from rampwise.operators.keyed import attach, drop_null_rows, upsert_by_key
from rampwise.operators.rolling import Frame
from rampwise.sources.stored_table import NO_VERSION, StoredTable
from rampwise.storage import materialize, staged
from rampwise.streaming.live_table import PARTITION_COLUMN, StreamingTable

# Do not change: existing calendar tables are hash-partitioned with this bucket count.
CALENDAR_BUCKETS = 16
_ROUTE_MONTH = [*ROUTE, PARTITION_COLUMN]


def _build_movement_struct(
    airport_col: str, timestamp_col: str, leaves: bool
) -> Column:
    hour = hour_start(timestamp_col).alias("hour_start")
    return F.struct(
        F.col(airport_col).alias("airport"), hour, F.lit(leaves).alias("leaves")
    )


class HourlyCongestion(StreamingTable):
    """Scheduled arrivals, departures and difficult departures per airport and clock hour."""

    keys = ("airport", "hour_start")

    def changes(self, flights: DataFrame) -> DataFrame:
        """Return updated counts for hours with new movements. Departures and arrivals count independently."""
        movement_structs = F.array(
            _build_movement_struct("origin", "dep_ts", leaves=True),
            _build_movement_struct("dest", "arr_ts", leaves=False),
        )
        movements = build_labelled_flights(flights).select(
            F.inline(movement_structs), "difficult"
        )
        is_departure = F.col("leaves")
        return (
            drop_null_rows(movements, self.keys)
            .groupBy(*self.keys)
            .agg(
                F.count_if(~is_departure).alias("arrivals"),
                F.count_if(is_departure).alias("departures"),
                F.count_if(is_departure & (F.col("difficult") == 1)).alias(
                    "difficult_departures"
                ),
            )
            .withColumn(PARTITION_COLUMN, year_month("hour_start"))
        )


def _merge_day_bitmasks(calendar: DataFrame) -> DataFrame:
    return calendar.groupBy("bucket", *_ROUTE_MONTH).agg(F.bit_or("days").alias("days"))


class RouteRates(StreamingTable):
    """Rolling rates of difficult and cancelled flights per route and date.

    An auxiliary calendar table stores a bitmask of operating days per route and month. It is used for partition
    pruning: only months within the rolling window of a change are read.
    """

    keys = (*ROUTE, "dep_date")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.calendar = StoredTable(spark, f"{path}/calendar", "bucket")

    def changes(self, flights: DataFrame) -> DataFrame:
        """Return updated daily counts for each route and date with new flights."""
        return aggregate_daily_route_counts(build_labelled_flights(flights)).withColumn(
            PARTITION_COLUMN, year_month("dep_date")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute and store rates for changed dates and for later dates whose rolling window includes them."""
        with staged(self.table.spark, batch_df) as batch_counts:
            bucket = F.pmod(F.xxhash64(*ROUTE), F.lit(CALENDAR_BUCKETS))
            day_bitmasks = _merge_day_bitmasks(
                batch_counts.withColumns(
                    {"bucket": bucket, "days": F.expr("shiftleft(1L, day(dep_date))")}
                )
            )
            self.calendar.append(day_bitmasks, _merge_day_bitmasks, batch_id)
            daily_counts = batch_counts.withColumn("changed", F.lit(True))
            if self.table.version() != NO_VERSION:
                stored_counts = self._within_reach(day_bitmasks).select(
                    *batch_counts.columns, F.lit(False).alias("changed")
                )
                daily_counts = upsert_by_key(stored_counts, daily_counts, self.keys)
            window_has_change = F.max("changed").over(
                Frame.last_observed(ROUTE, "dep_date", RATE_DATES).rows
            )
            updated_rates = (
                with_route_rates(daily_counts)
                .withColumn("changed", window_has_change)
                .filter("changed")
            )
            super().apply(updated_rates.drop("changed"), batch_id)

    def _within_reach(self, changed_days: DataFrame) -> DataFrame:
        """Read each route's rows for months fewer than ``RATE_DATES`` operating days from a changed month."""
        calendar = self.calendar.read(self.calendar.partitions_of(changed_days))
        months = _merge_day_bitmasks(
            calendar.join(changed_days, list(ROUTE), "left_semi")
        )
        months = attach(
            months,
            changed_days.select(*_ROUTE_MONTH, F.lit(True).alias("changed")),
            _ROUTE_MONTH,
        )
        preceding_window = Window.partitionBy(*ROUTE).orderBy(PARTITION_COLUMN)
        following_window = preceding_window.rowsBetween(
            Window.currentRow, Window.unboundedFollowing
        )
        last_day_index = F.col("dates")
        first_day_index = F.col("dates") - F.bit_count("days") + 1
        days_since_change = first_day_index - F.max(
            F.when(F.col("changed"), last_day_index)
        ).over(preceding_window)
        days_until_change = (
            F.min(F.when(F.col("changed"), first_day_index)).over(following_window)
            - last_day_index
        )
        required_months = materialize(
            months.withColumn(
                "dates", F.sum(F.bit_count("days")).over(preceding_window)
            )
            .select(
                *_ROUTE_MONTH,
                F.least(days_since_change, days_until_change).alias("distance"),
            )
            .filter(F.col("distance") < RATE_DATES)
        )
        return self.merge(
            self.table.read(self.table.partitions_of(required_months)).join(
                required_months, _ROUTE_MONTH, "left_semi"
            )
        )
