"""Running totals of bookings and bags.

Late data is always counted, so there is no watermark and state is never evicted. On a cluster, use
the RocksDB state store, as recommended in ``rampwise.session``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY, quoted
from rampwise.features.loads import booking_totals
from rampwise.functions.arithmetic import ratio_or_zero
from rampwise.functions.calendar import year_month
from rampwise.operators.keyed import drop_null_rows
from rampwise.sources.headers import TableLayout
from rampwise.sources.standard import parse_bags, standardize_bookings
from rampwise.storage import staged
from rampwise.streaming.live_table import (
    PARTITION_COLUMN,
    StreamingSumTable,
    StreamingTable,
)


class BookingTotals(StreamingTable):
    """Passenger and service request totals per flight key."""

    keys = FLIGHT_KEY

    def changes(self, bookings: DataFrame) -> DataFrame:
        """Return updated totals for each flight key with new bookings."""
        return booking_totals(standardize_bookings(bookings)).withColumn(
            PARTITION_COLUMN, F.lit(0)
        )


class BagTotals(StreamingSumTable):
    """Bag totals per non-null flight key and date. Rows that differ only in ``received_at`` are duplicates.

    The deduplication state holds only a digest and a first-seen timestamp per message. An aggregation is used
    because it combines duplicates map-side, whereas ``dropDuplicates`` would shuffle them all to one task.
    """

    keys = (*FLIGHT_KEY, "bag_date")

    def changes(self, bags: DataFrame) -> DataFrame:
        """Return the messages with their bag counts, unioned with a first-seen row for each digest."""
        dedup_fields = F.array(
            *(quoted(name) for name in bags.columns if name != "received_at")
        )
        digest = F.unhex(
            F.sha2(F.to_json(dedup_fields.cast("array<binary>")), 256)
        ).alias("digest")
        parsed_bags = parse_bags(bags, TableLayout("bags", bags.columns), [digest])
        # current_timestamp() is the micro-batch timestamp, so it is unchanged if the batch is replayed.
        messages = drop_null_rows(
            parsed_bags.withColumnRenamed("service_date", "bag_date"), self.keys
        ).select(
            "digest",
            F.current_timestamp().alias("seen_at"),
            *self.keys,
            year_month("bag_date").alias(PARTITION_COLUMN),
            F.lit(1).alias("messages"),
            F.zeroifnull("bag_count").alias("total_bags"),
            F.zeroifnull("transfer_bag_count").alias("transfer_bags"),
            F.zeroifnull("checked_bag_count").alias("checked_bags"),
        )
        digests = bags.select(digest, F.current_timestamp().alias("seen_at"))
        first_seen = digests.groupBy("digest").agg(F.min("seen_at").alias("seen_at"))
        return messages.unionByName(first_seen, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the messages and add those first seen in this micro-batch to the totals."""
        with staged(self.table.spark, batch_df) as staged_df:
            join_keys = ["digest", "seen_at"]
            messages = staged_df.dropna(subset="messages").distinct()
            first_seen = staged_df.filter(F.isnull("messages"))
            super().apply(
                messages.join(first_seen, join_keys, "left_semi").drop(*join_keys),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Read the totals and add the ratio of transfer bags to checked bags."""
        return (
            super()
            .read()
            .withColumn(
                "transfer_checked_ratio", ratio_or_zero("transfer_bags", "checked_bags")
            )
        )
