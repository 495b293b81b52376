"""Shared streaming utilities: file stream sources and idempotent micro-batch writes to a table."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rampwise.operators.ordering import first_per_group
from rampwise.session import changed_settings
from rampwise.sources.stored_table import StoredTable
from rampwise.sources.tables import RAW_SCHEMAS

# The partition column of a streaming table, and the batch ID column used to pick the latest row per key.
PARTITION_COLUMN = "part"
BATCH_COLUMN = "batch"


def read_raw_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the raw schema of ``table_name``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def create_checkpointed_writer(
    stream_df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``path``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; without one, it
    processes the available data and exits.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{path}/checkpoint"
    ).trigger(**trigger)


class StreamingTable(ABC):
    """A merge-on-read table maintained by a single streaming query.

    Each micro-batch appends only its own changes, so its cost does not grow with the table.
    The checkpoint is stored in the table directory and each batch ID becomes a table version,
    so a batch replayed after a restart is detected and skipped.
    """

    keys: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "update"

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, PARTITION_COLUMN)

    @abstractmethod
    def changes(self, *sources: DataFrame) -> DataFrame:
        """Return the stream of changes to apply, including ``PARTITION_COLUMN``."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge the stored rows of any range of batches. By default, keep the latest row per key."""
        return first_per_group(df, self.keys, [F.desc(BATCH_COLUMN)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of ``changes`` to the table."""
        self.table.append(
            batch_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
            self.merge,
            batch_id,
        )

    def start(
        self,
        *sources: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the raw ``sources``, or resume it from its checkpoint.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the
        first start. Every micro-batch opens all state partitions, so choose it to suit the state size.
        """
        writer = create_checkpointed_writer(
            self.changes(*sources), self.table.path, interval
        )
        settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with changed_settings(self.table.spark, settings):
            return writer.outputMode(self.output_mode).foreachBatch(self.apply).start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.merge(self.table.read()).drop(PARTITION_COLUMN, BATCH_COLUMN)


class StreamingSumTable(StreamingTable):
    """A streaming table whose ``changes`` are increments to the running totals for each key."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Sum the value columns per key."""
        group_cols = (*self.keys, PARTITION_COLUMN)
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in group_cols)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate the micro-batch by key and append the sums."""
        self.table.append(self.merge(batch_df), self.merge, batch_id)
