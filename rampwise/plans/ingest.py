"""Ingest partner deliveries into standardized tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import PUBLISHED_NAMES
from rampwise.session import run_concurrently, repartition_small_scan
from rampwise.sources.csv_files import cells, parse_csv_files, unreadable_files
from rampwise.sources.csv_reports import write_report
from rampwise.sources.deliveries import LOADED, Deliveries
from rampwise.sources.tables import write_table
from rampwise.storage import materialize


def ingest(files_df: DataFrame, output: str) -> DataFrame:
    """Load accepted folders into ``flights``, ``bookings`` and ``bags``, and write the ``rejected_folders`` report.

    Return each folder's ``status`` and, for loaded folders, the number of rows written to each table.
    """
    deliveries = Deliveries.inspect(files_df)
    tables = {
        "flight": deliveries.flights(),
        "booking": deliveries.bookings(),
        "bag": deliveries.bags(),
    }
    *written_dfs, _ = run_concurrently(
        files_df.sparkSession,
        *(
            partial(
                write_table,
                df.withColumnsRenamed(PUBLISHED_NAMES),
                output,
                f"{entity}s",
            )
            for entity, df in tables.items()
        ),
        lambda: write_report(deliveries.rejections(), output, "rejected_folders"),
    )

    summary_df = deliveries.folders()
    for entity, df in zip(tables, written_dfs):
        summary_df = (
            summary_df.join(df.groupBy("folder").count(), "folder", "left")
            .withColumn(
                f"{entity}_rows",
                F.when(F.col("status") == LOADED, F.zeroifnull("count")),
            )
            .drop("count")
        )
    return summary_df


def extract_cells(files_df: DataFrame, output: str) -> DataFrame:
    """Return every cell of the readable CSV files, and list the other files in the ``unreadable_files`` report."""
    parsed_df = materialize(
        parse_csv_files(repartition_small_scan(files_df, "file_id"))
    )
    write_report(unreadable_files(parsed_df), output, "unreadable_files")
    return cells(parsed_df)
