"""Read and write CSV reports.

A report is a folder ``<name>.csv`` of UTF-8 part files, each with a header. Reading the parts in file
name order preserves the row order, so even the largest report can be written in parallel.
A ``compressed`` report has gzip part files, which are read the same way as uncompressed ones.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rampwise.session import run_concurrently
from rampwise.storage import exists, require_complete, write_text_file

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Gzip is not splittable (one task reads each file), so keep the part files small.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
# Marker file for reports with no multiline values, whose part files can be split at any line.
SPLITTABLE_MARKER = "_ONE_LINE_PER_RECORD"


def report_path(folder: str, name: str) -> str:
    """Return the path of report ``name`` in an output folder."""
    return f"{folder}/{name}.csv"


def write_report(
    rows: DataFrame, folder: str, name: str, compressed: bool = False
) -> DataFrame:
    """Write a report in overwrite mode and read it back. An empty report still has a header."""
    path = report_path(folder, name)
    rows.write.options(
        **CSV_DIALECT, **(_GZIP_WRITE_OPTIONS if compressed else {})
    ).csv(path, mode="overwrite")
    return read_report(rows.sparkSession, path, rows.schema)


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    compressed: bool = False,
) -> dict[str, DataFrame]:
    """Write multiple reports concurrently and read them back, keyed by name."""
    writers = [
        partial(write_report, df, folder, name, compressed)
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writers)))


def mark_splittable(spark: SparkSession, path: str) -> None:
    """Add the ``SPLITTABLE_MARKER`` to a written report, unless unbalanced quotes indicate a multiline value.

    Gzip files are never splittable, so compressed reports are neither scanned nor marked.
    """
    lines = spark.read.text(path)
    if any(part_file.endswith(".gz") for part_file in lines.inputFiles()):
        return
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    if lines.filter(quote_count % 2 == 1).count() == 0:
        write_text_file(spark, f"{path}/{SPLITTABLE_MARKER}", "")


def read_report(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a fully written report. All columns are strings unless a schema is given."""
    require_complete(spark, path)
    multiline = not exists(spark, f"{path}/{SPLITTABLE_MARKER}")
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, multiLine=multiline
    )
