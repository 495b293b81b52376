"""Parse many small CSV files with different schemas and encodings from a DataFrame of file contents.

Spark's CSV source applies one schema and one encoding to a whole scan, so it would need a scan per
schema. Here each file is a row (``file_id``, ``folder``, ``file_name``, ``file_bytes``) that is parsed
within its partition, without a shuffle. For a few large files, see ``rampwise.sources.csv_records``.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampwise.functions.parsing import as_cell
from rampwise.sources.discovery import is_csv_file

# All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Recursively load all files under ``root`` into a DataFrame with one row per file."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    # Spark lists empty files but returns no rows for them.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    listing = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_files = listing.join(files.select("path"), "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return empty_files.unionByName(files.select(*empty_files.columns)).select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``file_bytes``, replacing it with ``file_encoding``, ``header``, ``records`` and ``problem``.

    Each file is decoded as UTF-8 with any BOM stripped, or entirely as Latin-1 if that fails. Empty lines
    are skipped, and quoted fields may contain commas, line breaks and doubled quotes. ``problem`` is null
    for a readable file, otherwise ``no_header`` or ``overlong_record``.
    """
    utf8_text = F.col("file_bytes").cast("string")
    is_utf8 = F.is_valid_utf8(utf8_text)
    text = F.when(is_utf8, F.regexp_replace(utf8_text, r"\A\x{FEFF}", "")).otherwise(
        F.decode("file_bytes", "ISO-8859-1")
    )
    tokenized = files.withColumns(
        {
            "file_encoding": F.when(is_utf8, "utf-8").otherwise("latin-1"),
            "_rows": F.transform(
                F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0), split_fields
            ),
        }
    )
    header = F.get("_rows", 0)
    has_extra_fields = F.exists("_rows", lambda row: F.size(row) > F.size(header))
    return tokenized.withColumns(
        {
            "header": header,
            "records": F.slice("_rows", 2, F.size("_rows")),
            "problem": F.when(header.isNull(), "no_header").when(
                has_extra_fields, "overlong_record"
            ),
        }
    ).drop("file_bytes", "_rows")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Apply ``parse_files`` to the files whose names identify them as CSV."""
    return parse_files(files.filter(is_csv_file()))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the failure reason."""
    return parsed.filter(F.isnotnull("problem")).select(
        "file_id", "folder", "file_name", "problem"
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with its 1-based ``record_no`` and ``fields``."""
    valid_records = F.when(F.isnull("problem"), F.col("records"))
    return (
        parsed.select("*", F.posexplode(valid_records).alias("record_no", "fields"))
        .withColumn("record_no", F.col("record_no").cast("long") + 1)
        .drop("records", "problem")
    )


def cells(parsed: DataFrame) -> DataFrame:
    """Return one row per record and header position. Short records are padded with nulls."""
    exploded = records(parsed).select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    return exploded.select(
        "file_id",
        "record_no",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        as_cell("get(fields, index)").alias("cell_text"),
        "file_encoding",
    )
