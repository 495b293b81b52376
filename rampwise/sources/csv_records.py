"""Read large CSV files as string columns, splitting each file across tasks and never dropping fields.

An initial pass over the lines detects each file's format. If all files share an encoding and have no multiline
fields, Spark's CSV source reads them. Otherwise this module decodes the lines and merges them into records.
"""

import codecs
import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rampwise.errors import InputError
from rampwise.operators.keyed import attach
from rampwise.operators.ordering import with_row_number, with_running_total
from rampwise.sources.csv_files import QUOTED_CONTENT_PATTERN, split_fields
from rampwise.sources.csv_reports import CSV_DIALECT
from rampwise.storage import materialize, read_blocks, require_complete

_SOURCE_POSITION_COLUMN = "_place_in_source"
# Only a leading quote starts a quoted field; a mid-field quote, as in 24" bag, is a literal character.
_CLOSED_FIELD_PATTERN = rf'(?:"({QUOTED_CONTENT_PATTERN})"|(?!"))([^,\r\n]*+)'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:{_CLOSED_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
)
_FIRST_RECORD_PATTERN = re.compile(
    rf"[\r\n]*+((?:{_CLOSED_FIELD_PATTERN},)*{_CLOSED_FIELD_PATTERN})[\r\n]"
)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _source_position() -> Column:
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def _field_count(record: Column) -> Column:
    without_quoted_text = F.regexp_replace(
        record, rf'(?<![^,])"{QUOTED_CONTENT_PATTERN}"', ""
    )
    stripped = F.when(record.contains('"'), without_quoted_text).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def _read_header(spark: SparkSession, file_path: str, encoding: str) -> list[str]:
    """Return the header fields, reading as many blocks as the first record spans."""
    text = ""
    for buffer in accumulate(read_blocks(spark, file_path)):
        if _FIRST_RECORD_PATTERN.match(
            text := buffer.removeprefix(codecs.BOM_UTF8).decode(encoding, "replace")
        ):
            break
    if not (header_match := _FIRST_RECORD_PATTERN.match(f"{text}\n")):
        raise InputError(f"{file_path} has no header")
    return [
        quoted.replace('""', '"') + rest
        for quoted, rest in re.findall(
            f"{_CLOSED_FIELD_PATTERN},", f"{header_match[1]},"
        )
    ]


def _build_string_schema(header: list[str]) -> StructType:
    """Build an all-string schema. The first duplicate column keeps its name, whereas Spark would rename them all."""
    schema = StructType()
    for position, name in enumerate(header, start=1):
        is_new = name and name.lower() not in map(str.lower, schema.names)
        schema.add(name if is_new else f"{name}#{position}", "string")
    return schema


def _with_preceding_count(
    lines: DataFrame, group_cols: list[str], flag: Column, output_col: str
) -> DataFrame:
    totals = with_running_total(
        lines.withColumn("counted", flag.cast("int")),
        group_cols,
        [_SOURCE_POSITION_COLUMN],
        "counted",
    )
    return totals.withColumnRenamed("weight_before", output_col).drop(
        "counted", "group_weight"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records without scanning any file sequentially.

    Each line either resets the quote state (inside or outside quotes) to a fixed value, preserves it or toggles
    it. The state after any line therefore follows from the last reset and the number of toggles since.
    """
    opens_quote = _ends_in_quotes(F.col("value"))
    stays_in_quotes = _ends_in_quotes(F.concat(F.lit('"'), "value"))
    lines = lines.withColumns(
        {
            "opens": opens_quote.cast("int"),
            "settles": (opens_quote == stays_in_quotes).cast("int"),
        }
    )
    lines = _with_preceding_count(lines, ["file"], F.col("settles"), "stretch")
    lines = lines.withColumn("stretch", F.col("stretch") + F.col("settles"))
    lines = _with_preceding_count(lines, ["file", "stretch"], F.col("opens"), "flips")
    lines = _with_preceding_count(
        lines, ["file"], (F.col("flips") + F.col("opens")) % 2 == 0, "record"
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(_SOURCE_POSITION_COLUMN, "value")))[
            "value"
        ],
        "\n",
    )
    return (
        lines.groupBy("file", "record")
        .agg(
            F.min(_SOURCE_POSITION_COLUMN).alias(_SOURCE_POSITION_COLUMN),
            text.alias("value"),
        )
        .drop("record")
    )


def _read_records(spark: SparkSession, path: str, file_stats: DataFrame) -> DataFrame:
    """Return the ``file``, source position and text of every record, excluding headers."""
    lines = spark.read.text(_escape_glob(path), lineSep="\n").withColumn(
        _SOURCE_POSITION_COLUMN, _source_position()
    )
    decoded = F.when(F.col("is_utf8"), F.col("value")).otherwise(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    )
    lines = attach(
        lines.withColumn("file", F.col(_SOURCE_POSITION_COLUMN)["file_path"]),
        file_stats,
        ["file"],
    )
    lines = materialize(
        lines.select(
            "file", _SOURCE_POSITION_COLUMN, decoded.alias("value"), "spans_lines"
        )
    )
    records = (
        lines.filter("NOT spans_lines")
        .drop("spans_lines")
        .unionByName(_merge_multiline_records(lines.filter("spans_lines")))
    )
    records = materialize(
        records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).filter(
            "value != ''"
        )
    )
    headers = materialize(
        records.groupBy("file").agg(
            F.min(_SOURCE_POSITION_COLUMN).alias(_SOURCE_POSITION_COLUMN)
        )
    )
    return records.join(headers, _SOURCE_POSITION_COLUMN, "left_anti")


def _read_with_source_position(spark: SparkSession, path: str) -> DataFrame:
    require_complete(spark, path)
    line = F.col("value")
    file_stats = (
        spark.read.text(_escape_glob(path))
        .filter(line != "")
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(
            F.bool_and(F.is_valid_utf8(line)).alias("is_utf8"),
            F.bool_or(_ends_in_quotes(line)).alias("spans_lines"),
            F.max(_field_count(line)).alias("fields"),
        )
    )
    supports_native_reader = (F.min("is_utf8") == F.max("is_utf8")) & ~F.bool_or(
        "spans_lines"
    )
    first_file, widest_record, use_native_reader = file_stats.agg(
        F.min(F.struct("file", "is_utf8")),
        F.max(F.struct("fields", "file")),
        supports_native_reader,
    ).first()
    if first_file is None:
        raise InputError(f"{path} has no header")
    encoding = "UTF-8" if first_file.is_utf8 else "ISO-8859-1"
    schema = _build_string_schema(
        _read_header(spark, unquote(first_file.file), encoding)
    )

    if use_native_reader:
        df = (
            spark.read.schema(schema)
            .options(**CSV_DIALECT)
            .csv(_escape_glob(path), encoding=encoding)
        )
        df = df.withColumn(_SOURCE_POSITION_COLUMN, _source_position())
    else:
        records = _read_records(spark, path, materialize(file_stats))
        (widest_record,) = records.agg(
            F.max(F.struct(_field_count(line).alias("fields"), "file"))
        ).first()
        columns = (
            F.nullif(F.get("fields", index), F.lit("")).alias(name)
            for index, name in enumerate(schema.names)
        )
        df = records.withColumn("fields", split_fields(line)).select(
            *columns, _SOURCE_POSITION_COLUMN
        )
    if widest_record and widest_record.fields > len(schema):
        raise InputError(
            f"{unquote(widest_record.file)} has an overlong record: {widest_record.fields} fields, not {len(schema)}"
        )
    return df


def read_text_csv(
    spark: SparkSession, path: str, row_number: str | None = None
) -> DataFrame:
    """Read a CSV file or a folder of part files with the same header, each as UTF-8 with a Latin-1 fallback.

    Short records are padded with nulls; a record with more fields than the header raises ``InputError``.
    If ``row_number`` names a column missing from the files, it is added as a 1-based row number.
    """
    df = _read_with_source_position(spark, path)
    if row_number and row_number not in map(str.strip, df.columns):
        df = (
            with_row_number(df, [], [_SOURCE_POSITION_COLUMN])
            .withColumnRenamed("position", row_number)
            .drop("group_size")
        )
    return df.drop(_SOURCE_POSITION_COLUMN)
