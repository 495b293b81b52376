"""Parse raw strings into text, numbers, flags, dates and timestamps.

Invalid values become null instead of failing the job. Spark's casts alone are too lenient (they
accept ``inf``, ``1d`` or ``2024-2``), so values are validated against a regex first. Trimming
Unicode whitespace costs several times more than scanning a row, so each parser has a fast path for
the common format and only trims the remaining values.

``raw`` is always a column name or a SQL expression of type string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive missing-value markers found in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
_NUMERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_SECOND = r":\d\d"


def _trim_sql(raw: str) -> str:
    return f"btrim({raw}, '{WHITE_SPACE}')"


def _full_match_sql(value: str, pattern: str) -> str:
    return rf"{value} RLIKE r'\A(?:{pattern})\z'"


def _allow_whitespace_padding(pattern: str) -> str:
    return rf"\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+"


def _try_cast_sql(raw: str, pattern: str, data_type: str) -> str:
    return f"""try_cast(CASE WHEN {_full_match_sql(raw, pattern)} THEN {raw}
        WHEN {_full_match_sql(raw, _allow_whitespace_padding(pattern))} THEN {_trim_sql(raw)} END AS {data_type})"""


def as_text(raw: str) -> Column:
    """Trim Unicode whitespace, returning null if the result is empty or a missing-value marker."""
    is_trimmed_sql = _full_match_sql(raw, "[!-~](?s:.*)(?<=[!-~])")
    return F.expr(
        f"""CASE WHEN {is_trimmed_sql} AND {raw} NOT IN ({_MISSING_MARKERS_SQL}) THEN {raw}
            WHEN {_trim_sql(raw)} NOT IN ({_MISSING_MARKERS_SQL}) THEN {_trim_sql(raw)} END"""
    )


def as_airport_code(raw: str) -> Column:
    """Clean the value with ``as_text`` and convert it to uppercase."""
    return F.upper(as_text(raw))


def as_cell(raw: str) -> Column:
    """Return the untrimmed value, or null if it is empty or exactly matches a missing-value marker."""
    return F.expr(f"CASE WHEN {raw} NOT IN ({_MISSING_MARKERS_SQL}) THEN {raw} END")


def as_number(raw: str) -> Column:
    """Parse a finite decimal number as a double."""
    number_sql = _try_cast_sql(raw, _NUMERAL, "DOUBLE")
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN. A comparison
    # would reference the expression twice, causing Spark to parse the value twice.
    return F.expr(f"nanvl({number_sql} % double('inf'), NULL)")


def as_truth(raw: str) -> Column:
    """Return 1 for numeric 1, ``y`` or ``true``; 0 for numeric 0, ``n`` or ``false``; otherwise null."""
    return F.expr(
        f"""CASE WHEN {raw} IN ('0', 'N') OR {_full_match_sql(raw, _allow_whitespace_padding("(?i)n|false"))} THEN 0
            WHEN {_full_match_sql(raw, _allow_whitespace_padding("(?i)1|y|true"))} THEN 1
            WHEN {_full_match_sql(raw, _allow_whitespace_padding(_NUMERAL))}
                THEN CASE try_cast({_trim_sql(raw)} AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END END"""
    )


def as_flag(raw: str) -> Column:
    """Parse a 0/1 flag, defaulting to 0 for missing or invalid values."""
    return F.coalesce(as_truth(raw), F.lit(0))


def as_date(raw: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.expr(_try_cast_sql(raw, _DATE, "DATE"))


def as_time(raw: str) -> Column:
    """Parse a date, ``T`` or a space, ``HH:mm`` and optional seconds as ``timestamp_ntz``, ignoring a trailing Z."""
    return F.expr(
        f"""try_cast(CASE WHEN {_full_match_sql(raw, _MINUTE + _SECOND + "Z?")} THEN substr({raw}, 1, 19)
            WHEN {_full_match_sql(raw, _allow_whitespace_padding(f"{_MINUTE}(?:{_SECOND})?Z?"))} THEN btrim({_trim_sql(raw)}, 'Z')
            END AS TIMESTAMP_NTZ)"""
    )
