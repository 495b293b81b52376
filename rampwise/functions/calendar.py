"""Wall-clock date and time functions, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed difference from ``start`` to ``end`` in fractional minutes."""
    return (end - start).cast("long") / 60.0


def year_month(timestamp_col: Column | str) -> Column:
    """Format a date or timestamp column as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp_col).cast("string"), 1, 7)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return F.to_date(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp_col)
    )


def as_instant(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, for operations such as watermarks that require ``timestamp``."""
    return F.timestamp_seconds(F.lit(0)) + (F.col(timestamp_col) - _epoch())


def parse_wall_clock(text: Column, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern into a second-precision ``timestamp_ntz``, or null if invalid."""
    # Spark only tolerates malformed input when parsing a time-zone-aware timestamp, so parse the text as UTC.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return _epoch() + F.unix_seconds(utc_timestamp) * F.expr("INTERVAL 1 SECOND")
