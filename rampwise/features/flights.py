"""Row-level flight features: the difficulty label, calendar fields and time-of-day indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import indicator
from rampwise.sources.standard import standardize_flights

DIFFICULT_DELAY_MINUTES = 45.0
# Inclusive departure hour ranges for red-eye flights and the two daily connection banks.
NIGHT_FROM, NIGHT_UNTIL = 22, 5
MORNING_BANK = (6, 9)
EVENING_BANK = (17, 21)


def with_difficulty(
    flights: DataFrame, delay_minutes: float = DIFFICULT_DELAY_MINUTES
) -> DataFrame:
    """Add ``difficult``: 1 if the flight departed at least ``delay_minutes`` late, or was cancelled or diverted."""
    is_delayed = F.col("actual_departure_delay_minutes") >= delay_minutes
    is_disrupted = F.greatest("cancellation_flag", "diversion_flag") == 1
    return flights.withColumn("difficult", indicator(is_delayed | is_disrupted))


def route_label() -> Column:
    """Concatenate origin and destination with an arrow; null if either is null."""
    return F.concat("origin", F.lit("→"), "dest")


def with_schedule(flights: DataFrame) -> DataFrame:
    """Add calendar fields (weekdays start at Monday = 0), ``red_eye``, ``bank_window`` and ``route_ab``."""
    calendar_cols = {
        f"{prefix}_{field}": extract(f"{prefix}_ts")
        for prefix in ("dep", "arr")
        for field, extract in (("hour", F.hour), ("dow", F.weekday), ("month", F.month))
    }
    hour = calendar_cols["dep_hour"]
    return flights.withColumns(
        {
            "dep_date": F.to_date("dep_ts"),
            **calendar_cols,
            "red_eye": indicator((hour >= NIGHT_FROM) | (hour <= NIGHT_UNTIL)),
            "bank_window": F.when(hour.between(*MORNING_BANK), 1)
            .when(hour.between(*EVENING_BANK), 2)
            .otherwise(0),
            "route_ab": route_label(),
        }
    )


def build_labelled_flights(
    raw_flights: DataFrame, delay_minutes: float = DIFFICULT_DELAY_MINUTES
) -> DataFrame:
    """Standardize raw flights (batch or streaming) and add the difficulty label and schedule features."""
    return with_schedule(
        with_difficulty(standardize_flights(raw_flights), delay_minutes)
    )
