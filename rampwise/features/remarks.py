"""Special service requests recorded in free-text agent remarks rather than in booking flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import FLIGHT_KEY
from rampwise.functions.arithmetic import ratio_or_zero
from rampwise.functions.parsing import as_text
from rampwise.operators.keyed import attach, drop_null_rows

# Regex for each request type, matched anywhere in a remark (ASCII case-insensitive).
REQUEST_PATTERNS = {"wheelchair": "wheelchair|wch", "umnr": "umnr|unaccompanied"}
_BOOKING_KEY = ("record_locator", "flight_number")


def count_special_requests(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Count distinct bookings per non-null flight key, in total and for each request type found in remarks.

    Both sides are deduplicated to one row per booking first to prevent join fan-out.
    """
    request_flags = remarks.groupBy(
        *(as_text(name).alias(name) for name in _BOOKING_KEY)
    ).agg(
        *(
            F.bool_or(F.col("special_service_request").rlike(f"(?i){pattern}")).alias(
                request_type
            )
            for request_type, pattern in REQUEST_PATTERNS.items()
        )
    )
    distinct_bookings = drop_null_rows(
        bookings.select(*FLIGHT_KEY, "record_locator"), FLIGHT_KEY
    ).distinct()
    return (
        attach(distinct_bookings, request_flags, _BOOKING_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("record_locator").alias("distinct_bookings"),
            *(
                F.count_if(request_type).alias(f"{request_type}_bookings")
                for request_type in REQUEST_PATTERNS
            ),
        )
        .withColumn(
            "wheelchair_share",
            ratio_or_zero("wheelchair_bookings", "distinct_bookings"),
        )
    )
