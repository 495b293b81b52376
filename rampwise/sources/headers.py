"""Map source column names to canonical fields.

The same matching rules apply to tables, whose schema is known at query planning time, and to delivered
files, which each have their own header and are processed together.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from rampwise.columns import quoted
from rampwise.errors import MissingColumnsError


@dataclass(frozen=True)
class Field:
    """A canonical column and the rules for matching it to a source column.

    An exact match on ``name`` takes precedence, then an exact match on ``synonyms``, then the
    case-insensitive regex ``patterns`` in order. Ties go to the leftmost column. If
    ``match_own_name`` is False, ``name`` gets no priority over other pattern matches.
    """

    name: str
    patterns: tuple[str, ...] = ()
    synonyms: tuple[str, ...] = ()
    required: bool = False
    match_own_name: bool = True

    @property
    def exact_names(self) -> tuple[str, ...]:
        """The names to match exactly, in priority order."""
        return (self.name, *self.synonyms) if self.match_own_name else self.synonyms

    def find(self, header: Sequence[str]) -> str | None:
        """Return the column name in ``header`` that best matches this field, or None."""
        exact_matches = [name for name in self.exact_names if name in header]
        regex_matches = [
            name
            for pattern in self.patterns
            for name in header
            if re.search(pattern, name, re.I)
        ]
        return next(iter(exact_matches + regex_matches), None)

    def position_in(self, header: str) -> Column:
        """Return this field's 1-based position in the array column ``header``, or null if it is missing."""
        exact_positions = [F.array_position(header, name) for name in self.exact_names]
        regex_positions = [_first_match(header, pattern) for pattern in self.patterns]
        return F.coalesce(*map(F.nullifzero, exact_positions + regex_positions)).cast(
            "int"
        )


def _first_match(header: str, pattern: str) -> Column:
    return F.array_position(
        F.transform(header, lambda name: F.rlike(name, F.lit(f"(?iu){pattern}"))), True
    )


# Column name variants used by carriers and partners.
COMPANY = Field(
    "company_id",
    (r"^company[_ ]?id$", r"^airline[_ ]?id$", r"^carrier(_id)?$"),
    required=True,
)
FLIGHT_NUMBER = Field(
    "flight_number",
    (r"^flight[_ ]?number$", r"^flight(no)?$", r"^flt[_ ]?num(ber)?$"),
    required=True,
)
ORIGIN = Field(
    "scheduled_departure_airport_code",
    (r"(dep|origin|org)[_ ]?(airport|station)?[_ ]?(iata|code)?$",),
    synonyms=("scheduled_departure_station_code",),
    required=True,
)
DEST = Field(
    "scheduled_arrival_airport_code",
    (r"(arr|dest|destination)[_ ]?(airport|station)?[_ ]?(iata|code)?$",),
    synonyms=("scheduled_arrival_station_code",),
    required=True,
)
DEPARTURE = Field(
    "scheduled_departure_datetime_local",
    (r"scheduled.*dep.*time.*local",),
    required=True,
)
ARRIVAL = Field("scheduled_arrival_datetime_local", (r"scheduled.*arr.*time.*local",))
AIRCRAFT = Field("aircraft_type", (r"^fleet[_ ]?type$", r"^aircraft$"))

KEY_FIELDS = (COMPANY, FLIGHT_NUMBER, ORIGIN, DEST)
SCHEDULE_FIELDS = (DEPARTURE, ARRIVAL, AIRCRAFT)

# All fields read from each table type.
FIELDS = {
    "flights": (
        *KEY_FIELDS,
        *SCHEDULE_FIELDS,
        Field("scheduled_departure_date_local"),
        Field("actual_departure_datetime_local"),
        Field("actual_arrival_datetime_local"),
        Field("actual_departure_delay_minutes"),
        Field("actual_arrival_delay_minutes"),
        Field("total_seats"),
        Field("minimum_turn_minutes"),
        Field(
            "planned_ground_time_minutes", synonyms=("scheduled_ground_time_minutes",)
        ),
        Field("scheduled_ground_time_minutes"),
        Field("actual_ground_time_minutes"),
        Field("actual_taxi_out_minutes"),
        Field("cancellation_flag"),
        Field("diversion_flag"),
    ),
    "bookings": (
        *KEY_FIELDS,
        Field("scheduled_departure_date_local"),
        Field("record_locator"),
        Field("total_pax"),
        Field("is_child"),
        Field("lap_child_count"),
        Field("ssr_wheelchair", (r"ssr|wheelchair|wch",), match_own_name=False),
        Field("umnr_flag", (r"umnr|unaccompanied",), match_own_name=False),
    ),
    "bags": (
        *KEY_FIELDS,
        Field("scheduled_departure_date_local"),
        Field("bag_count"),
        Field("special_bag_flag"),
        Field(
            "transfer_bag_count",
            (r"(?s)^(?=.*transfer)(?=.*bag)",),
            match_own_name=False,
        ),
        Field(
            "checked_bag_count", (r"(?s)^(?=.*checked)(?=.*bag)",), match_own_name=False
        ),
    ),
}


class Layout(Protocol):
    """Interface for accessing the fields of raw rows by canonical name."""

    def has(self, name: str) -> Column:
        """Check whether the field exists in the row's source schema."""

    def __getitem__(self, name: str) -> str:
        """Return a SQL expression for the field's raw string value, which is null if the source lacks the field."""


class TableLayout:
    """The layout of a flights, bookings or bags table. Required columns are validated on construction."""

    def __init__(self, table: str, header: Sequence[str]):
        self._sources = {field.name: field.find(header) for field in FIELDS[table]}
        missing = [
            field.name
            for field in FIELDS[table]
            if field.required and not self._sources[field.name]
        ]
        if missing:
            raise MissingColumnsError(table, missing, header)

    def columns_of(self, *names: str) -> list[str]:
        """Return the source column names for the given fields, skipping any that are missing."""
        return [self._sources[name] for name in names if self._sources[name]]

    def has(self, name: str) -> Column:
        return F.lit(self._sources[name] is not None)

    def __getitem__(self, name: str) -> str:
        source_column = self._sources[name]
        return f"CAST({quoted(source_column) if source_column else 'NULL'} AS STRING)"


class RecordLayout:
    """The layout of delivered records: a ``fields`` array and a ``positions`` map built from the file's header."""

    def has(self, name: str) -> Column:
        return F.isnotnull(F.element_at("positions", name))

    def __getitem__(self, name: str) -> str:
        return f"try_element_at(fields, positions['{name}'])"
