"""Builds the feature table, which has exactly one row per flight and is the input to every report and model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import (
    FEATURE_TYPES,
    FLIGHT_KEY,
    PUBLISHED_NAMES,
    ROUTE,
    SCORE_COLUMNS,
    quoted,
)
from rampwise.features import airports, history, loads, seasons, turns
from rampwise.features.flights import (
    DIFFICULT_DELAY_MINUTES,
    with_difficulty,
    with_schedule,
)
from rampwise.functions.parsing import as_text
from rampwise.operators.keyed import DailyLookup, attach, broadcast_if_small
from rampwise.session import in_new_method, run_concurrently, repartition_small_scan
from rampwise.sources import standard
from rampwise.sources.tables import RawTables
from rampwise.storage import materialize


@dataclass(frozen=True)
class ExtractSettings:
    """Airline-specific settings for processing an extract.

    ``time_formats`` are Spark datetime patterns, such as ``M/d/yyyy H:mm``, that are tried before the ISO format.
    ``delay_minutes`` is the minimum delay for labelling a flight difficult. ``load_keys`` are the join keys for
    bookings and bags; ``DATED_FLIGHT_KEY`` gives totals per day instead of across all dates. ``keep_columns`` passes
    all extra flight and airport columns through as strings, with airport columns prefixed ``dep_`` and ``arr_``.
    """

    time_formats: tuple[str, ...] = ()
    delay_minutes: float = DIFFICULT_DELAY_MINUTES
    load_keys: tuple[str, ...] = FLIGHT_KEY
    keep_columns: bool = False


def _select_feature_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns of ``df`` that are in the feature table schema or in ``extra_cols``."""
    return df.select(
        *(name for name in df.columns if name in FEATURE_TYPES or name in extra_cols)
    )


def _build_departure_slot_features(flights: DataFrame) -> DataFrame:
    return airports.with_congestion(
        history.build_departure_history(flights),
        airports.count_hourly_arrivals(flights),
    )


def _aggregate_traffic(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count ``flights`` by route, and by aircraft type, month and label, in a single pass.

    Null keys are included. Both results scale with network and fleet size rather than with the number of flights.
    """
    keys = (*seasons.TYPE_MONTH, "difficult")
    grouped = flights.groupingSets([ROUTE, keys], *ROUTE, *keys)
    counts = materialize(
        grouped.agg(
            F.count("*").alias("flights"), (F.grouping("origin") == 0).alias("by_route")
        )
    )
    return counts.filter("by_route").select(*ROUTE, "flights"), counts.filter(
        "NOT by_route"
    ).select(*keys, "flights")


def _build_route_airport_details(traffic: DataFrame, details: DataFrame) -> DataFrame:
    routes = airports.with_hub_flags(
        traffic.select(*ROUTE), airports.find_hub_airports(traffic, weight="flights")
    )
    return airports.with_airport_details(routes, details)


def _build_network_transform(
    flights: DataFrame, details: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build network-wide lookups from airport details and materialized flights; return a transform that joins them.

    Features that share a join key are combined before being joined to flights, and each lookup is
    materialized. Its measured size determines whether it is broadcast, so small lookups never cause a shuffle.
    """
    spark = flights.sparkSession

    def make_lookup_task(
        build: Callable[[DataFrame], DataFrame], source_df: DataFrame
    ) -> Callable[[], DataFrame]:
        return lambda: broadcast_if_small(
            materialize(_select_feature_columns(build(source_df)))
        )

    def make_daily_task(
        build: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> Callable[[], DailyLookup]:
        return lambda: DailyLookup.store(
            _select_feature_columns(build(flights)), keys, "dep_date"
        )

    def build_traffic_lookups() -> list:
        route_counts, type_counts = _aggregate_traffic(flights)
        return run_concurrently(
            spark,
            make_lookup_task(
                partial(_build_route_airport_details, details=details), route_counts
            ),
            make_lookup_task(
                partial(seasons.type_rates, weight="flights"), type_counts
            ),
            partial(seasons.peak_months, type_counts, weight="flights"),
        )

    (
        (route_airports, type_rates, peak_months),
        typical_turns,
        dep_lookup,
        arr_lookup,
        route_lookup,
    ) = run_concurrently(
        spark,
        build_traffic_lookups,
        make_lookup_task(turns.typical_turns, flights),
        make_daily_task(_build_departure_slot_features, history.DEPARTURE_SLOT),
        make_daily_task(history.arrival_history, history.ARRIVAL_SLOT),
        make_daily_task(history.route_history, ROUTE),
    )
    return lambda df: (
        df.transform(in_new_method)
        .transform(dep_lookup.add_to)
        .fillna(0, "arrivals_same_hour")
        .transform(arr_lookup.add_to)
        .transform(route_lookup.add_to)
        .transform(in_new_method)
        .transform(attach, route_airports, ROUTE, match_nulls=True)
        .transform(turns.with_turn_slack, typical_turns)
        .transform(seasons.with_type_rate, type_rates)
        .transform(seasons.with_peak_season, peak_months)
    )


def _filter_new_column_names(
    names: Sequence[str], extra_reserved: Sequence[str] = ()
) -> list[str]:
    """Return the names that do not collide with score file columns or ``extra_reserved`` (case-insensitive)."""
    reserved = {
        name.lower()
        for name in (
            *FEATURE_TYPES,
            *PUBLISHED_NAMES.values(),
            *SCORE_COLUMNS,
            *extra_reserved,
        )
    }
    return [name for name in names if name.lower() not in reserved]


def _with_extra_airport_columns(features: DataFrame, details: DataFrame) -> DataFrame:
    for prefix, key in airports.ENDPOINT_COLUMNS.items():
        source_cols = {
            f"{prefix}_{name}": F.col(quoted(name)) for name in details.columns
        }
        extra_cols = [
            source_cols[name].cast("string").alias(name)
            for name in _filter_new_column_names(list(source_cols), features.columns)
        ]
        features = attach(
            features,
            details.select(F.col("airport_iata_code").alias(key), *extra_cols),
            [key],
        )
    return features


def build_feature_table(
    raw: RawTables,
    settings: ExtractSettings = ExtractSettings(),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Build the ``FEATURE_TYPES`` columns for all flights, including duplicates and flights with null dates.

    Each raw table is read and parsed once. If ``scores`` (keyed by ``flight_id``) is provided, only scored flights
    are returned, with their ``SCORE_COLUMNS``; their features are still computed from all flights.
    """
    keys = settings.load_keys
    extra_cols = (
        _filter_new_column_names(raw.flights.columns) if settings.keep_columns else []
    )
    # Give passthrough columns temporary aliases to avoid name collisions with intermediate columns.
    aliases = {f"_further_{index}": name for index, name in enumerate(extra_cols)}
    passthrough_cols = [
        as_text(f"CAST({quoted(name)} AS STRING)").alias(alias)
        for alias, name in aliases.items()
    ]
    flights_with_id = repartition_small_scan(
        standard.with_flight_id(raw.flights), "flight_id"
    )
    typed = standard.standardize_flights(
        flights_with_id, settings.time_formats, passthrough_cols
    )
    totals = loads.aggregate_load_totals(
        standard.standardize_bookings(raw.bookings),
        standard.standardize_bags(raw.bags),
        keys,
    )
    details = standard.standardize_airports(raw.airports)

    def build_flights_and_network_transform() -> (
        tuple[DataFrame, Callable[[DataFrame], DataFrame]]
    ):
        labelled = with_difficulty(
            materialize(_select_feature_columns(typed, *keys, *aliases)),
            settings.delay_minutes,
        )
        countries = details.select("airport_iata_code", "iso_country_code")
        return labelled, _build_network_transform(with_schedule(labelled), countries)

    spark = raw.flights.sparkSession
    (flights, with_network_features), totals = run_concurrently(
        spark, build_flights_and_network_transform, partial(materialize, totals)
    )
    # Scores and totals scale with the number of flights and may need a shuffle, so join them while rows are narrow.
    if scores is not None:
        flights = flights.join(scores.select("flight_id", *SCORE_COLUMNS), "flight_id")
    features = with_network_features(
        with_schedule(loads.with_loads(flights, totals, keys))
    )
    score_cols = () if scores is None else SCORE_COLUMNS
    features = features.select(
        *FEATURE_TYPES, *aliases, *score_cols
    ).withColumnsRenamed(aliases)
    return (
        _with_extra_airport_columns(features, details)
        if settings.keep_columns
        else features
    )
