"""Exploratory queries on delays, turns, loads and the route network."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.features.airports import find_hub_airports
from rampwise.features.loads import bag_totals, with_loads
from rampwise.plans.exploration import explore, publish_charts
from rampwise.queries import extract
from rampwise.reports import estimates, network, overview
from rampwise.reports.load_effects import LoadBins, fit_ssr_effect
from rampwise.reports.scores import join_risk_scores
from rampwise.sources.tables import read_raw_tables
from rampwise.storage import new_scratch_path


def publish_exploratory_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five exploratory reports and return headline metrics on delays, turns, bags and load."""
    return explore(
        read_raw_tables(spark, folder), new_scratch_path(spark, "exploration")
    )


def publish_chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the overview chart data and return the data points of all charts."""
    return publish_charts(
        read_raw_tables(spark, folder),
        extract.load_scored_flights(spark, folder),
        new_scratch_path(spark, "charts"),
    )


def station_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays, tight turns and scores by departure airport and month, with airport and network totals."""
    outcome_cols = (
        "flight_id",
        "dep_ts",
        "difficult",
        "actual_departure_delay_minutes",
    )
    turn_time_cols = ("scheduled_ground_time_minutes", "minimum_turn_minutes")
    flights_df = extract.load_flights_with_slack(
        spark, folder, *outcome_cols, *turn_time_cols
    )
    return overview.scorecard(
        join_risk_scores(flights_df, extract.risks(spark, folder), keep_unscored=True)
    )


def turn_slack_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of turn slack with 40 equal-width bins."""
    return overview.build_turn_slack_histogram(
        extract.load_flights_with_slack(spark, folder)
    )


def top_transfer_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten routes with the highest median ratio of transfer bags to checked bags."""
    flights_df = with_loads(
        extract.flights(spark, folder), bag_totals(extract.bags(spark, folder))
    )
    return overview.transfer_heavy_routes(flights_df)


def load_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's booking load quintile and its bin edges."""
    binned_df = LoadBins.of(extract.materialize_booked_flights(spark, folder)).assign()
    return binned_df.select(
        "flight_id", "pnr_rows", "load_bin", "lower_edge", "upper_edge"
    )


def ssr_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate wheelchair requests with flight difficulty within each load quintile."""
    return LoadBins.of(
        extract.materialize_booked_flights(spark, folder)
    ).requests_by_load()


def load_difficulty_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of difficult flights by booking load, in up to eight bins."""
    return LoadBins.of(
        extract.materialize_booked_flights(spark, folder)
    ).difficulty_curve()


def ssr_difficulty_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of difficult flights against wheelchair-request density, in up to five load bins."""
    return LoadBins.of(
        extract.materialize_booked_flights(spark, folder)
    ).request_curve()


def ssr_effect_given_load(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of wheelchair requests on the odds of a difficult flight, controlling for load."""
    return fit_ssr_effect(extract.materialize_booked_flights(spark, folder))


def legs_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airport's distance in legs from the nearest hub, where spare aircraft and crews are based."""
    flights_df = extract.flights(spark, folder)
    return network.hub_distances(flights_df, find_hub_airports(flights_df))


def knock_on_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airport's monthly exposure to difficulty, including propagation along chains of inbound flights."""
    return network.monthly_exposure(extract.flights(spark, folder))


def approx_typical_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and 90th percentile of ground times per aircraft type, airport and hour."""
    return estimates.turn_percentiles(extract.flights(spark, folder))


def approx_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of departure delays per route."""
    return estimates.delay_percentiles(extract.flights(spark, folder))


def approx_distinct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct bookings per destination and month, alongside the raw row count, which overcounts them."""
    return estimates.distinct_bookings(extract.bookings(spark, folder))
