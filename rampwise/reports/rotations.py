"""Schedule slack reports: aircraft turns, delay carryover and block times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.features.current import get_latest_flights, with_utc_times
from rampwise.functions.arithmetic import sum_or_zero
from rampwise.functions.calendar import minutes_between, year_month
from rampwise.operators.ordering import with_row_number
from rampwise.operators.percentiles import MEDIAN, value_distribution, percentile
from rampwise.reports.overview import TIGHT_TURN_MINUTES
from rampwise.storage import materialize

MAX_TURN_MINUTES = 24 * 60
MODERATE_TURN_MINUTES = 30


def build_aircraft_turns(
    flights: DataFrame, aircraft: DataFrame, time_zones: DataFrame
) -> DataFrame:
    """Pair each aircraft's consecutive flights where the second departs within a day from the first's destination.

    ``flights`` must have ``turn_slack``, and ``aircraft`` maps ``flight_id`` to ``tail_number``. Each turn has the
    outbound ``flight_id``, ``origin``, ``turn_slack`` and ``departure_delay``, plus the ``inbound_delay``.
    Turns missing either delay are dropped. Tolerates data skew on ``tail_number``.
    """
    operated = (
        get_latest_flights(flights)
        .filter("cancellation_flag = 0")
        .join(aircraft.dropna(), "flight_id")
    )
    utc_flights = with_utc_times(operated, time_zones, "origin", "dep_ts").dropna(
        subset="dep_ts_utc"
    )
    sequenced = with_row_number(
        materialize(utc_flights), ["tail_number"], ["dep_ts_utc", "flight_id"]
    )
    join_keys = ["tail_number", "position", "origin"]
    inbound = sequenced.filter("diversion_flag = 0").selectExpr(
        "tail_number",
        "position + 1 AS position",
        "dest AS origin",
        "arr_ts AS due_in",
        "actual_arrival_delay_minutes AS inbound_delay",
    )
    return (
        sequenced.withColumnRenamed("actual_departure_delay_minutes", "departure_delay")
        .join(inbound, join_keys)
        .filter(
            minutes_between(F.col("due_in"), F.col("dep_ts")).between(
                0, MAX_TURN_MINUTES
            )
        )
        .select("flight_id", "origin", "turn_slack", "inbound_delay", "departure_delay")
        .dropna(subset=["inbound_delay", "departure_delay"])
    )


def slack_band() -> Column:
    """Classify ``turn_slack`` into five named bands."""
    slack = F.col("turn_slack")
    return (
        F.when(slack < 0, "negative")
        .when(slack <= TIGHT_TURN_MINUTES, "tight")
        .when(slack <= MODERATE_TURN_MINUTES, "moderate")
        .when(slack.isNotNull(), "ample")
        .otherwise("unknown")
        .alias("slack_band")
    )


def compute_delay_carryover(turns: DataFrame, group_col: Column | str) -> DataFrame:
    """Sum inbound delay and the part carried over to departure, per group of ``build_aircraft_turns`` rows."""
    is_late = F.col("inbound_delay") > 0
    carryover = F.least(F.greatest("departure_delay", F.lit(0.0)), "inbound_delay")
    totals = turns.groupBy(group_col).agg(
        F.count("*").alias("turns"),
        F.count_if(is_late).alias("late_inbounds"),
        sum_or_zero(F.when(is_late, F.col("inbound_delay"))).alias("inbound_minutes"),
        sum_or_zero(F.when(is_late, carryover)).alias("carried_minutes"),
    )
    return totals.withColumn(
        "carryover_share", F.try_divide("carried_minutes", "inbound_minutes")
    )


def compute_block_times(flights: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Compute median scheduled and actual block (gate-to-gate) minutes and overrun metrics per route and month.

    Uses each flight's latest record, if it was neither cancelled nor diverted and both block times are positive.
    """
    completed = get_latest_flights(flights).filter(
        "cancellation_flag = 0 AND diversion_flag = 0"
    )
    completed = with_utc_times(
        completed, time_zones, "origin", "dep_ts", "actual_dep_ts"
    )
    completed = with_utc_times(completed, time_zones, "dest", "arr_ts", "actual_arr_ts")
    block_times = completed.select(
        *ROUTE,
        year_month("dep_ts").alias("dep_month"),
        minutes_between(F.col("dep_ts_utc"), F.col("arr_ts_utc")).alias("scheduled"),
        minutes_between(F.col("actual_dep_ts_utc"), F.col("actual_arr_ts_utc")).alias(
            "actual"
        ),
    )
    block_times = materialize(block_times.filter("scheduled > 0 AND actual > 0"))
    keys = [*ROUTE, "dep_month"]
    kinds = ["scheduled", "actual"]
    medians = (
        value_distribution(
            block_times.unpivot(keys, kinds, "kind", "minutes"),
            [*keys, "kind"],
            "minutes",
        )
        .groupBy(*keys, "kind")
        .agg(percentile(MEDIAN).alias("median"))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, F.col("median"))).alias(
                    f"{kind}_block_median"
                )
                for kind in kinds
            )
        )
    )
    overrun = F.col("actual") - F.col("scheduled")
    overruns = block_times.groupBy(*keys).agg(
        F.count("*").alias("flights"),
        F.avg(overrun).alias("mean_overrun_minutes"),
        F.avg((overrun > 0).cast("int")).alias("overrun_share"),
    )
    metric_cols = (
        "scheduled_block_median",
        "actual_block_median",
        "mean_overrun_minutes",
        "overrun_share",
    )
    return overruns.join(medians, keys).select(*keys, "flights", *metric_cols)
