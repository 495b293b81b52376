"""Route network graph metrics: distance from hubs and propagation of difficulty along routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwise.columns import ROUTE
from rampwise.functions.arithmetic import ratio_or_zero
from rampwise.functions.calendar import year_month
from rampwise.operators.graph import solve_fixed_point, multi_source_bfs
from rampwise.operators.keyed import attach, drop_null_rows
from rampwise.storage import materialize

# Weight of inbound flights in an airport's exposure.
INBOUND_SHARE = 0.5


def hub_distances(flights: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return each ``airport`` with its ``nearest_hub`` and distance from it in ``legs``; null if unreachable."""
    routes = materialize(flights.select(*ROUTE).distinct()).toDF("source", "target")
    airports = (
        routes.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    distances = multi_source_bfs(routes.dropna(), hubs.toDF("node"))
    return airports.join(distances, "node", "left").toDF(
        "airport", "legs", "nearest_hub"
    )


def monthly_exposure(
    flights: DataFrame, inbound_share: float = INBOUND_SHARE
) -> DataFrame:
    """Blend each airport's share of difficult departures with the mean exposure of its inbound flights' origins.

    Each month is computed independently. An airport with no arrivals uses only its own share.
    """
    route_keys = ["dep_month", *ROUTE]
    routes = materialize(
        drop_null_rows(
            flights.withColumn("dep_month", year_month("dep_ts")), route_keys
        )
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("flights"), F.sum("difficult").alias("difficult_flights")
        )
    )
    node_keys = ["dep_month", "node"]
    inbound = routes.withColumnsRenamed({"dest": "node", "origin": "source"})
    airports = materialize(
        routes.groupBy("dep_month", F.col("origin").alias("node"))
        .agg(
            F.sum("flights").alias("departures"),
            F.sum("difficult_flights").alias("difficult_departures"),
        )
        .join(
            inbound.groupBy(*node_keys).agg(F.sum("flights").alias("arrivals")),
            node_keys,
            "full",
        )
        .fillna(0)
        .withColumn("own_rate", ratio_or_zero("difficult_departures", "departures"))
    )

    arrivals = F.col("arrivals")
    constant_terms = airports.withColumn(
        "factor",
        F.when(arrivals > 0, 1 - inbound_share).otherwise(1) * F.col("own_rate"),
    )
    inbound_terms = attach(inbound, airports, node_keys).withColumn(
        "factor", inbound_share * F.col("flights") / arrivals
    )
    exposures = solve_fixed_point(
        constant_terms.unionByName(inbound_terms, allowMissingColumns=True),
        "dep_month",
        inbound_share,
    )
    return (
        airports.join(exposures, node_keys)
        .select(*node_keys, "departures", "arrivals", "own_rate", "value")
        .withColumnsRenamed({"node": "airport", "value": "exposure"})
    )
