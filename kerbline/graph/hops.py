"""One-hop and two-hop reachability queries on the route graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.functions.numbers import total
from kerbline.graph.model import RouteGraph, airport_code
from kerbline.operators.keyed import union_all
from kerbline.operators.ranking import top
from kerbline.operators.skew import lookup_join
from kerbline.operators.unions import HEAVY_ROWS, union_sizes
from kerbline.plans.sizes import fits_broadcast
from kerbline.storage.scratch import materialize


def find_one_hop_destinations(graph: RouteGraph, origin: str) -> DataFrame:
    """Return the distinct ``iata`` codes reachable from the origin in one flight."""
    return (
        graph.flights.where(F.col("src_iata") == origin)
        .selectExpr("dst_iata AS iata")
        .distinct()
    )


def find_two_hop_destinations(graph: RouteGraph, origin: str) -> DataFrame:
    """Return each other ``iata`` whose shortest route from the origin is two flights, with one ``via`` airport."""
    stopovers = find_one_hop_destinations(graph, origin)
    if not fits_broadcast(stopovers):
        # The planner estimates this to be as large as all flights. Materializing it exposes its actual, small size.
        stopovers = materialize(stopovers)
    onward = lookup_join(
        graph.flights.where(F.col("dst_iata") != origin),
        stopovers.toDF("src_iata"),
        ["src_iata"],
    )
    destinations = onward.groupBy(F.col("dst_iata").alias("iata")).agg(
        F.min("src_iata").alias("via")
    )
    return destinations.join(stopovers, "iata", "anti")


def direct_destinations(
    spark: SparkSession, data_dir: str, origin: str = defaults.ORIGIN
) -> DataFrame:
    """Return the airports reachable from the origin in one flight."""
    graph = RouteGraph.read(spark, data_dir)
    return graph.described(find_one_hop_destinations(graph, origin), "city", "country")


def one_connection_destinations(
    spark: SparkSession, data_dir: str, origin: str = defaults.ORIGIN, count: int = 50
) -> DataFrame:
    """Return the first ``count`` airports, by country and city, whose shortest route from the origin is two flights."""
    graph = RouteGraph.read(spark, data_dir)
    order = [F.asc_nulls_last(name) for name in ("country", "city", "iata")]
    return top(
        graph.described(
            find_two_hop_destinations(graph, origin).drop("via"), "city", "country"
        ),
        count,
        order,
    )


def two_hop_reach(
    spark: SparkSession, data_dir: str, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Count each airport's distinct one-hop and two-hop destinations.

    The two-hop count is the size of the union of its stopovers' destinations, so paths via hubs are never enumerated.
    """
    graph = RouteGraph.read(spark, data_dir)
    pairs = materialize(graph.arcs().select("src", "dst").distinct())
    reach_counts = union_sizes(
        pairs.toDF("node", "via"),
        pairs.toDF("via", "item"),
        ["node"],
        ["via"],
        heavy_rows,
    )
    return (
        union_all(
            [graph.ids(), pairs.toDF("node", "destination"), reach_counts], fill=True
        )
        .groupBy("node")
        .agg(F.count("destination").alias("direct"), total("size").alias("two_hop"))
        .select(airport_code("node").alias("iata"), "direct", "two_hop")
    )


def same_carrier_connections(
    spark: SparkSession, data_dir: str, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Count the other airports each airport reaches in two flights, on any airlines and on a single airline."""
    # Each flight belongs to two networks: its own airline's and the combined (mixed) network of all airlines.
    networks = "stack(2, false, airline, true, '') AS (mixed, airline)"
    flights = RouteGraph.read(spark, data_dir).arcs().selectExpr("src", "dst", networks)
    legs = materialize(flights.distinct()).where("src != dst")
    first_legs = legs.toDF("node", "via", "mixed", "airline")
    second_legs = legs.toDF("via", "item", "mixed", "airline")
    reach_counts = union_sizes(
        first_legs,
        second_legs,
        ["node", "mixed"],
        ["via", "mixed", "airline"],
        heavy_rows,
    )

    # An airport with a round trip is counted as its own destination, so subtract one.
    endpoints = F.least("src", "dst").alias("one"), F.greatest("src", "dst").alias(
        "other"
    )
    round_trips = (
        legs.groupBy(*endpoints, "mixed", "airline").count().where("count = 2")
    )
    corrections = round_trips.selectExpr(
        "explode(array(one, other)) AS node", "mixed", "-1L AS size"
    ).distinct()
    return (
        reach_counts.unionByName(corrections)
        .groupBy("node")
        .agg(
            total(F.when(F.col("mixed"), F.col("size"))).alias("any_carrier"),
            total(F.when(~F.col("mixed"), F.col("size"))).alias("same_carrier"),
        )
        .where("any_carrier > 0")
        .select(airport_code("node").alias("iata"), "any_carrier", "same_carrier")
    )
