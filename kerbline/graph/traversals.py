"""Traversal queries over a persisted route graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.graph.hops import find_one_hop_destinations, find_two_hop_destinations
from kerbline.graph.load import write_graph
from kerbline.graph.model import RouteGraph
from kerbline.graph.paths import find_shortest_route
from kerbline.operators.keyed import union_all
from kerbline.session import run_concurrently
from kerbline.sources.parquet import read_table
from kerbline.storage.scratch import output_folder


def traverse(
    graph: RouteGraph, origin: str, target: str, max_legs: int = defaults.MAX_LEGS
) -> DataFrame:
    """Query the origin's ``direct`` and ``one_connection`` destinations and its ``shortest`` route to the target.

    Each row has the query name in ``question``, a matching airport, and the ``legs`` and ``route`` to reach it.
    """
    results = {
        "direct": find_one_hop_destinations(graph, origin).withColumn(
            "route", F.array(F.lit(origin), "iata")
        ),
        "one_connection": find_two_hop_destinations(graph, origin).withColumn(
            "route", F.array(F.lit(origin), "via", "iata")
        ),
        "shortest": find_shortest_route(graph, origin, target, max_legs).withColumn(
            "iata", F.lit(target)
        ),
    }
    combined = union_all(
        [
            df.select(F.lit(name).alias("question"), "iata", "route")
            for name, df in results.items()
        ]
    )
    enriched = graph.described(combined, "city", "country").withColumn(
        "legs", F.size("route") - 1
    )
    return enriched.select(
        F.lit(origin).alias("origin"),
        "question",
        "iata",
        "city",
        "country",
        "legs",
        "route",
    )


def stored_graph_traversals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    origin: str = defaults.ORIGIN,
    destination: str = defaults.DESTINATION,
) -> DataFrame:
    """Write the route graph once, then run the three traversals from both airports using only the stored tables."""
    source_tables = (
        read_table(spark, data_dir, name) for name in ("airports", "routes")
    )
    graph = write_graph(*source_tables, output_folder(spark, out, "graph")).read()
    return union_all(
        run_concurrently(
            spark,
            lambda: traverse(graph, origin, destination),
            lambda: traverse(graph, destination, origin),
        )
    )
