"""Shortest-path searches that expand a frontier one leg at a time.

Each iteration considers only flights leaving the frontier and records just the ``parent`` from which an airport was
reached. Routes are reconstructed from these parent pointers at the end.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import defaults
from kerbline.graph.model import ENDPOINT_COLUMNS, RouteGraph
from kerbline.operators.keyed import union_all
from kerbline.operators.skew import HotKeys, lookup_join
from kerbline.sources.literals import literal_rows
from kerbline.storage.scratch import Checkpoint, materialize, read_checkpoints

_ROUTE_SCHEMA = "legs int, route array<string>"

# For each search direction: the endpoint column joined to the frontier, and the endpoint column it expands to.
_SEARCH_DIRECTIONS = {"outward": ENDPOINT_COLUMNS, "backward": ENDPOINT_COLUMNS[::-1]}


def find_shortest_paths(graph: RouteGraph, origin: str, weight: Column) -> DataFrame:
    """Return the minimum ``cost``, the fewest ``legs`` at that cost and a ``route`` for each reachable ``iata``.

    ``weight`` is a non-negative integer per edge, or null to exclude the edge. Each iteration checkpoints and
    extends only the paths that improve on all earlier ones (Bellman-Ford).
    """
    weights = graph.edges.groupBy(*ENDPOINT_COLUMNS).agg(
        F.min(weight).cast("bigint").alias("weight")
    )
    edges = Checkpoint(
        weights.where(
            "src_iata != dst_iata AND weight IS NOT NULL"
        ).sortWithinPartitions("src_iata")
    )
    hubs = HotKeys.find(edges.rows, ["src_iata"])
    start = graph.nodes.where(F.col("iata") == origin).selectExpr(
        "iata", "0L AS cost", "0 AS legs", "iata AS parent"
    )
    frontiers = [_checkpoint_frontier(start)]
    while (bounds := frontiers[-1].metrics)["first"] is not None:
        pruned = edges.rows.where(
            F.col("src_iata").between(bounds["first"], bounds["last"])
        )
        expanded = lookup_join(
            pruned,
            frontiers[-1].rows.withColumnRenamed("iata", "src_iata"),
            ["src_iata"],
            hot=hubs,
        )
        best = F.expr(
            "min(struct(cost + weight AS cost, legs + 1 AS legs, src_iata AS parent)) AS best"
        )
        candidates = (
            expanded.groupBy(F.col("dst_iata").alias("iata"))
            .agg(best)
            .select("iata", "best.*")
        )
        visited = read_checkpoints(frontiers).selectExpr(
            "iata AS known", "cost AS known_cost"
        )
        frontiers.append(
            _checkpoint_frontier(
                candidates.join(
                    visited, F.expr("iata = known AND known_cost <= cost"), "anti"
                )
            )
        )
    edges.release()
    best_paths = (
        read_checkpoints(frontiers)
        .groupBy("iata")
        .agg(F.expr("min(struct(cost, legs, parent)) AS best"))
    )
    return _reconstruct_routes(
        best_paths.select("iata", "best.*"), most_legs=len(frontiers) - 2
    )


def _checkpoint_frontier(frontier: DataFrame) -> Checkpoint:
    return Checkpoint(frontier, first=F.min("iata"), last=F.max("iata"))


def _reconstruct_routes(paths: DataFrame, most_legs: int) -> DataFrame:
    """Rebuild routes by pointer jumping: each pass prepends the parent's segment, doubling the segment length."""
    segments = paths.withColumn("stretch", F.expr("IF(legs = 0, array(), array(iata))"))
    for _ in range(max(0, most_legs - 1).bit_length()):
        stored = materialize(segments)
        parent_segments = stored.selectExpr(
            "iata AS parent", "parent AS ancestor", "stretch AS earlier"
        )
        segments = lookup_join(stored, parent_segments, ["parent"]).selectExpr(
            "iata",
            "cost",
            "legs",
            "ancestor AS parent",
            "concat(earlier, stretch) AS stretch",
        )
    return segments.selectExpr(
        "iata", "cost", "legs", "concat(array(parent), stretch) AS route"
    )


def find_shortest_route(
    graph: RouteGraph, origin: str, destination: str, max_legs: int
) -> DataFrame:
    """Return ``legs`` and a ``route`` with the fewest flights, or no rows if none exists within ``max_legs``.

    Uses bidirectional breadth-first search, so each direction covers only half of the legs.
    """
    spark = graph.nodes.sparkSession
    roots = dict(zip(_SEARCH_DIRECTIONS, (origin, destination), strict=True))
    if origin == destination:
        return graph.nodes.where(F.col("iata") == origin).selectExpr(
            "0 AS legs", "array(iata) AS route"
        )
    visited = None
    for depth in count(1):
        visited = _expand_frontier(graph.flights, roots, visited, depth)
        meeting, is_exhausted = visited.metrics["meeting"], not all(
            visited.metrics[direction] for direction in _SEARCH_DIRECTIONS
        )
        if meeting or is_exhausted or 2 * depth >= max_legs:
            break
    routes = []
    if meeting and meeting.legs <= max_legs:
        outward, backward = (
            _backtrack_path(
                visited.rows, direction, meeting[direction], roots[direction]
            )
            for direction in _SEARCH_DIRECTIONS
        )
        routes.append((meeting.legs, [*reversed(outward), meeting.iata, *backward]))
    visited.release()
    return literal_rows(spark, routes, _ROUTE_SCHEMA)


def _expand_frontier(
    flights: DataFrame, roots: dict[str, str], visited: Checkpoint | None, depth: int
) -> Checkpoint:
    """Checkpoint each airport within ``depth`` legs of a root, with legs and parent per direction that reached it."""
    if visited:
        visits = [visited.rows]
    else:
        initial_state = "named_struct('legs', 0, 'parent', iata)"
        visits = [
            literal_rows(flights.sparkSession, [[root]], "iata string").withColumn(
                direction, F.expr(initial_state)
            )
            for direction, root in roots.items()
        ]
    for direction, (from_col, to_col) in _SEARCH_DIRECTIONS.items():
        if visited:
            frontier = visited.rows.where(
                F.col(f"{direction}.legs") == depth - 1
            ).select(F.col("iata").alias(from_col))
            edges = lookup_join(flights, frontier, [from_col], "semi")
        else:
            edges = flights.where(F.col(from_col) == roots[direction])
        visits.append(
            edges.selectExpr(
                f"{to_col} AS iata",
                f"named_struct('legs', {depth}, 'parent', {from_col}) AS {direction}",
            )
        )
    shortest = (
        union_all(visits, fill=True)
        .groupBy("iata")
        .agg(*(F.min(direction).alias(direction) for direction in _SEARCH_DIRECTIONS))
    )
    legs = (F.col("outward.legs") + F.col("backward.legs")).alias("legs")
    meeting = F.min(
        F.when(legs.isNotNull(), F.struct(legs, "iata", *_SEARCH_DIRECTIONS))
    )
    frontier_sizes = {
        direction: F.count_if(F.col(f"{direction}.legs") == depth)
        for direction in _SEARCH_DIRECTIONS
    }
    return Checkpoint(shortest, meeting=meeting, **frontier_sizes).replacing(visited)


def _backtrack_path(
    visited: DataFrame, direction: str, state: tuple[int, str], root: str
) -> list[str]:
    """Follow parent pointers and return the airports from the parent in ``state`` back to the search root."""
    legs, parent = state
    if legs > 2:
        return [
            parent,
            *_backtrack_path(
                visited,
                direction,
                visited.where(F.col("iata") == parent).first()[direction],
                root,
            ),
        ]
    return [parent, root][:legs]


def shortest_route(
    spark: SparkSession,
    data_dir: str,
    origin: str = defaults.ORIGIN,
    destination: str = defaults.DESTINATION,
    max_legs: int = defaults.MAX_LEGS,
) -> DataFrame:
    """Return a route with the fewest flights between two airports, or no rows if none exists within ``max_legs``."""
    return find_shortest_route(
        RouteGraph.read(spark, data_dir), origin, destination, max_legs
    )


def legs_from_origin(
    spark: SparkSession, data_dir: str, origin: str = defaults.ORIGIN
) -> DataFrame:
    """Return the minimum number of flights, and one such route, to every airport reachable from the origin."""
    return find_shortest_paths(RouteGraph.read(spark, data_dir), origin, F.lit(0)).drop(
        "cost"
    )


def fewest_stops_routes(
    spark: SparkSession, data_dir: str, origin: str = defaults.ORIGIN
) -> DataFrame:
    """Return the routes from the origin with the fewest total stops, ignoring flights whose ``stops`` is null."""
    paths = find_shortest_paths(
        RouteGraph.read(spark, data_dir), origin, F.col("stops")
    )
    return paths.withColumnRenamed("cost", "total_stops")
