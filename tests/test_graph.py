import heapq
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from kerbline.graph import communities, hops, model, paths, sql
from kerbline.graph.links import PartitionedEdges
from kerbline.plans.executed import plan_summary
from kerbline.session import settings
from kerbline.sources.literals import literal_rows
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    query_duckdb,
)


def write_flight_network(directory, flights, others=()) -> str:
    """Create a data directory with ``(source, destination, stops)`` flights, their airports and those in ``others``."""
    codes = sorted({code for flight in flights for code in flight[:2]} | set(others))
    routes = [
        (i, "XX", src, dst, None, str(stops), None)
        for i, (src, dst, stops) in enumerate(flights)
    ]
    return create_data_dir(
        directory,
        airports=[{"line_no": n, "iata": code} for n, code in enumerate(codes)],
        routes=routes,
    )


def test_same_carrier_connections_match_sql_with_hub_skew_handling(
    spark, data_dir, as_if_large
):
    connections = hops.same_carrier_connections(spark, data_dir, heavy_rows=20)
    assert_matches_sql(connections, data_dir, sql.SAME_CARRIER_CONNECTIONS)


def test_two_hop_reach_handles_self_loops_duplicates_and_invalid_routes(
    spark, tmp_path, either_size
):
    flights = [
        ("AAA", "BBB"),
        ("AAA", "BBB"),
        ("BBB", "BBB"),
        ("BBB", "AAA"),
        ("BBB", "END"),
        ("AAA", "ZZZ"),
    ]
    records = [
        *(("XX", *flight) for flight in flights),
        (None, "OUT", "AAA"),
        ("XX", None, "AAA"),
        ("XX", "AAA", None),
    ]
    routes = [(i, *record, None, None, None) for i, record in enumerate(records)]
    airports = [
        {"line_no": n, "iata": code}
        for n, code in enumerate(["AAA", "AAA", "BBB", "END", "OUT", None])
    ]
    reach = hops.two_hop_reach(
        spark, create_data_dir(tmp_path, airports=airports, routes=routes)
    )
    assert_rows_equal(
        reach, [("AAA", 1, 3), ("BBB", 3, 3), ("END", 0, 0), ("OUT", 0, 0)]
    )


def test_node_id_encoding_preserves_sort_order_and_round_trips(spark):
    codes = [
        "\0\0\0",
        "   ",
        "%s%",
        "LIS",
        "LIs",
        "ÅÄÖ",
        "\ufeffAB",
        "\uffffZZ",
        "😀A😀",
        "\U0010ffff" * 3,
    ]
    codes_df = literal_rows(spark, zip([*codes, "LI", "LISB", None]), "code string")
    nodes_df = (
        codes_df.select(model.node_id("code").alias("node")).dropna().orderBy("node")
    )
    assert [
        row[0] for row in nodes_df.select(model.airport_code("node")).collect()
    ] == codes


def test_iteration_shuffles_node_values_but_not_edges(spark):
    with PartitionedEdges(
        spark.range(100).selectExpr("id div 10 AS src", "id % 10 AS dst")
    ) as edges:
        values = edges.nodes().withColumn("value", F.lit(1))
        for _ in range(3):
            values = (
                edges.leaving(values)
                .groupBy(F.expr("dst AS node"))
                .agg(F.sum("value").alias("value"))
            )
        assert_rows_equal(values, [(node, 1000) for node in range(10)])
    assert plan_summary(values).shuffles == 1 + 3


def dijkstra(
    weights: dict[tuple[str, str], int], origin: str
) -> dict[str, tuple[int, int]]:
    distances, queue = {}, [(0, 0, origin)]
    while queue:
        cost, legs, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, legs
            for (src, dst), weight in weights.items():
                if src == node:
                    heapq.heappush(queue, (cost + weight, legs + 1, dst))
    return distances


def assert_shortest_paths(paths_df, data_dir: str, weight_expr: str) -> None:
    edges_sql = f"SELECT src_iata, dst_iata, min({weight_expr}) FROM ({sql.ROUTE_GRAPH_LOAD}) GROUP BY ALL"
    weights = {
        (src, dst): weight
        for src, dst, weight in query_duckdb(data_dir, edges_sql)
        if weight is not None
    }
    rows = paths_df.collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(node, *dist) for node, dist in dijkstra(weights, "LIS").items()],
    )
    for iata, cost, legs, route in rows:
        assert (route[0], route[-1], len(route)) == ("LIS", iata, legs + 1)
        assert sum(weights[leg] for leg in pairwise(route)) == cost


def test_shortest_paths_match_dijkstra(spark, data_dir):
    assert_shortest_paths(paths.fewest_stops_routes(spark, data_dir), data_dir, "stops")
    fewest_legs = paths.legs_from_origin(spark, data_dir).selectExpr(
        "iata", "legs AS cost", "legs", "route"
    )
    assert_shortest_paths(fewest_legs, data_dir, "1")


def test_prefers_long_zero_cost_path_over_direct_flight_with_stops(
    spark, tmp_path, as_if_large
):
    detour = ["LIS", *(f"D{i:02d}" for i in range(13)), "END", "LIS"]
    flights = [
        *((src, dst, 0) for src, dst in pairwise(detour)),
        ("LIS", "END", 1),
        ("END", "FAR", 999999999),
    ]
    hub_flights = [("LIS", f"{i:03d}", 2) for i in range(200)]
    data_dir = write_flight_network(
        tmp_path, [*flights, *hub_flights, ("FAR", "FAR", 0), ("FAR", "CUT", "?")]
    )
    assert_shortest_paths(paths.fewest_stops_routes(spark, data_dir), data_dir, "stops")


@pytest.mark.parametrize(
    ("origin", "destination", "legs"),
    [
        ("C00", "C06", 6),
        ("C00", "C07", None),
        ("C01", "C00", None),
        ("C03", "C03", 0),
        ("C00X", "C01", None),
    ],
)
def test_shortest_route_respects_edge_direction_and_max_legs(
    spark, tmp_path, origin, destination, legs
):
    codes = [f"C{i:02d}" for i in range(8)]
    route_df = paths.shortest_route(
        spark,
        write_flight_network(tmp_path, [(*leg, 0) for leg in pairwise(codes)]),
        origin,
        destination,
    )
    assert_rows_equal(
        route_df,
        (
            []
            if legs is None
            else [(legs, [code for code in codes if origin <= code <= destination])]
        ),
    )


def modularity(edges: Counter, membership: dict) -> float:
    volumes = Counter()
    for (src, _), weight in edges.items():
        volumes[membership[src]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in edges.items()
        if membership[src] == membership[dst]
    )
    return internal_weight / edges.total() - sum(
        (volume / edges.total()) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges: Counter) -> float:
    adjacency = defaultdict(Counter)
    total_weight = edges.total()
    for (src, dst), weight in edges.items():
        adjacency[src][dst] = weight
    membership = {node: node for node in adjacency}
    volumes = {node: neighbours.total() for node, neighbours in adjacency.items()}
    previous_membership = None
    while membership != previous_membership:
        previous_membership = dict(membership)
        for node, neighbours in sorted(adjacency.items()):
            volumes[membership[node]] -= neighbours.total()
            community_weights = Counter({membership[node]: 0})
            for neighbour in neighbours.keys() - {node}:
                community_weights[membership[neighbour]] += neighbours[neighbour]
            gains = [
                (
                    w * total_weight - neighbours.total() * volumes[c],
                    c == membership[node],
                    c,
                )
                for c, w in community_weights.items()
            ]
            membership[node] = max(gains)[-1]
            volumes[membership[node]] += neighbours.total()
    if len(set(membership.values())) == len(membership):
        return modularity(edges, membership)
    contracted_edges = Counter()
    for (src, dst), weight in edges.items():
        contracted_edges[membership[src], membership[dst]] += weight
    return sequential_louvain(contracted_edges)


def test_community_modularity_is_comparable_to_sequential_louvain(spark, data_dir):
    pairs = [
        (src, dst)
        for src, dst, _ in query_duckdb(data_dir, sql.CONNECTED_PAIRS)
        if src != dst
    ]
    edges = Counter({*pairs, *((dst, src) for src, dst in pairs)})
    rows = communities.airport_communities(spark, data_dir).collect()
    membership = {row.iata: row.community for row in rows}
    assert all(
        membership[community] == community <= iata
        for iata, community in membership.items()
    )
    assert [*{row.modularity for row in rows}] == [
        pytest.approx(modularity(edges, membership))
    ]
    assert rows[0].modularity > sequential_louvain(edges) - 0.02

    airports = query_duckdb(
        data_dir, f"SELECT iata, country FROM ({sql.AIRPORT_NODES_LOAD})"
    )
    expected = Counter((membership[iata], country) for iata, country in airports)
    countries = communities.community_countries(spark, data_dir).select(
        "community", "country", "airports"
    )
    assert_rows_equal(
        countries, [(*key, airport_count) for key, airport_count in expected.items()]
    )


def test_detects_cliques_as_communities_with_large_input_settings(spark, tmp_path):
    cliques = [[f"{prefix}{i}" for i in range(5)] for prefix in ("AA", "BB", "CC")]
    flights = [(*pair, 0) for clique in cliques for pair in combinations(clique, 2)] + [
        ("AA4", "BB4", 0)
    ]
    data_dir = write_flight_network(
        tmp_path, [*flights, ("OWN", "OWN", 0)], others=["OUT"]
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        communities_df = communities.airport_communities(spark, data_dir).drop(
            "modularity"
        )
    expected = [(code, clique[0]) for clique in cliques for code in clique]
    assert_rows_equal(communities_df, [*expected, ("OWN", "OWN"), ("OUT", "OUT")])
