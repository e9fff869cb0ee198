"""Build nodes and edges from the raw flight files. Codes must match exactly, and the last line per key is kept."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import ColumnOrName
from kerbline.functions.numbers import parse_count, parse_number
from kerbline.functions.text import nullify_null_token
from kerbline.operators.keyed import latest_per_key
from kerbline.operators.skew import lookup_join
from kerbline.plans.sizes import fits_broadcast
from kerbline.sources.delimited import pick_fields
from kerbline.sources.parquet import read_table

# Zero-based positions of the fields read from the headerless files.
AIRPORT_FIELDS = {
    "airport_name": 1,
    "city": 2,
    "country": 3,
    "iata": 4,
    "lat": 6,
    "lon": 7,
}
AIRLINE_FIELDS = {"airline_name": 1, "iata": 3, "country": 6, "active": 7}
ROUTE_FIELDS = {"airline": 0, "src_iata": 2, "dst_iata": 4, "stops": 7}

ENDPOINT_COLUMNS = ("src_iata", "dst_iata")

# Any Unicode code point fits in this many bits, so a three-character airport code fits in a bigint.
_CHARACTER_BITS = 21
_SHIFTS = (2 * _CHARACTER_BITS, _CHARACTER_BITS, 0)


def node_id(code: ColumnOrName) -> Column:
    """Encode a three-character code as an order-preserving bigint for cheaper joins. Other lengths yield null."""
    code_points = (
        F.ascii(F.substring(code, position, 1)).cast("bigint") for position in (1, 2, 3)
    )
    first, second, third = map(F.shiftleft, code_points, _SHIFTS)
    return F.when(F.length(code) == 3, first + second + third)


def airport_code(node: ColumnOrName) -> Column:
    """Decode a :func:`node_id` back into its airport code."""
    code_points = (
        (F.shiftright(node, shift) % (1 << _CHARACTER_BITS)).cast("int")
        for shift in _SHIFTS
    )
    return F.format_string("%c%c%c", *code_points)


@dataclass(frozen=True)
class RouteGraph:
    """Airports keyed by ``iata``, and directed edges keyed by ``src_iata``, ``dst_iata`` and ``airline``.

    ``flights`` holds the endpoints of every edge, possibly duplicated, and may be cheaper to read than ``edges``.
    """

    nodes: DataFrame
    edges: DataFrame
    flights: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RouteGraph":
        """Build the graph from the airports and routes tables in ``data_dir``."""
        airports = read_table(spark, data_dir, "airports")
        routes = read_table(spark, data_dir, "routes")
        resolved = resolve_routes(routes, airports)
        return cls(
            build_airport_nodes(airports),
            build_route_edges(resolved),
            resolved.select(*ENDPOINT_COLUMNS),
        )

    def ids(self) -> DataFrame:
        """Return each airport's numeric ``node`` id for use in graph algorithms."""
        return self.nodes.select(node_id("iata").alias("node"))

    def arcs(self) -> DataFrame:
        """Return the edges with numeric ``src`` and ``dst`` node ids."""
        return self.edges.select(
            node_id("src_iata").alias("src"),
            node_id("dst_iata").alias("dst"),
            "airline",
            "stops",
        )

    def described(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich ``df`` with the given node columns by joining on ``iata``."""
        return df.join(self.nodes.select("iata", *columns), "iata")


def get_airport_codes(airports: DataFrame) -> DataFrame:
    """Return the distinct three-character ``iata`` codes."""
    return airports.where(F.length("iata") == 3).select("iata").distinct()


def build_airport_nodes(airports: DataFrame) -> DataFrame:
    """Return one typed row per three-character code, taking every field from its last line."""
    return latest_per_key(
        airports.where(F.length("iata") == 3), ["iata"], ["line_no"]
    ).select(
        "iata",
        *(
            nullify_null_token(name).alias(name)
            for name in ("airport_name", "city", "country")
        ),
        *(parse_number(name).alias(name) for name in ("lat", "lon")),
    )


def build_airline_nodes(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into one typed row per two-character code, keeping the last line for each."""
    fields = pick_fields(lines, AIRLINE_FIELDS).withColumns(
        {name: F.nullif(nullify_null_token(name), F.lit("")) for name in AIRLINE_FIELDS}
    )
    airlines = latest_per_key(
        fields.where(F.length("iata") == 2), ["iata"], ["line_no"]
    )
    return airlines.selectExpr(
        "iata", "airline_name", "country", "active = 'Y' AS active"
    )


def resolve_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the routes that have an airline and a known airport at both endpoints."""
    resolved = routes.where("airline IS NOT NULL").select(
        *ENDPOINT_COLUMNS, "airline", "stops", "line_no"
    )
    valid_codes = airports.where(F.length("iata") == 3).select("iata")
    lookup_codes = (
        valid_codes if fits_broadcast(valid_codes) else valid_codes.distinct()
    )
    for endpoint in ENDPOINT_COLUMNS:
        resolved = lookup_join(
            resolved, lookup_codes.toDF(endpoint), [endpoint], "semi", like=routes
        )
    return resolved


def build_route_edges(routes: DataFrame) -> DataFrame:
    """Deduplicate resolved routes by source, destination and airline, keeping ``stops`` from the last line."""
    return routes.groupBy(*ENDPOINT_COLUMNS, "airline").agg(
        F.max_by(parse_count("stops"), "line_no").alias("stops")
    )


def unresolved_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes rejected from the graph, each with the first applicable ``reason``."""
    routes = read_table(spark, data_dir, "routes").select(
        "line_no", "airline", *ENDPOINT_COLUMNS
    )
    codes = get_airport_codes(read_table(spark, data_dir, "airports"))
    flagged = routes
    for endpoint in ENDPOINT_COLUMNS:
        known_codes = codes.selectExpr(
            f"iata AS {endpoint}", f"true AS {endpoint}_known"
        )
        flagged = lookup_join(flagged, known_codes, [endpoint], "left", like=routes)
    reason = """
        CASE WHEN src_iata_known IS NULL AND dst_iata_known IS NULL THEN 'both_ends'
             WHEN src_iata_known IS NULL THEN 'source'
             WHEN dst_iata_known IS NULL THEN 'destination'
             WHEN airline IS NULL THEN 'no_airline' END AS reason"""
    return flagged.selectExpr(*routes.columns, reason).where("reason IS NOT NULL")


def connected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``airlines`` serving each ordered pair of directly connected airports."""
    return (
        RouteGraph.read(spark, data_dir)
        .edges.groupBy(*ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("airlines"))
    )
