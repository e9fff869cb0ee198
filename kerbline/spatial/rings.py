"""Helpers for polygon rings (arrays of ``vertices``) and their edges (one row per edge)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite
from kerbline.operators.partitioning import repartition_small_input
from kerbline.session import shuffle_partitions
from kerbline.sources.parquet import read_table

# EPSG codes: longitude and latitude, and the Long Island state plane in US survey feet.
WGS84_SRID = 4326
STATE_PLANE_SRID = 2263


def read_layer(spark: SparkSession, data_dir: str, srid: int) -> DataFrame:
    """Read the raw rings for one coordinate system."""
    return repartition_small_input(
        read_table(spark, data_dir, "zone_rings").where(F.col("srid") == srid),
        "ring_id",
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the rings of the current (WGS 84) zones."""
    return clean_rings(read_layer(spark, data_dir, WGS84_SRID))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pickup points."""
    return repartition_small_input(
        read_table(spark, data_dir, "trip_points"), "point_id"
    )


def clean_rings(rings: DataFrame) -> DataFrame:
    """Drop null or non-finite vertices and close any open ring by repeating its first vertex."""
    valid_vertices = F.filter(
        "vertices", lambda vertex: is_finite(vertex.x) & is_finite(vertex.y)
    )
    is_closed = "get(vertices, 0) <=> get(vertices, size(vertices) - 1)"
    closed_vertices = F.expr(
        f"IF({is_closed}, vertices, concat(vertices, slice(vertices, 1, 1)))"
    )
    return rings.withColumn("vertices", valid_vertices).withColumn(
        "vertices", closed_vertices
    )


def group_rings_by_zone(rings: DataFrame) -> DataFrame:
    """Return one row per ``zone_id`` with its ``rings`` in deterministic order, for operations on whole zones."""
    ring = F.struct("polygon_no", "ring_no", "vertices")
    by_zone = rings.repartition(
        shuffle_partitions(rings.sparkSession), "zone_id"
    ).groupBy("zone_id")
    return by_zone.agg(F.sort_array(F.collect_list(ring)).alias("rings"))


def ring_arrays(rings: pa.ListScalar) -> list[np.ndarray]:
    """Convert one row's ``rings`` from :func:`group_rings_by_zone` to NumPy arrays with one ``x, y`` row per vertex."""
    return [
        np.column_stack(ring.values.flatten())
        for ring in rings.values.field("vertices")
    ]


def consecutive_vertex_pairs(
    rings: DataFrame, keys: Sequence[str], vertices_col: str = "vertices"
) -> DataFrame:
    """Pair each vertex ``a`` with the next vertex ``b``, wrapping around from the last to the first."""
    next_vertices_sql = f"concat(slice({vertices_col}, 2, size({vertices_col})), slice({vertices_col}, 1, 1))"
    return rings.selectExpr(
        *keys, f"inline(arrays_zip({vertices_col}, {next_vertices_sql})) AS (a, b)"
    )


def sides(rings: DataFrame, keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Return one row per edge from ``(ax, ay)`` to ``(bx, by)``, with the edge itself as its ``border`` segment."""
    endpoints = ("a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by")
    border_sql = "struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2) AS border"
    return consecutive_vertex_pairs(rings, keys).selectExpr(
        *keys, *endpoints, border_sql
    )


def bounding_boxes(edges: DataFrame) -> DataFrame:
    """Return each zone's bounding box, edge count and total Manhattan edge length."""
    return edges.groupBy("zone_id").agg(
        F.min("ax").alias("west"),
        F.max("ax").alias("east"),
        F.min("ay").alias("south"),
        F.max("ay").alias("north"),
        F.count("*").alias("sides"),
        F.expr("sum(abs(bx - ax) + abs(by - ay))").alias("length"),
    )


def fill_missing_zones(
    rings: DataFrame, metrics: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left join every ``zone_id`` in ``rings`` to ``metrics``, filling nulls in ``count_cols`` with 0."""
    return (
        rings.select("zone_id")
        .distinct()
        .join(metrics, "zone_id", "left")
        .fillna(0, list(count_cols))
    )
