"""Subdivide zones into pieces with a limited vertex count, for tools that use bounding-box indexes.

Each vertex stores in ``border`` the original boundary segment that its outgoing edge lies on, or null if the edge lies
on a clip line. Points are tested against the original segments, so rounding during clipping cannot shift a boundary.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.keyed import union_all
from kerbline.plans.measures import ObservedFrame
from kerbline.session import run_concurrently
from kerbline.spatial.clipping import Ring, subdivide_rings, vertex_count
from kerbline.spatial.grid import ShapeGrid
from kerbline.spatial.rings import (
    consecutive_vertex_pairs,
    read_points,
    read_zones,
    ring_arrays,
    group_rings_by_zone,
)
from kerbline.storage import writes
from kerbline.storage.scratch import Checkpoint, output_folder
from kerbline.storage.shipping import ship_library

log = logging.getLogger(__name__)

MAX_VERTICES = 512

PIECE_KEY = ("zone_id", "piece")

_VERTEX_SCHEMA = "struct<x double, y double, border struct<x1 double, y1 double, x2 double, y2 double>>"
_PIECES_SCHEMA = f"zone_id bigint, piece string, rings array<array<{_VERTEX_SCHEMA}>>, vertices bigint, area double"


def subdivide(zones: DataFrame, max_vertices: int = MAX_VERTICES) -> DataFrame:
    """Return one row per ``piece`` of each zone, with its closed ``rings``, number of ``vertices`` and ``area``.

    The job fails if so many edges meet at one point that no piece containing it can stay within ``max_vertices``.
    """
    ship_library(zones.sparkSession)
    return group_rings_by_zone(zones).mapInArrow(
        partial(_subdivide_batches, max_vertices), _PIECES_SCHEMA
    )


def _subdivide_batches(
    max_vertices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for zone_id, rings in zip(
            batch["zone_id"].to_pylist(), batch["rings"], strict=True
        ):
            zone_rings = map(
                Ring.of,
                ring_arrays(rings),
                rings.values.field("ring_no").to_numpy() != 0,
            )
            records += [
                (zone_id, *piece)
                for piece in subdivide_rings(list(zone_rings), max_vertices)
            ]
        if records:
            yield _to_record_batch(*zip(*records, strict=True))


def _to_record_batch(
    zone_ids: tuple[int, ...],
    piece_ids: tuple[str, ...],
    pieces: tuple[list[Ring], ...],
) -> pa.RecordBatch:
    closed_rings = [
        np.vstack([ring.corners, ring.corners[:1]])
        for rings in pieces
        for ring in rings
    ]
    x, y, *endpoints = np.vstack(closed_rings).T
    border = pa.StructArray.from_arrays(
        endpoints, ["x1", "y1", "x2", "y2"], mask=pa.array(np.isnan(endpoints[0]))
    )
    nested = pa.StructArray.from_arrays([x, y, border], ["x", "y", "border"])
    for groups in (closed_rings, pieces):
        nested = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, groups)], dtype=np.int32), nested
        )
    vertex_counts = list(map(vertex_count, pieces))
    areas = [sum(ring.area for ring in rings) for rings in pieces]
    return pa.record_batch(
        {
            "zone_id": zone_ids,
            "piece": piece_ids,
            "rings": nested,
            "vertices": vertex_counts,
            "area": areas,
        }
    )


def points_in_pieces(points: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join each point to one piece per containing zone. Points on a clip line match the piece to the east or north."""
    vertex_pairs = consecutive_vertex_pairs(
        pieces.withColumn("ring", F.explode("rings")), PIECE_KEY, "ring"
    )
    edges = vertex_pairs.selectExpr(
        *PIECE_KEY, "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by", "a.border"
    )
    return ShapeGrid(points, edges, PIECE_KEY).matches()


def subdivide_zones(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_vertices: int = MAX_VERTICES,
) -> DataFrame:
    """Write the subdivided zones to a table and return each zone's area and its vertex, piece and point counts."""
    zones = read_zones(spark, data_dir)
    observed = ObservedFrame(
        subdivide(zones, max_vertices), mean=F.avg("vertices"), most=F.max("vertices")
    )
    table, zone_stats = run_concurrently(
        spark,
        lambda: writes.publish(observed.rows, output_folder(spark, out, "pieces")),
        lambda: Checkpoint(
            zones.groupBy("zone_id").agg(F.sum(F.size("vertices")).alias("n")),
            mean=F.avg("n"),
        ),
    )
    log.info(
        "mean vertices: %s per zone, %s per piece, %s at most",
        zone_stats.metrics["mean"],
        *observed.metrics.values(),
    )

    pieces = table.read()
    metric_dfs = [
        zone_stats.rows,
        pieces.select("zone_id", "vertices", "area"),
        points_in_pieces(read_points(spark, data_dir), pieces).selectExpr(
            "zone_id", "true AS point"
        ),
    ]
    by_zone = union_all(metric_dfs, fill=True).groupBy("zone_id")
    return by_zone.agg(
        F.sum("n").alias("vertices"),
        F.count("vertices").alias("pieces"),
        F.coalesce(F.max("vertices"), F.lit(0)).alias("max_piece_vertices"),
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("area"),
        F.count("point").alias("points"),
    )
