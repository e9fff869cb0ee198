"""Simplify zone boundaries (Douglas and Peucker, 1973) and count the points that change zone as a result."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import total
from kerbline.spatial.counts import compare_shapes
from kerbline.spatial.rings import read_points, read_zones
from kerbline.storage.scratch import materialize

# Three vertices plus the closing vertex.
_MIN_RING_VERTICES = 4


def simplify(rings: DataFrame, tolerance: float, output_col: str) -> DataFrame:
    """Add ``output_col`` with each cleaned ring's simplified vertices, or null if too few remain to form a ring.

    The algorithm is recursive within a row, so it cannot be written with column expressions. The UDF is nested
    so that Spark serializes it by value and executors do not need this package installed.
    """

    @F.arrow_udf("array<struct<x: double, y: double>>")
    def simplify_vertices(batch: pa.Array) -> pa.Array:
        vertices = batch.flatten()
        x, y = (axis.to_numpy() for axis in vertices.flatten())
        input_offsets = np.concatenate(
            [[0], np.cumsum(batch.value_lengths().to_numpy())]
        )
        keep_mask = np.isin(
            np.arange(len(x)), np.concatenate([input_offsets, input_offsets - 1])
        )
        # Vectorized over all rings: each pass splits every segment whose maximum deviation exceeds the tolerance.
        pending = np.flatnonzero(~keep_mask)
        while len(pending):
            anchors = np.flatnonzero(keep_mask)
            segment_ids = np.searchsorted(anchors, pending)
            start = anchors[segment_ids - 1]
            end = anchors[segment_ids]
            dx = x[end] - x[start]
            dy = y[end] - y[start]
            px = x[pending] - x[start]
            py = y[pending] - y[start]
            length_sq = dx * dx + dy * dy
            projection = np.clip(
                (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
            )
            distance = np.hypot(px - projection * dx, py - projection * dy)
            max_distance = np.zeros(len(anchors))
            np.maximum.at(max_distance, segment_ids, distance)
            exceeds_tolerance = max_distance[segment_ids] > tolerance
            farthest = np.flatnonzero(
                exceeds_tolerance & (distance == max_distance[segment_ids])
            )
            first_per_segment = np.unique(segment_ids[farthest], return_index=True)[1]
            keep_mask[pending[farthest[first_per_segment]]] = True
            pending = pending[exceeds_tolerance & ~keep_mask[pending]]
        output_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[input_offsets]
        return pa.ListArray.from_arrays(
            output_offsets.astype(np.int32), vertices.filter(keep_mask)
        )

    simplified = rings.withColumn(output_col, simplify_vertices("vertices"))
    return simplified.withColumn(
        output_col, F.when(F.size(output_col) >= _MIN_RING_VERTICES, F.col(output_col))
    )


def simplified_zone_shift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Report each zone's vertex reduction and points lost and gained when simplified to ``tolerance`` degrees."""
    rings = materialize(
        simplify(
            read_zones(spark, data_dir).select("zone_id", "vertices"),
            tolerance,
            "simplified",
        )
    )
    simplified = rings.where("simplified IS NOT NULL").selectExpr(
        "zone_id", "simplified AS vertices"
    )
    vertex_counts = rings.groupBy("zone_id").agg(
        total(F.array_size("vertices")).alias("vertices_before"),
        total(F.array_size("simplified")).alias("vertices_after"),
    )
    point_counts = compare_shapes(
        read_points(spark, data_dir), rings, simplified
    ).selectExpr(
        "zone_id",
        "points_old AS points_before",
        "points_new AS points_after",
        "points_old - points_both AS lost",
        "points_new - points_both AS gained",
    )
    return vertex_counts.join(point_counts, "zone_id")
