"""Sample random points in zones in proportion to trip volume, and use them to validate the spatial join."""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.numbering import with_row_number
from kerbline.plans.measures import ObservedFrame
from kerbline.session import shuffle_partitions
from kerbline.sources.parquet import read_table
from kerbline.spatial.grid import ShapeGrid
from kerbline.spatial.rings import read_zones, ring_arrays, sides, group_rings_by_zone
from kerbline.spatial.trapezoids import Trapezoids
from kerbline.storage import writes
from kerbline.storage.scratch import materialize, output_folder
from kerbline.storage.shipping import ship_library

log = logging.getLogger(__name__)

TRIPS_PER_POINT = 20

# A point ID holds the zone number in its high bits and a per-zone sequence number in this many low bits.
_SERIAL_BITS = 40
_POINTS_PER_CHUNK = 100_000

_POINTS_SCHEMA = "point_id bigint, true_zone_id bigint, lon double, lat double"


def point_quotas(trips: DataFrame, trips_per_point: int = TRIPS_PER_POINT) -> DataFrame:
    """Return the sample size for each ``zone_id`` with pickups: one point per ``trips_per_point`` trips, minimum 1."""
    quota = F.expr(f"greatest(1, count(*) div {trips_per_point})")
    return trips.groupBy(F.col("pu_zone_id").alias("zone_id")).agg(
        quota.alias("points")
    )


def sample_points(quotas: DataFrame, zones: DataFrame, seed: int = 0) -> DataFrame:
    """Sample each zone's quota uniformly over its area, returning ``point_id``, ``true_zone_id``, ``lon`` and ``lat``.

    Large quotas are split into chunks and sampled in parallel. Each chunk's RNG depends only on the seed, zone and
    chunk offset, so results are deterministic regardless of partitioning or task retries.
    """
    ship_library(zones.sparkSession)
    zone_quotas = group_rings_by_zone(zones).join(
        with_row_number(quotas.where("points > 0"), ["zone_id"], "zone_no"), "zone_id"
    )
    chunks = zone_quotas.withColumn(
        "first", F.expr(f"explode(sequence(0, points - 1, {_POINTS_PER_CHUNK}))")
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(zones.sparkSession), "zone_id", "first"
    )
    return repartitioned.mapInArrow(partial(_sample_chunks, seed), _POINTS_SCHEMA)


def _sample_chunks(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rings, chunk in zip(
            batch["rings"], batch.drop_columns("rings").to_pylist(), strict=True
        ):
            if (trapezoids := Trapezoids(ring_arrays(rings))).area:
                seq_nums = np.arange(
                    chunk["first"],
                    min(chunk["first"] + _POINTS_PER_CHUNK, chunk["points"]),
                )
                rng = np.random.default_rng(
                    [
                        value % (1 << 64)
                        for value in (seed, chunk["zone_id"], chunk["first"])
                    ]
                )
                lon, lat = trapezoids.draw(len(seq_nums), rng)
                point_ids = (chunk["zone_no"] << _SERIAL_BITS) + seq_nums
                zone_ids = np.full(len(seq_nums), chunk["zone_id"])
                yield pa.record_batch(
                    {
                        "point_id": point_ids,
                        "true_zone_id": zone_ids,
                        "lon": lon,
                        "lat": lat,
                    }
                )


def generate_pickup_points(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a table of random pickup points in each zone, in proportion to its trips, and return its rows."""
    points = sample_points(
        point_quotas(read_table(spark, data_dir, "trips")),
        read_zones(spark, data_dir),
        seed,
    )
    is_first_in_zone = F.col("point_id") % (1 << _SERIAL_BITS) == 0
    observed = ObservedFrame(
        points, points=F.count("*"), zones=F.count_if(is_first_in_zone)
    )
    table = writes.publish(observed.rows, output_folder(spark, out, "points"))
    log.info("made %(points)d points in %(zones)d zones", observed.metrics)
    return table.read()


def compare_to_ground_truth(points: DataFrame, zones: DataFrame) -> DataFrame:
    """For each ``true_zone_id``, count its points, their matches to that zone and their matches to other zones."""
    matches = (
        ShapeGrid(points, sides(zones))
        .matches()
        .selectExpr("true_zone_id", "zone_id = true_zone_id AS agrees")
    )
    return (
        points.selectExpr("true_zone_id", "boolean(NULL) AS agrees")
        .unionByName(matches)
        .groupBy("true_zone_id")
        .agg(
            F.count_if(F.col("agrees").isNull()).alias("points"),
            F.count_if("agrees").alias("agrees"),
            F.count_if(~F.col("agrees")).alias("disagrees"),
            F.count("agrees").alias("matched"),
        )
    )


def point_truth_check(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Validate the point-in-polygon join on random points with known zones. Only overlaps may cause mismatches."""
    zones = read_zones(spark, data_dir)
    points = materialize(
        sample_points(point_quotas(read_table(spark, data_dir, "trips")), zones, seed)
    )
    return compare_to_ground_truth(points, zones)
