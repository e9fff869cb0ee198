"""Ingest zone shapes: reproject them to longitude and latitude and validate them against the city's bounds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite
from kerbline.operators.checks import DataQualityError, check_result
from kerbline.sources.parquet import read_table
from kerbline.spatial.counts import compare_shapes
from kerbline.spatial.projection import LONG_ISLAND, LambertConic
from kerbline.spatial.rings import (
    WGS84_SRID,
    STATE_PLANE_SRID,
    read_layer,
    read_points,
    read_zones,
    clean_rings,
)
from kerbline.storage import writes
from kerbline.storage.scratch import materialize, output_folder
from kerbline.storage.table import Table

log = logging.getLogger(__name__)

# Expected zone count and bounds, in degrees, of a complete layer.
ZONE_COUNT = 263
LONGITUDES = (-74.3, -73.6)
LATITUDES = (40.4, 41.0)


def to_lon_lat(rings: DataFrame, projection: LambertConic = LONG_ISLAND) -> DataFrame:
    """Reproject every ring vertex to longitude and latitude."""
    return rings.withColumns(
        {
            "srid": F.lit(WGS84_SRID),
            "vertices": F.transform("vertices", projection.to_degrees),
        }
    )


def extents(rings: DataFrame) -> DataFrame:
    """Return zone, ring and vertex counts, the bounds of the finite coordinates and ``in_city`` for each ``srid``."""
    x, y = (
        F.filter(f"vertices.{axis}", lambda value: is_finite(value)) for axis in "xy"
    )
    layer_stats = rings.groupBy("srid").agg(
        F.count_distinct("zone_id").alias("zones"),
        F.count("*").alias("rings"),
        F.sum(F.size("vertices")).alias("vertices"),
        F.min(F.array_min(x)).alias("min_x"),
        F.max(F.array_max(x)).alias("max_x"),
        F.min(F.array_min(y)).alias("min_y"),
        F.max(F.array_max(y)).alias("max_y"),
    )
    (west, east), (south, north) = LONGITUDES, LATITUDES
    in_bounds = (
        (F.col("min_x") >= west)
        & (F.col("max_x") <= east)
        & (F.col("min_y") >= south)
        & (F.col("max_y") <= north)
    )
    return layer_stats.withColumn("in_city", in_bounds)


def load_shapes(rings: DataFrame, path: str, strict: bool = False) -> Table:
    """Reproject state-plane rings and publish them. Warn if they exceed the city's bounds, or raise if ``strict``."""
    reprojected = materialize(to_lon_lat(rings))
    for layer in extents(reprojected).collect():
        extent = f"{layer.zones} zones in lon {layer.min_x} to {layer.max_x}, lat {layer.min_y} to {layer.max_y}"
        if layer.in_city:
            log.info("converted %s", extent)
        elif strict:
            raise DataQualityError(f"the shapes are outside the city: {extent}")
        else:
            log.warning("the shapes are outside the city: %s", extent)
    return writes.publish(reprojected, path)


def zone_shapes_load(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Reproject zone boundaries from state-plane feet, write them to a table and return one row per vertex."""
    table = load_shapes(
        read_layer(spark, data_dir, STATE_PLANE_SRID),
        output_folder(spark, out, "shapes"),
        strict,
    )
    vertices = table.read().select(
        "ring_id", "zone_id", F.posexplode("vertices").alias("vertex_no", "vertex")
    )
    return vertices.selectExpr(
        "ring_id", "vertex_no", "zone_id", "vertex.x AS lon", "vertex.y AS lat"
    )


def zone_extent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each layer is complete and in degrees. A layer in feet would silently match no points."""
    layers = extents(read_table(spark, data_dir, "zone_rings"))
    is_valid = (
        (F.col("srid") == WGS84_SRID)
        & (F.col("zones") == ZONE_COUNT)
        & F.col("in_city")
    )
    return layers.select("*", check_result(is_valid)).drop("in_city")


def points_in_converted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickup points in each zone's current shape, its newly reprojected shape and both."""
    reprojected = materialize(
        clean_rings(to_lon_lat(read_layer(spark, data_dir, STATE_PLANE_SRID)))
    )
    return compare_shapes(
        read_points(spark, data_dir), read_zones(spark, data_dir), reprojected
    )
