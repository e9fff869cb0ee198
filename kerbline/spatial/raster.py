"""Approximate point counts per zone by binning points into pixels and testing each pixel's centre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.parquet import read_table
from kerbline.spatial.grid import ShapeGrid, cell_index
from kerbline.spatial.rings import fill_missing_zones, read_zones, sides


def estimate_points(points: DataFrame, zones: DataFrame, tolerance: float) -> DataFrame:
    """Estimate ``points`` per non-empty zone. Only points within ``tolerance`` of its boundary can be misclassified.

    Points are only counted. The containment test runs once per occupied pixel, regardless of the number of points.
    """
    # A point is at most half a diagonal from its pixel's centre, which is just under the tolerance.
    pixel_size = 1.4 * tolerance
    centres = (
        ((cell_index(axis, pixel_size) + 0.5) * pixel_size).alias(axis)
        for axis in ("lon", "lat")
    )
    pixel_counts = points.groupBy(*centres).agg(F.count("*").alias("points"))
    return (
        ShapeGrid(pixel_counts, sides(zones))
        .matches()
        .groupBy("zone_id")
        .agg(F.sum("points").alias("points"))
    )


def approx_points_per_zone(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0005
) -> DataFrame:
    """Estimate pickups for every zone. Errors are limited to points within ``tolerance`` degrees of its boundary."""
    zones = read_zones(spark, data_dir)
    counts = estimate_points(
        read_table(spark, data_dir, "trip_points"), zones, tolerance
    )
    return fill_missing_zones(zones, counts, ["points"]).withColumnRenamed(
        "points", "points_estimate"
    )
