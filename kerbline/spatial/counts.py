"""Assign pickup points to zones and count the points per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.keyed import union_all
from kerbline.spatial.grid import CELL, ShapeGrid, cell_index, contains
from kerbline.spatial.rings import fill_missing_zones, read_points, read_zones, sides

# Cell size multiplier for bounding boxes. A box test takes only four comparisons, so coarser cells are sufficient.
_BOX_COARSENESS = 4


def count_points(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``points`` per zone, omitting zones with no points."""
    return (
        ShapeGrid(points, sides(zones))
        .matches()
        .groupBy("zone_id")
        .agg(F.count("*").alias("points"))
    )


def compare_shapes(
    points: DataFrame, old_rings: DataFrame, new_rings: DataFrame
) -> DataFrame:
    """For each zone in either set of rings, count the points in its old shape, its new shape and both.

    Both shapes of a zone use the same grid, so each point is read once and no join on point ID is needed.
    """
    keys = ["zone_id", "is_new"]
    rings = old_rings.selectExpr("zone_id", "false AS is_new", "vertices").unionByName(
        new_rings.selectExpr("zone_id", "true AS is_new", "vertices")
    )
    grid = ShapeGrid(points, sides(rings, keys), keys)
    paired_cells = grid.cells.groupBy("zone_id", *CELL).agg(
        F.expr("first(part) FILTER (WHERE NOT is_new) AS old"),
        F.expr("first(part) FILTER (WHERE is_new) AS new"),
    )
    containment = grid.lookup(paired_cells).select(
        "zone_id", contains("old").alias("in_old"), contains("new").alias("in_new")
    )
    counts = containment.groupBy("zone_id").agg(
        F.count_if("in_old").alias("points_old"),
        F.count_if("in_new").alias("points_new"),
        F.count_if(F.expr("in_old AND in_new")).alias("points_both"),
    )
    return fill_missing_zones(
        rings, counts, ["points_old", "points_new", "points_both"]
    )


def points_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickup points per zone, omitting empty zones. A point in overlapping zones is counted in each."""
    return count_points(read_points(spark, data_dir), read_zones(spark, data_dir))


def assign_points_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pickup point and containing zone. Unmatched points appear once, with a null zone."""
    grid = ShapeGrid(read_points(spark, data_dir), sides(read_zones(spark, data_dir)))
    return grid.labels().select("point_id", "zone_id")


def box_candidate_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate points in each zone's bounding box and how many the exact containment test rejects.

    Elongated, diagonal or scattered zones have the most false positives and would need subdividing for a box index.
    """
    zones = read_zones(spark, data_dir)
    grid = ShapeGrid(read_points(spark, data_dir), sides(zones))
    match_dfs = [
        _join_bounding_boxes(grid).withColumn("exact", F.lit(False)),
        grid.matches().withColumn("exact", F.lit(True)),
    ]
    counts = (
        union_all([df.select("zone_id", "exact") for df in match_dfs])
        .groupBy("zone_id")
        .agg(
            F.expr("count_if(NOT exact) AS candidates"),
            F.expr("count_if(exact) AS inside"),
        )
    )
    return fill_missing_zones(zones, counts, ["candidates", "inside"]).selectExpr(
        "*",
        "candidates - inside AS rejected",
        "try_divide(candidates - inside, candidates) AS reject_share",
    )


def _join_bounding_boxes(grid: ShapeGrid) -> DataFrame:
    """Join the grid's points to every zone whose bounding box covers them, boundary included."""
    boxes = grid.boxes
    size = F.col("size") * _BOX_COARSENESS
    for index_col, min_col, max_col in (
        ("col", "west", "east"),
        ("row", "south", "north"),
    ):
        boxes = boxes.withColumn(
            index_col,
            F.explode(F.sequence(cell_index(min_col, size), cell_index(max_col, size))),
        )
    candidates = grid.lookup(boxes, coarseness=_BOX_COARSENESS)
    return candidates.where("lon BETWEEN west AND east AND lat BETWEEN south AND north")
