"""Exact point-in-polygon join, implemented as an equi-join on square grid cells.

Containment uses ray casting: a point is inside a shape if an eastward ray from it crosses an odd number of edges.
Each cell stores only the edges that intersect it, plus one parity value for all edges further east. Every ray from
the cell crosses an edge chain an odd number of times if the chain spans the grid row, and an even number if it exits
on the side it entered. A chain that ends within the row, at an edge stored in the cell, is completed by a vertical
edge down to the bottom of the row. Interior cells store no edges, so the join alone resolves most points.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite
from kerbline.operators.skew import lookup_join, salted_join
from kerbline.plans.sizes import input_bytes
from kerbline.spatial.rings import bounding_boxes

# Each edge or cell takes about 100 bytes, so this limits the broadcast index to about 300 MB.
MAX_BROADCAST_ENTRIES = 3_000_000
MIN_CELL_SIZE = 2.0**-30

CELL = ["size", "col", "row"]

# Larger point datasets justify a finer grid, which puts fewer points in boundary cells.
_POINT_BYTES_PER_CELL = 64
_CELL_RANGE = (1 << 16, 1 << 21)

# Zones up to this many octaves (doublings) wider than the median are typical and determine the finest cell size.
_TYPICAL_OCTAVES = 3

# An edge spans y values ``low`` to ``high`` on the line through (x1, y1) and (x2, y2), ordered so that y1 <= y2.
_EDGE_SQL = """
    named_struct(
        'low', low, 'high', high,
        'x1', IF(line.y1 <= line.y2, line.x1, line.x2), 'y1', least(line.y1, line.y2),
        'x2', IF(line.y1 <= line.y2, line.x2, line.x1), 'y2', greatest(line.y1, line.y2),
        'is_border', border IS NOT NULL)"""
_VERTICAL_EDGE_SQL = """
    IF(floor({y} / size) = row AND floor({x} / size) > col,
       named_struct('low', row * size, 'high', {y}, 'x1', {x}, 'y1', 0D, 'x2', {x}, 'y2', 1D, 'is_border', false),
       NULL)"""


def cell_index(coordinate: str, size: Column | float) -> Column:
    """Return the grid column or row index of a coordinate, or null if the coordinate is not finite."""
    return F.when(is_finite(coordinate), F.floor(F.col(coordinate) / size))


def grid_cells(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cells ``(col, row)`` that each shape intersects, with the ``part`` struct used by :func:`contains`.

    ``edges`` holds the shapes' edges and the cell ``size``, which must be a power of two so cell boundaries are exact.
    """
    row_keys = [*keys, "row"]
    edges_sql = ", ".join(
        [
            _EDGE_SQL,
            _VERTICAL_EDGE_SQL.format(x="ax", y="ay"),
            _VERTICAL_EDGE_SQL.format(x="bx", y="by"),
        ]
    )
    crosses_top_sql = "col = first_col AND high >= (row + 1) * size AS leaves_top"
    boundary_cells = (
        _explode_edges_by_cell(edges)
        .selectExpr(
            *row_keys,
            "col",
            "size",
            crosses_top_sql,
            f"posexplode(array({edges_sql})) AS (drop_no, edge)",
        )
        .where("edge IS NOT NULL")
        .repartition(*row_keys)
        .groupBy(*row_keys, "col", "size")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.expr("count_if(leaves_top AND drop_no = 0) AS leaving"),
        )
    )
    # Rings cross the top of a row an even number of times, so a running sum from the west gives the parity to the east.
    row_window = Window.partitionBy(*row_keys).orderBy("col")
    with_parity = boundary_cells.withColumns(
        {
            "beyond": (F.sum("leaving").over(row_window) % 2).cast("int"),
            "next_col": F.lead("col").over(row_window),
        }
    )
    all_cells = with_parity.withColumn(
        "cell", F.expr("explode(sequence(col, IF(beyond = 1, next_col - 1, col)))")
    )
    part_sql = "struct(beyond, IF(cell = col, edges, NULL) AS edges) AS part"
    return all_cells.selectExpr(*row_keys, "cell AS col", "size", part_sql)


def _explode_edges_by_cell(edges: DataFrame) -> DataFrame:
    """Return one row per edge and intersected cell, including cells within rounding error of the edge."""
    with_bounds = edges.selectExpr(
        "*",
        "least(ay, by) AS low",
        "greatest(ay, by) AS high",
        "coalesce(border, struct(ax AS x1, ay AS y1, bx AS x2, by AS y2)) AS line",
        "(abs(ax) + abs(bx)) * 1e-15 AS doubt",
    )
    by_row = with_bounds.withColumn(
        "row", F.expr("explode(sequence(floor(low / size), floor(high / size)))")
    ).selectExpr(
        "*",
        "IF(ay = by, ax, ax + (bx - ax) * ((greatest(low, row * size) - ay) / (by - ay))) AS x_low",
        "IF(ay = by, bx, ax + (bx - ax) * ((least(high, (row + 1) * size) - ay) / (by - ay))) AS x_high",
    )
    with_first_col = by_row.withColumn(
        "first_col", F.expr("floor((least(x_low, x_high) - doubt) / size)")
    )
    return with_first_col.withColumn(
        "col",
        F.expr(
            "explode(sequence(first_col, floor((greatest(x_low, x_high) + doubt) / size)))"
        ),
    )


def contains(part_col: str) -> Column:
    """Test whether ``(lon, lat)`` is inside a shape, given the shape's part in the point's cell (null if none)."""
    return F.expr(contains_sql(part_col))


def contains_sql(part_col: str) -> str:
    """Return :func:`contains` as SQL for use in lambdas. Boundary points set the crossing count to null."""
    on_boundary_sql = (
        "e.is_border AND lon >= least(e.x1, e.x2) AND lon <= greatest(e.x1, e.x2)"
    )
    return f"""
        CASE WHEN {part_col}.edges IS NULL THEN {part_col} IS NOT NULL
        ELSE aggregate({part_col}.edges, {part_col}.beyond, (crossed, e) ->
            IF(lat < e.low OR lat > e.high, crossed,
               CASE signum((e.x2 - e.x1) * (lat - e.y1) - (lon - e.x1) * (e.y2 - e.y1))
                   WHEN 1 THEN crossed + int(lat < e.high)
                   WHEN 0 THEN IF({on_boundary_sql}, NULL, crossed)
                   ELSE crossed END)) % 2 <=> 1
        END"""


class _Bulk(NamedTuple):
    """Aggregate geometry statistics for a group of zones, used to estimate the size of a grid index."""

    zones: int = 0
    sides: int = 0
    length: float = 0
    box_area: float = 0

    @classmethod
    def total(cls, stats: Iterable["_Bulk"]) -> "_Bulk":
        return cls(*map(sum, zip(*stats, strict=True)))

    def cell_size(self, max_cells: int) -> float:
        """Return the smallest power of two that fits boundaries and interiors in ``max(max_cells, sides)`` cells each."""
        max_cells = max(max_cells, self.sides)
        min_size = max(
            self.length / max_cells, math.sqrt(self.box_area / max_cells), MIN_CELL_SIZE
        )
        return 2.0 ** math.ceil(math.log2(min(min_size, 2.0**1000)))

    def entries(self, size: float) -> float:
        return self.sides + max(self.length / size, self.box_area / size / size)


def _cell_sizes(
    stats_by_octave: Mapping[int, _Bulk], max_cells: int
) -> dict[int, float]:
    """Choose a cell size for each octave of zone width. Unusually wide zones get coarser cells if needed."""
    octaves = sorted(stats_by_octave)
    median_rank = _Bulk.total(stats_by_octave.values()).zones / 2
    cumulative_counts = zip(
        octaves,
        accumulate(stats_by_octave[octave].zones for octave in octaves),
        strict=True,
    )
    max_typical = (
        next((octave for octave, count in cumulative_counts if count >= median_rank), 0)
        + _TYPICAL_OCTAVES
    )
    base_size = _Bulk.total(
        stats_by_octave[octave] for octave in octaves if octave <= max_typical
    ).cell_size(max_cells)
    # Each distinct size adds a lookup per point, so allow up to 4x the cell budget before adding another.
    return {
        octave: (
            base_size
            if stats.cell_size(4 * max_cells) <= base_size
            else max(base_size, stats.cell_size(max_cells))
        )
        for octave, stats in stats_by_octave.items()
    }


class ShapeGrid:
    """Grid index for joining shapes to points with ``lon`` and ``lat`` columns.

    Cell size is chosen per zone, so an outlier vertex in one zone does not coarsen the grid for the others.
    Points are shuffled only if the index is too large to broadcast, in which case skewed cells are salted.
    """

    def __init__(
        self, points: DataFrame, edges: DataFrame, keys: Sequence[str] = ("zone_id",)
    ):
        self.points, self.keys = points, list(keys)
        width = F.expr(f"greatest(east - west, north - south, {MIN_CELL_SIZE}D)")
        boxes = bounding_boxes(edges).withColumn("octave", F.ceil(F.log2(width)))
        aggs = (
            F.count("*"),
            F.sum("sides"),
            F.sum("length"),
            F.expr("sum((east - west) * (north - south))"),
        )
        stats_by_octave = {
            octave: _Bulk(*stats)
            for octave, *stats in boxes.groupBy("octave").agg(*aggs).collect()
        }
        min_cells, max_cells = _CELL_RANGE
        sizes = _cell_sizes(
            stats_by_octave,
            max(
                min_cells, min(max_cells, input_bytes(points) // _POINT_BYTES_PER_CELL)
            ),
        )
        self._sizes = sorted(set(sizes.values())) or [1.0]
        estimated_entries = sum(
            stats_by_octave[octave].entries(size) for octave, size in sizes.items()
        )
        self._broadcast = estimated_entries <= MAX_BROADCAST_ENTRIES

        size_overrides = [
            F.when(F.col("octave") == octave, size)
            for octave, size in sizes.items()
            if size > self._sizes[0]
        ]
        size = F.coalesce(*size_overrides, F.lit(self._sizes[0]))
        self.boxes = boxes.withColumn("size", size)
        if size_overrides:
            self.cells = grid_cells(
                lookup_join(edges, self.boxes.select("zone_id", "size"), ["zone_id"]),
                keys,
            )
        else:
            self.cells = grid_cells(edges.withColumn("size", size), keys)

    def lookup(self, cells: DataFrame, coarseness: int = 1) -> DataFrame:
        """Join the points to ``cells`` on ``size``, ``col`` and ``row``. ``cells`` must be no larger than the index."""
        return self._join(
            self.points.withColumn("size", F.explode(F.lit(self._sizes))),
            cells,
            "inner",
            coarseness,
        )

    def matches(self) -> DataFrame:
        """Return one row per point and containing shape, with that shape's keys."""
        return (
            self.lookup(self.cells)
            .where(contains("part"))
            .select(*self.points.columns, *self.keys)
        )

    def labels(self) -> DataFrame:
        """Like :meth:`matches`, but as a left join: unmatched points appear once, with null keys."""
        df = self.points
        shapes_agg = F.collect_list(F.struct(*self.keys, "part"))
        for level, size in enumerate(self._sizes):
            shapes = (
                self.cells.where(F.col("size") == size)
                .groupBy(*CELL)
                .agg(shapes_agg.alias(f"shapes_{level}"))
            )
            df = self._join(df.withColumn("size", F.lit(size)), shapes, "left")
        candidates_sql = ", ".join(
            f"coalesce(shapes_{level}, array())" for level in range(len(self._sizes))
        )
        matched_shape = F.expr(
            f"explode_outer(filter(concat({candidates_sql}), shape -> {contains_sql('shape.part')}))"
        )
        return df.withColumn("shape", matched_shape).select(
            *self.points.columns, *(f"shape.{key}" for key in self.keys)
        )

    def _join(
        self, points: DataFrame, cells: DataFrame, how: str, coarseness: int = 1
    ) -> DataFrame:
        size = F.col("size") * coarseness
        indexed = points.withColumns(
            {"col": cell_index("lon", size), "row": cell_index("lat", size)}
        )
        return (
            indexed.join(F.broadcast(cells), CELL, how)
            if self._broadcast
            else salted_join(indexed, cells, CELL, how)
        )
