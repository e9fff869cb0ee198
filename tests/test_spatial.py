import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import PythonException

from kerbline.operators.checks import DataQualityError
from kerbline.session import settings
from kerbline.sources.literals import literal_rows
from kerbline.spatial import (
    counts,
    grid,
    layers,
    pieces,
    raster,
    sampling,
    simplify,
    sql,
)
from kerbline.spatial.rings import (
    WGS84_SRID,
    STATE_PLANE_SRID,
    read_points,
    read_zones,
    sides,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_jobs,
    create_data_dir,
    query_duckdb,
)

Ring = list[tuple[float, float]]


def make_square_ring(low: float, high: float) -> Ring:
    return [(low, low), (high, low), (high, high), (low, high), (low, low)]


def make_star_ring(seed: int, num_vertices: int) -> Ring:
    """Build a star-shaped ring around (8, 8), snapping vertices to a grid so floating-point predicates are exact."""
    rng = random.Random(seed)
    angles = (2 * math.pi * i / num_vertices for i in range(num_vertices))
    polar_coords = [(angle, rng.uniform(48, 128)) for angle in angles]
    ring = [
        (
            8 + round(radius * math.cos(angle)) / 16,
            8 + round(radius * math.sin(angle)) / 16,
        )
        for angle, radius in polar_coords
    ]
    return [*ring, ring[0]]


# Polygons by zone ID. Each polygon is its exterior ring followed by its holes.
ZONES = {
    1: [
        [make_square_ring(0, 12), make_square_ring(2, 10)],
        [make_square_ring(4, 8)[::-1]],
    ],
    2: [[make_square_ring(2, 3)]],
    3: [[make_star_ring(1, 40)]],
    4: [[[(-2, -2), (16, 15), (16, 16), (-2, -1), (-2, -2)]]],
    5: [[[(1, 14), (3, 14), (3, 14), (5, 14), (1, 14)]]],
}
GRID_POINTS = [(x / 4, y / 4) for x in range(-12, 68) for y in range(-12, 68)]
INVALID_POINTS = [(math.nan, 1.0), (1.0, math.inf), (1e300, -1e300)]


def get_rings_by_zone(zones: dict) -> dict[int, list[Ring]]:
    return {
        zone: [ring for polygon in polygons for ring in polygon]
        for zone, polygons in zones.items()
    }


def write_spatial_data(
    directory, zones: dict, points=(), srid: int = WGS84_SRID
) -> str:
    rings = [
        (
            zone,
            srid,
            polygon_no,
            ring_no,
            [vertex and {"x": vertex[0], "y": vertex[1]} for vertex in ring],
        )
        for zone, polygons in zones.items()
        for polygon_no, polygon in enumerate(polygons)
        for ring_no, ring in enumerate(polygon)
    ]
    zone_rings, trip_points = (
        [(row_id, *row) for row_id, row in enumerate(rows)] for rows in (rings, points)
    )
    return create_data_dir(directory, zone_rings=zone_rings, trip_points=trip_points)


def points_in_polygon(points, rings: list[Ring]) -> np.ndarray:
    """Return a mask of the points inside the rings, using even-odd ray casting and excluding boundary points."""
    x, y = np.array(points, float).T
    odd_crossings = np.zeros(len(x), bool)
    on_boundary = np.zeros(len(x), bool)
    for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
        cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        odd_crossings ^= ((y1 <= y) != (y2 <= y)) & (cross_product * (y2 - y1) > 0)
        on_boundary |= (
            (cross_product == 0)
            & ((x - x1) * (x - x2) <= 0)
            & ((y - y1) * (y - y2) <= 0)
        )
    return odd_crossings & ~on_boundary


def distance_to_segment(points, start, end) -> np.ndarray:
    offsets = np.array(points, float) - start
    segment = np.subtract(end, start)
    projection = np.clip(offsets @ segment / (segment @ segment or 1), 0, 1)
    return np.hypot(*(offsets - np.outer(projection, segment)).T)


def read_sample_rings(data_dir: str, srid: int) -> dict[int, list[Ring]]:
    zones = defaultdict(list)
    for zone, vertices in query_duckdb(
        data_dir, f"SELECT zone_id, vertices FROM zone_rings WHERE srid = {srid}"
    ):
        zones[zone].append([(vertex["x"], vertex["y"]) for vertex in vertices])
    return zones


@pytest.fixture
def drawn(tmp_path):
    return write_spatial_data(tmp_path, ZONES, [*GRID_POINTS, *INVALID_POINTS])


@parametrize_jobs(
    (counts.points_per_zone, sql.POINTS_PER_ZONE),
    (counts.assign_points_to_zones, sql.ASSIGN_POINTS_TO_ZONES),
    (counts.box_candidate_fanout, sql.BOX_CANDIDATE_FANOUT),
    (layers.zone_extent_check, sql.ZONE_EXTENT_CHECK),
)
def test_jobs_match_sql(spark, data_dir, job, expected):
    assert_matches_sql(job(spark, data_dir), data_dir, expected)


def test_points_on_boundaries_and_in_holes_are_unmatched(spark, drawn):
    matches = [
        (point, zone)
        for zone, rings in get_rings_by_zone(ZONES).items()
        for point in points_in_polygon(GRID_POINTS, rings).nonzero()[0]
    ]
    unmatched = set(range(len(GRID_POINTS) + len(INVALID_POINTS))) - {
        point for point, _ in matches
    }
    assert_rows_equal(
        counts.assign_points_to_zones(spark, drawn),
        [*matches, *((point, None) for point in unmatched)],
    )


def test_shapes_too_large_to_broadcast_use_salted_shuffle_join(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(grid, "MAX_BROADCAST_ENTRIES", 0)
    skewed_points = [*GRID_POINTS, *[(5.0, 5.0)] * 5000]
    expected = [
        (zone, points_in_polygon(skewed_points, rings).sum())
        for zone, rings in get_rings_by_zone(ZONES).items()
    ]
    assert_rows_equal(
        counts.points_per_zone(
            spark, write_spatial_data(tmp_path, ZONES, skewed_points)
        ),
        expected[:-1],
    )


def test_rings_drop_invalid_vertices_and_are_always_closed(spark, tmp_path):
    malformed_ring = [
        (math.nan, 0),
        (0, 0),
        None,
        (4, 0),
        (None, 9),
        (4, 4),
        (math.inf, 1),
        (0, 4),
    ]
    input_dir = write_spatial_data(
        tmp_path,
        {1: [[malformed_ring]], 2: [[[]]], 3: [[[(1, 1)]]]},
        [(1, 1), (3, 3), (0, 2), (5, 2)],
    )
    assert_rows_equal(
        counts.box_candidate_fanout(spark, input_dir),
        [(1, 3, 2, 1, 1 / 3), (2, 0, 0, 0, None), (3, 1, 0, 1, 1.0)],
    )


def test_subdivide_respects_vertex_limit_and_preserves_area_and_point_counts(
    spark, drawn
):
    def ring_area(ring: Ring) -> float:
        return abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring))) / 2

    report_df = pieces.subdivide_zones(spark, drawn, max_vertices=12)
    expected = [
        (
            zone,
            sum(map(len, rings)),
            float(
                sum(
                    ring_area(exterior) - sum(map(ring_area, holes))
                    for exterior, *holes in ZONES[zone]
                )
            ),
            points_in_polygon(GRID_POINTS, rings).sum(),
        )
        for zone, rings in get_rings_by_zone(ZONES).items()
    ]
    assert_rows_equal(
        report_df.select("zone_id", "vertices", "area", "points"), expected
    )
    assert all(
        row.max_piece_vertices <= 12 and (row.pieces > 1) == (row.vertices > 12)
        for row in report_df.collect()
    )


def test_subdivide_raises_when_vertex_limit_cannot_be_met(spark, tmp_path):
    triangle_fan = [[[(0, 0), (9, 2 * i), (9, 2 * i + 1), (0, 0)]] for i in range(9)]
    with pytest.raises(PythonException, match="too many sides meet"):
        pieces.subdivide(
            read_zones(spark, write_spatial_data(tmp_path, {1: triangle_fan})),
            max_vertices=12,
        ).collect()


@pytest.mark.parametrize("stray", [(-2000, -1000), (984_250_000, 200_000_000)])
def test_outlier_vertex_keeps_results_correct_and_cost_bounded_for_other_zones(
    spark, drawn, tmp_path, stray
):
    def count_edge_tests(input_dir: str) -> int:
        shape_grid = grid.ShapeGrid(
            read_points(spark, input_dir), sides(read_zones(spark, input_dir))
        )
        return (
            shape_grid.lookup(shape_grid.cells)
            .where("zone_id != 6")
            .selectExpr("sum(array_size(part.edges))")
            .first()[0]
        )

    zones = {**ZONES, 6: [[[(5, 9), (9, 9), (9, 5), stray, (5, 9)]]]}
    outlier_dir = write_spatial_data(tmp_path / "spoilt", zones, GRID_POINTS)
    matches = [
        (point, zone)
        for zone, rings in get_rings_by_zone(zones).items()
        for point in points_in_polygon(GRID_POINTS, rings).nonzero()[0]
    ]
    assert_rows_equal(
        counts.assign_points_to_zones(spark, outlier_dir).dropna(), matches
    )
    assert_rows_equal(
        counts.points_per_zone(spark, outlier_dir),
        Counter(zone for _, zone in matches).items(),
    )
    assert count_edge_tests(outlier_dir) <= 2 * count_edge_tests(drawn)


def test_subdivide_preserves_point_counts_for_sample_zones(spark, data_dir):
    report = pieces.subdivide_zones(spark, data_dir).collect()
    assert (
        max(row.max_piece_vertices for row in report)
        <= pieces.MAX_VERTICES
        < max(row.vertices for row in report)
    )
    assert_rows_equal(
        [(row.zone_id, row.points) for row in report if row.points],
        query_duckdb(data_dir, sql.POINTS_PER_ZONE),
    )


def test_approx_counts_are_within_tolerance_and_independent_of_join_strategy(
    spark, drawn, monkeypatch
):
    estimates = dict(
        raster.approx_points_per_zone(spark, drawn, tolerance=0.1).collect()
    )
    monkeypatch.setattr(grid, "MAX_BROADCAST_ENTRIES", 0)
    assert (
        dict(raster.approx_points_per_zone(spark, drawn, tolerance=0.1).collect())
        == estimates
    )
    for zone, rings in get_rings_by_zone(ZONES).items():
        near_boundary = (
            np.min(
                [
                    distance_to_segment(GRID_POINTS, *edge)
                    for ring in rings
                    for edge in pairwise(ring)
                ],
                axis=0,
            )
            <= 0.1
        )
        interior_count = (points_in_polygon(GRID_POINTS, rings) & ~near_boundary).sum()
        assert interior_count <= estimates[zone] <= interior_count + near_boundary.sum()


def douglas_peucker(line: Ring, tolerance: float) -> Ring:
    if (
        len(line) < 3
        or (distances := distance_to_segment(line[1:-1], line[0], line[-1])).max()
        <= tolerance
    ):
        return [line[0], line[-1]]
    farthest = distances.argmax() + 1
    return douglas_peucker(line[: farthest + 1], tolerance)[:-1] + douglas_peucker(
        line[farthest:], tolerance
    )


def test_simplified_zone_shift_matches_recursive_douglas_peucker(spark, data_dir):
    points = np.array(query_duckdb(data_dir, "SELECT lon, lat FROM trip_points"))
    expected = []
    for zone, rings in read_sample_rings(data_dir, WGS84_SRID).items():
        simplified = [
            ring
            for ring in (douglas_peucker(ring, 0.0001) for ring in rings)
            if len(ring) >= 4
        ]
        before = points_in_polygon(points, rings)
        after = points_in_polygon(points, simplified)
        vertex_counts = sum(map(len, rings)), sum(map(len, simplified))
        expected.append(
            (
                zone,
                *vertex_counts,
                before.sum(),
                after.sum(),
                (before & ~after).sum(),
                (after & ~before).sum(),
            )
        )
    assert_rows_equal(simplify.simplified_zone_shift(spark, data_dir), expected)


def test_simplification_drops_collapsed_rings(spark, tmp_path):
    input_dir = write_spatial_data(
        tmp_path,
        {
            1: [[make_square_ring(0, 9), make_square_ring(4, 5)]],
            2: [[[]]],
            3: [[[(1, 1)]]],
        },
        [(4.5, 4.5)],
    )
    expected = [(1, 10, 5, 0, 1, 0, 1), (2, 0, 0, 0, 0, 0, 0), (3, 1, 0, 0, 0, 0, 0)]
    assert_rows_equal(
        simplify.simplified_zone_shift(spark, input_dir, tolerance=2.0), expected
    )


def to_state_plane(lon: float, lat: float) -> tuple[float, float]:
    """Project lon/lat to State Plane feet using the standard Lambert conformal conic forward equations."""
    flattening = 1 / 298.257222101
    e = math.sqrt(2 * flattening - flattening**2)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        return math.tan(math.pi / 4 - phi / 2) / (
            (1 - e * math.sin(phi)) / (1 + e * math.sin(phi))
        ) ** (e / 2)

    north, south, origin, phi = map(
        math.radians, (41 + 2 / 60, 40 + 40 / 60, 40 + 10 / 60, lat)
    )
    n = math.log(m(north) / m(south)) / math.log(t(north) / t(south))
    scale = 6378137 * m(north) / (n * t(north) ** n)
    angle = n * math.radians(lon + 74)
    metres_per_foot = 1200 / 3937
    radius = scale * t(phi) ** n
    return (300_000 + radius * math.sin(angle)) / metres_per_foot, (
        scale * t(origin) ** n - radius * math.cos(angle)
    ) / metres_per_foot


def test_reprojected_shapes_round_trip_and_contain_expected_points(spark, data_dir):
    source_rings = dict(
        query_duckdb(
            data_dir,
            f"SELECT ring_id, vertices FROM zone_rings WHERE srid = {STATE_PLANE_SRID}",
        )
    )
    reprojected = defaultdict(lambda: defaultdict(list))
    for ring_id, vertex_no, zone, lon, lat in sorted(
        layers.zone_shapes_load(spark, data_dir, strict=True).collect()
    ):
        assert (
            math.dist(
                to_state_plane(lon, lat), source_rings[ring_id][vertex_no].values()
            )
            < 1e-6
        )
        reprojected[zone][ring_id].append((lon, lat))

    points = np.array(query_duckdb(data_dir, "SELECT lon, lat FROM trip_points"))
    expected = []
    for zone, rings in read_sample_rings(data_dir, WGS84_SRID).items():
        in_reference = points_in_polygon(points, rings)
        in_reprojected = points_in_polygon(points, reprojected[zone].values())
        expected.append(
            (
                zone,
                in_reference.sum(),
                in_reprojected.sum(),
                (in_reference & in_reprojected).sum(),
            )
        )
    assert_rows_equal(layers.points_in_converted_zones(spark, data_dir), expected)


def test_shapes_outside_city_bounds_are_flagged(spark, tmp_path, caplog):
    input_dir = write_spatial_data(
        tmp_path, {1: [[[(984250, 0), (math.nan, 0), None]]]}, srid=STATE_PLANE_SRID
    )
    vertices_df = layers.zone_shapes_load(spark, input_dir).select(
        "vertex_no", "lon", "lat"
    )
    assert_rows_equal(
        vertices_df, [(0, -74.0, 40 + 10 / 60), (1, None, None), (2, None, None)]
    )
    assert "outside the city" in caplog.text
    with pytest.raises(DataQualityError):
        layers.zone_shapes_load(spark, input_dir, strict=True)


def test_sampled_points_are_uniform_within_zones_and_independent_of_partitioning(
    spark, drawn
):
    quotas = {1: 60_000, 3: 500, 4: 500}
    quotas_df = literal_rows(
        spark, [*quotas.items(), (5, 9), (99, 9)], "zone_id bigint, points bigint"
    )
    points = sampling.sample_points(
        quotas_df, read_zones(spark, drawn), seed=7
    ).collect()
    assert Counter(point.true_zone_id for point in points) == quotas
    assert len({point.point_id for point in points}) == len(points)
    coords_by_zone = {
        zone: [point[2:] for point in points if point.true_zone_id == zone]
        for zone in quotas
    }
    assert all(
        points_in_polygon(coords_by_zone[zone], get_rings_by_zone(ZONES)[zone]).all()
        for zone in quotas
    )

    # Zone 1 covers 144 - 64 + 16 unit squares, so each should get 625 points, with a standard deviation of 25.
    points_per_square = Counter((int(lon), int(lat)) for lon, lat in coords_by_zone[1])
    assert len(points_per_square) == 96 and all(
        abs(count - 625) < 100 for count in points_per_square.values()
    )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert set(
            sampling.sample_points(
                quotas_df, read_zones(spark, drawn).repartition(5), seed=7
            ).collect()
        ) == set(points)


def test_sampling_handles_slivers_and_self_intersecting_rings(spark, tmp_path):
    zones = {
        1: [[[(-74.2, 40.5), (-73.7, 40.9), (-73.7, 40.9 + 1e-10), (-74.2, 40.5)]]],
        2: [[[(0, 0), (4, 0), (0, 4), (4, 4), (0, 0)]]],
        3: [[[]]],
    }
    quotas_df = literal_rows(
        spark, [(zone, 50_000) for zone in zones], "zone_id bigint, points bigint"
    )
    zones_df = read_zones(spark, write_spatial_data(tmp_path, zones))
    comparison_df = sampling.compare_to_ground_truth(
        sampling.sample_points(quotas_df, zones_df), zones_df
    )
    assert_rows_equal(
        comparison_df, [(zone, 50_000, 50_000, 0, 50_000) for zone in (1, 2)]
    )


def test_generated_points_match_trip_quotas_and_ground_truth_zones(spark, data_dir):
    quotas = query_duckdb(data_dir, sql.POINT_QUOTAS)
    assert_rows_equal(
        sampling.generate_pickup_points(spark, data_dir)
        .groupBy("true_zone_id")
        .count(),
        quotas,
    )
    comparison_df = sampling.point_truth_check(spark, data_dir)
    valid_df = comparison_df.where("agrees = points AND matched = agrees + disagrees")
    assert_rows_equal(valid_df.select("true_zone_id", "points"), quotas)
