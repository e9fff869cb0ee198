"""What the zone queries compute, as DuckDB SQL that casts a ray across whole zones. The tests compare the two."""

ZONE_EDGES = """
SELECT zone_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, least(a.y, b.y) AS low, greatest(a.y, b.y) AS high
FROM (
    SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM (
        SELECT zone_id, [v FOR v IN vertices IF isfinite(v.x) AND isfinite(v.y)] AS ring
        FROM zone_rings WHERE srid = 4326
    )
)
"""

POINTS_IN_ZONES = f"""
SELECT point_id, zone_id
FROM (
    SELECT *, (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) AS turn
    FROM trip_points JOIN ({ZONE_EDGES}) ON lat >= low AND lat <= high
    WHERE isfinite(lon)
)
GROUP BY point_id, zone_id
HAVING count(*) FILTER (lat < high AND turn * sign(y2 - y1) > 0) % 2 = 1
   AND NOT bool_or(turn = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
"""

POINTS_PER_ZONE = (
    f"SELECT zone_id, count(*) AS points FROM ({POINTS_IN_ZONES}) GROUP BY zone_id"
)

ASSIGN_POINTS_TO_ZONES = f"SELECT point_id, zone_id FROM trip_points LEFT JOIN ({POINTS_IN_ZONES}) USING (point_id)"

BOX_CANDIDATE_FANOUT = f"""
WITH boxes AS (
    SELECT zone_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM (SELECT DISTINCT zone_id FROM zone_rings WHERE srid = 4326) LEFT JOIN ({ZONE_EDGES}) USING (zone_id)
    GROUP BY zone_id
),
boxed AS (
    SELECT zone_id, count(point_id) AS candidates
    FROM boxes LEFT JOIN trip_points ON lon BETWEEN west AND east AND lat BETWEEN south AND north
    GROUP BY zone_id
)
SELECT zone_id, candidates, coalesce(points, 0) AS inside, candidates - inside AS rejected,
       rejected / nullif(candidates, 0) AS reject_share
FROM boxed LEFT JOIN ({POINTS_PER_ZONE}) USING (zone_id)
"""

POINT_QUOTAS = """
SELECT pu_zone_id, greatest(1, count(*) // 20)
FROM trips
WHERE pu_zone_id IN (SELECT zone_id FROM zone_rings WHERE srid = 4326)
GROUP BY pu_zone_id
"""

ZONE_EXTENT_CHECK = """
SELECT srid, count(DISTINCT zone_id) AS zones, count(*) AS rings, CAST(sum(len(ring)) AS BIGINT) AS vertices,
       min(list_min(xs)) AS min_x, max(list_max(xs)) AS max_x, min(list_min(ys)) AS min_y, max(list_max(ys)) AS max_y,
       CASE WHEN srid = 4326 AND zones = 263 AND min_x >= -74.3 AND max_x <= -73.6 AND min_y >= 40.4 AND max_y <= 41.0
            THEN 'PASS' ELSE 'FAIL' END AS result
FROM (
    SELECT srid, zone_id, vertices AS ring, [v.x FOR v IN vertices IF isfinite(v.x)] AS xs,
           [v.y FOR v IN vertices IF isfinite(v.y)] AS ys
    FROM zone_rings
)
GROUP BY srid
"""
