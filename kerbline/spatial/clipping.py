"""Recursively bisect a zone into small pieces by clipping each ring (Sutherland and Hodgman, 1974).

A ring is an array with one row per vertex: ``x``, ``y``, and the endpoints of the original boundary segment that the
outgoing edge lies on. The endpoints are NaN if the edge lies on a clip line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Maximum recursion depth. Bisection exhausts coordinate precision well before this limit.
_MAX_CUTS = 400

# Split at the median vertex, unless that would leave less than this fraction of the piece's extent on one side.
_MIN_SLICE_FRACTION = 0.02


@dataclass(frozen=True)
class Ring:
    """A polygon ring. Its signed area multiplied by ``sign`` is its contribution to the zone's area."""

    corners: np.ndarray
    sign: float

    @classmethod
    def of(cls, vertices: np.ndarray, is_hole: bool) -> "Ring":
        """Build a ring from a closed vertex sequence, dropping consecutive duplicates."""
        next_vertices = np.roll(vertices, -1, axis=0)
        corners = np.hstack([vertices, vertices, next_vertices])
        corners = corners[
            (vertices != next_vertices).any(axis=1) | (np.arange(len(vertices)) == 0)
        ]
        return cls(corners, np.sign(cls(corners, 1).area) * (-1 if is_hole else 1))

    @property
    def area(self) -> float:
        x, y = (self.corners[:, :2] - self.corners[:1, :2]).T
        return self.sign * (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2

    @property
    def surrounds_piece(self) -> bool:
        return np.isnan(self.corners[:, 2]).all()

    def clip(self, axis: int, split: float, side: int) -> "Ring":
        """Clip the ring to one ``side`` (-1 or 1) of the line where coordinate ``axis`` equals ``split``."""
        inside = side * (self.corners[:, axis] - split) >= 0
        other_axis = 1 - axis
        crossings = np.flatnonzero(inside != np.roll(inside, -1))
        if not len(crossings):
            return Ring(self.corners[inside], self.sign)
        start = self.corners[crossings]
        end = self.corners[(crossings + 1) % len(inside)]
        origin = start[:, 2:4]
        delta = start[:, 4:6] - start[:, 2:4]
        with np.errstate(divide="ignore", invalid="ignore"):
            intercept = (
                origin[:, other_axis]
                + delta[:, other_axis] * (split - origin[:, axis]) / delta[:, axis]
            )
        intersections = start.copy()
        intersections[:, axis] = split
        use_start = (start[:, axis] == split) | ~np.isfinite(intercept)
        intersections[:, other_axis] = np.where(
            use_start,
            start[:, other_axis],
            np.where(end[:, axis] == split, end[:, other_axis], intercept),
        )
        intersections[inside[crossings], 2:] = np.nan
        corners = np.insert(self.corners, crossings + 1, intersections, axis=0)[
            np.insert(inside, crossings + 1, True)
        ]
        return Ring(_drop_redundant_vertices(corners), self.sign)


def _drop_redundant_vertices(corners: np.ndarray) -> np.ndarray:
    """Drop vertices whose adjacent edges both lie on the same clip line."""
    while True:
        on_clip_line = np.isnan(corners[:, 2])
        candidates = np.flatnonzero(on_clip_line & np.roll(on_clip_line, 1))
        prev_xy, xy, next_xy = (
            corners[(candidates + offset) % max(1, len(corners)), :2]
            for offset in (-1, 0, 1)
        )
        redundant = candidates[((prev_xy == xy) & (xy == next_xy)).any(axis=1)]
        if not len(redundant):
            return corners
        corners = np.delete(corners, redundant[0], axis=0)


def vertex_count(rings: Sequence[Ring]) -> int:
    """Count the vertices in all rings, including each ring's closing vertex."""
    return sum(len(ring.corners) + 1 for ring in rings)


def subdivide_rings(
    rings: Sequence[Ring], max_vertices: int, path: str = ""
) -> Iterator[tuple[str, list[Ring]]]:
    """Yield pieces of at most ``max_vertices``, keyed by bisection path. Raise if the limit cannot be met."""
    rings = [ring for ring in rings if len(ring.corners)]
    # Rings that enclose the whole piece cancel in pairs; if the count is odd, keep one exterior ring.
    enclosing = sorted(
        (ring for ring in rings if ring.surrounds_piece), key=lambda ring: -ring.area
    )
    rings = [ring for ring in rings if not ring.surrounds_piece] + enclosing[
        : len(enclosing) % 2
    ]
    if vertex_count(rings) <= max_vertices:
        if rings:
            yield path, rings
        return
    coords = np.vstack([ring.corners[:, :2] for ring in rings])
    axis = np.ptp(coords, axis=0).argmax()
    low, median, high = np.sort(coords[:, axis])[[0, len(coords) // 2, -1]]
    split = (
        median
        if min(median - low, high - median) > _MIN_SLICE_FRACTION * (high - low)
        else low / 2 + high / 2
    )
    if len(path) >= _MAX_CUTS or not low < split < high:
        raise ValueError(
            f"too many sides meet near {coords[0]} for pieces of {max_vertices} vertices"
        )
    for side, digit in ((-1, "0"), (1, "1")):
        yield from subdivide_rings(
            [ring.clip(axis, split, side) for ring in rings], max_vertices, path + digit
        )
