"""Horizontal trapezoidal decomposition of a zone polygon, for sampling uniform points directly from its interior."""

from collections.abc import Sequence

import numpy as np

# Width tolerance in ULPs. Narrower trapezoids are treated as rounding error and never sampled.
_NOISE_STEPS = 8


class Trapezoids:
    """Slab decomposition of a polygon, split by horizontal lines through every vertex and edge intersection.

    Within a slab, edges keep their west-to-east order, and alternate gaps between them are interior (even-odd rule).
    """

    def __init__(self, rings: Sequence[np.ndarray]):
        edges = np.vstack([np.hstack([ring[:-1], ring[1:]]) for ring in rings])
        upward_edges = np.where(
            edges[:, [1]] < edges[:, [3]], edges, edges[:, [2, 3, 0, 1]]
        )
        self._sides = upward_edges[np.lexsort(upward_edges.T)].T
        levels = np.unique(self._sides[1::2])
        while True:
            edge_ids, low, high = self._by_slab(levels)
            refined_levels = np.union1d(
                levels, self._crossing_levels(edge_ids, low, high)
            )
            if len(refined_levels) == len(levels):
                break
            levels = refined_levels
        west, east, low, high = edge_ids[::2], edge_ids[1::2], low[::2], high[::2]
        bottom, top = (
            (self._x(east, y) - self._x(west, y)).clip(0) for y in (low, high)
        )
        has_interior = (bottom + top > 2 * self._noise(west, east)) & (
            np.nextafter(low, high) < high
        )
        self._shapes = [
            values[has_interior] for values in (west, east, low, high, bottom, top)
        ]
        self._areas = np.cumsum(((bottom + top) * (high - low) / 2)[has_interior])

    @property
    def area(self) -> float:
        return self._areas[-1] if len(self._areas) else 0.0

    def draw(
        self, count: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample uniform points strictly inside the polygon, resampling any that round onto a boundary."""
        xs = np.empty(count)
        ys = np.empty(count)
        pending = np.arange(count)
        while len(pending):
            u_area, u_triangle, u_y, u_x = rng.random((4, len(pending)))
            trapezoid_ids = np.searchsorted(self._areas, u_area * self.area)
            west, east, low, high, bottom, top = (
                values[trapezoid_ids] for values in self._shapes
            )
            # Split the trapezoid into two triangles, based on its top and bottom, and pick one weighted by area.
            y = low + (high - low) * np.where(
                u_triangle * (bottom + top) < top, np.sqrt(u_y), 1 - np.sqrt(u_y)
            )
            x = self._x(west, y) + u_x * (self._x(east, y) - self._x(west, y))
            xs[pending], ys[pending] = x, y
            pending = pending[
                (y <= low)
                | (y >= high)
                | (self._turn(west, x, y) >= 0)
                | (self._turn(east, x, y) <= 0)
            ]
        return xs, ys

    def _x(self, edge_ids: np.ndarray, y: np.ndarray) -> np.ndarray:
        x1, y1, x2, y2 = self._sides[:, edge_ids]
        return x1 + (x2 - x1) * ((y - y1) / (y2 - y1))

    def _turn(self, edge_ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the orientation cross product, which is positive where the point is west of the edge."""
        x1, y1, x2, y2 = self._sides[:, edge_ids]
        return (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)

    def _noise(self, edge_ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        max_abs_x = np.abs(self._sides[::2]).max(axis=0)
        return _NOISE_STEPS * np.spacing(
            np.maximum(max_abs_x[edge_ids], max_abs_x[other_ids])
        )

    def _by_slab(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge index and slab bounds for every slab each edge spans, sorted by slab, then west to east."""
        start, end = np.searchsorted(levels, self._sides[1::2])
        edge_ids = np.repeat(np.arange(len(start)), end - start)
        slab_ids = np.arange(len(edge_ids)) + (end - np.cumsum(end - start))[edge_ids]
        low, high = levels[slab_ids], levels[slab_ids + 1]
        order = np.lexsort([self._x(edge_ids, low) + self._x(edge_ids, high), slab_ids])
        return edge_ids[order], low[order], high[order]

    def _crossing_levels(
        self, edge_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the y coordinates at which adjacent edges within a slab intersect."""
        pairs = np.flatnonzero(low[:-1] == low[1:])
        west, east, low, high = (
            edge_ids[pairs],
            edge_ids[pairs + 1],
            low[pairs],
            high[pairs],
        )
        bottom, top = (self._x(east, y) - self._x(west, y) for y in (low, high))
        crosses = np.minimum(bottom, top) < -self._noise(west, east)
        return (
            low[crosses]
            + (high - low)[crosses] * bottom[crosses] / (bottom - top)[crosses]
        )
