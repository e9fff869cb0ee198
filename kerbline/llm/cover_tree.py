"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006).

Distances are Euclidean between unit vectors, so a cosine threshold maps to a distance and the triangle inequality
holds. Nodes at level ``l`` cover their points within ``2 / 2 ** l``, siblings are further apart than that, and a
node's centre remains a centre at every deeper level. At the last level each point is its own node.

A tree is stored as its points in depth-first order and the first level at which each is a centre. Every node is then
a contiguous range of points that starts with its centre.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kerbline.llm.batches import find_run_starts

DEPTH = 12

# Distance tolerance for the bounds. It far exceeds rounding error, so bounds never decide a borderline pair.
MARGIN = 1e-6

_NET_BLOCK_SIZE = 256
_MATRIX_SIDE = 512
_GATHERED_VALUES = 1 << 17
_MIN_PAIRS_FOR_MATRIX = 512

# Approximate cost of visiting one pair individually, measured in matrix product entries.
_FOLLOW_UP_COST = 64

# Node sampling stride for estimating how well a level prunes. It affects only performance, never the result.
_TRIAL_STEP = 64


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double precision and scale each vector by a power of two so that squaring cannot overflow."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_epsilon_net(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``. A point becomes a centre if no earlier centre covers it."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.zeros(len(unit_vectors), np.int64)
    uncovered = 1 + np.flatnonzero(unit_vectors[1:] @ unit_vectors[0] < min_cosine)
    while len(uncovered):
        block = uncovered[:_NET_BLOCK_SIZE]
        uncovered = uncovered[_NET_BLOCK_SIZE:]
        covers = np.triu(unit_vectors[block] @ unit_vectors[block].T >= min_cosine, 1)
        assignments[block] = block
        for row in np.flatnonzero(covers.any(axis=1)):
            if assignments[block[row]] == block[row]:
                assignments[block[covers[row]]] = block[row]
        centres = block[assignments[block] == block]
        is_within = unit_vectors[uncovered] @ unit_vectors[centres].T >= min_cosine
        is_covered = is_within.any(axis=1)
        assignments[uncovered[is_covered]] = centres[
            is_within[is_covered].argmax(axis=1)
        ]
        uncovered = uncovered[~is_covered]
    return assignments


def build_cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' depth-first order and, for each position in it, the first level at which it is a centre."""
    # Single precision is enough to choose centres, because the radii used for pruning are measured afterwards.
    unit_vectors = normalise_vectors(vectors).astype(np.float32)
    order = np.arange(len(unit_vectors))
    first_level = np.full(len(unit_vectors), DEPTH, np.int8)
    first_level[0] = 0
    stack = [(0, len(unit_vectors), 1)]
    while stack:
        start, end, level = stack.pop()
        assignments = _build_epsilon_net(unit_vectors[order[start:end]], 2 / 2**level)
        by_centre = np.argsort(assignments, kind="stable")
        order[start:end] = order[start:end][by_centre]
        children = start + find_run_starts(assignments[by_centre])
        first_level[children[1:]] = level
        if level + 1 < DEPTH:
            stack += [
                (low, high, level + 1)
                for low, high in pairwise([*children.tolist(), end])
                if high - low > 1
            ]
    return order, first_level


@dataclass(frozen=True)
class Level:
    """The nodes of one level: their point ranges, measured covering radii, and children at the next level."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def below(self, nodes: Sequence[int]) -> np.ndarray:
        """Return the child indices of a contiguous range of nodes."""
        return np.arange(
            self.first_child[nodes[0]],
            self.first_child[nodes[-1]] + self.children[nodes[-1]],
        )


class CoverTree:
    """A cover tree reconstructed from its stored form for traversal."""

    def __init__(self, vectors: np.ndarray, first_level: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.levels = [self._level(first_level, level) for level in range(DEPTH + 1)]

    def cosines(
        self, points: np.ndarray, other: "CoverTree", other_points: np.ndarray
    ) -> np.ndarray:
        dot_products = np.einsum(
            "ij,ij->i", self.vectors[points], other.vectors[other_points]
        )
        return dot_products / (self.norms[points] * other.norms[other_points])

    def units(self, points: np.ndarray) -> np.ndarray:
        return self.vectors[points] / self.norms[points, None]

    def _level(self, first_level: np.ndarray, level: int) -> Level:
        starts = np.flatnonzero(first_level <= level)
        covered = np.flatnonzero(first_level > level)
        nodes = np.searchsorted(starts, covered) - 1
        radii = np.zeros(len(starts))
        np.maximum.at(
            radii, nodes, cosine_to_distance(self.cosines(covered, self, starts[nodes]))
        )
        bounds = np.append(starts, len(first_level))
        child_bounds = np.searchsorted(np.flatnonzero(first_level <= level + 1), bounds)
        return Level(
            starts, bounds[1:], radii, child_bounds[:-1], np.diff(child_bounds)
        )


def _in_lots(batches: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of ``batch_size``. The last batch may be smaller."""
    buffer = np.empty((2, 0), np.int64)
    for pairs in batches:
        buffer = np.hstack([buffer, pairs])
        while buffer.shape[1] >= batch_size:
            yield buffer[:, :batch_size]
            buffer = buffer[:, batch_size:]
    if buffer.size:
        yield buffer


class DualTreeTraversal:
    """Finds all pairs of points from two trees whose cosine similarity is at least a threshold.

    A node pair is pruned if even its nearest points are too far apart, and accepted in full if even its farthest
    are close enough. Single points are compared by cosine in double precision. If both trees are the same, every
    pair is emitted in both orders, and every point is paired with itself.

    In high dimensions, the radii of an upper level can be too large to prune enough pairs. The traversal then skips
    that level and tests the smaller nodes below it.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self.left = left
        self.right = right
        self.threshold = threshold
        self.reach = cosine_to_distance(threshold)
        self.pairs_examined = 0

    def __iter__(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (left starts, left ends, right starts, right ends) for ranges in which all pairs match."""
        root = np.zeros(1, np.int64)
        return self._visit(0, root, root)

    def _visit(
        self, level: int, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> Iterator[tuple]:
        left = self.left.levels[level]
        right = self.right.levels[level]
        ranges = np.stack(
            [
                left.starts[left_ids],
                left.ends[left_ids],
                right.starts[right_ids],
                right.ends[right_ids],
            ]
        )
        cosines = self.left.cosines(ranges[0], self.right, ranges[2])
        if self.left is self.right:
            cosines[left_ids == right_ids] = 1
        distances = cosine_to_distance(cosines)
        radii = left.radii[left_ids] + right.radii[right_ids]
        are_points = (ranges[1] - ranges[0] == 1) & (ranges[3] - ranges[2] == 1)
        is_match = np.where(
            are_points,
            cosines >= self.threshold,
            distances + radii <= self.reach - MARGIN,
        )
        if is_match.any():
            yield tuple(ranges[:, is_match])
        is_undecided = (
            ~is_match & ~are_points & (distances - radii <= self.reach + MARGIN)
        )
        for batch in self._children(
            level, left_ids[is_undecided], right_ids[is_undecided]
        ):
            yield from self._visit(*batch)

    def _children(
        self, level: int, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Expand node pairs into bounded batches of descendant pairs to visit, each with its level."""
        left = self.left.levels[level]
        right = self.right.levels[level]
        counts = left.children[left_ids] * right.children[right_ids]
        batch_size = max(1, _GATHERED_VALUES // self.left.vectors.shape[1])
        use_matrix = counts >= _MIN_PAIRS_FOR_MATRIX
        for i, j in zip(left_ids[use_matrix], right_ids[use_matrix], strict=True):
            depth, left_nodes, right_nodes = self._skip_loose(
                level + 1, left.below([i]), right.below([j])
            )
            yield from (
                (depth, *batch)
                for batch in _in_lots(
                    self._within_reach(depth, left_nodes, right_nodes), batch_size
                )
            )
        left_ids = left_ids[~use_matrix]
        right_ids = right_ids[~use_matrix]
        counts = counts[~use_matrix]
        self.pairs_examined += counts.sum()
        offsets = np.cumsum(counts) - counts
        for start in range(0, counts.sum(), batch_size):
            indices = np.arange(start, min(start + batch_size, counts.sum()))
            pair = np.searchsorted(offsets, indices, side="right") - 1
            row, column = np.divmod(
                indices - offsets[pair], right.children[right_ids[pair]]
            )
            yield level + 1, left.first_child[left_ids[pair]] + row, right.first_child[
                right_ids[pair]
            ] + column

    def _skip_loose(
        self, level: int, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Descend from two node ranges while the larger matrix product costs less than visiting the unpruned pairs."""
        left = self.left.levels[level]
        right = self.right.levels[level]
        if max(left.radii[left_ids].max(), right.radii[right_ids].max()) > self.reach:
            sample = left_ids[::_TRIAL_STEP]
            left_children = left.below(left_ids)
            right_children = right.below(right_ids)
            sample_visits = sum(
                np.minimum(
                    left.children[i] * right.children[j], _MIN_PAIRS_FOR_MATRIX
                ).sum()
                for i, j in self._within_reach(level, sample, right_ids)
            )
            extra_entries = len(left_children) * len(right_children) - len(
                left_ids
            ) * len(right_ids)
            if extra_entries < _FOLLOW_UP_COST * sample_visits * len(left_ids) / len(
                sample
            ):
                return self._skip_loose(level + 1, left_children, right_children)
        return level, left_ids, right_ids

    def _within_reach(
        self, level: int, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Prune node pairs in bulk with single-precision matrix products, allowing for worst-case rounding error.

        ``distance <= a + b`` is ``cosine + a * b + (a * a / 2 - 1) + b * b / 2 >= 0``: an inner product once each
        centre has three extra coordinates. The products are computed in square blocks that fit in the CPU cache.
        """
        left = self.left.levels[level]
        right = self.right.levels[level]
        self.pairs_examined += len(left_ids) * len(right_ids)
        tolerance = 32 * np.finfo(np.float32).eps * (self.left.vectors.shape[1] + 3)
        right_blocks = []
        for start in range(0, len(right_ids), _MATRIX_SIDE):
            right_nodes = right_ids[start : start + _MATRIX_SIDE]
            b = right.radii[right_nodes]
            columns = np.column_stack(
                [
                    self.right.units(right.starts[right_nodes]),
                    b,
                    np.ones_like(b),
                    b * b / 2,
                ]
            )
            right_blocks.append((right_nodes, columns.astype(np.float32)))
        for start in range(0, len(left_ids), _MATRIX_SIDE):
            left_nodes = left_ids[start : start + _MATRIX_SIDE]
            a = left.radii[left_nodes] + self.reach + MARGIN
            rows = np.column_stack(
                [
                    self.left.units(left.starts[left_nodes]),
                    a,
                    a * a / 2 - 1,
                    np.ones_like(a),
                ]
            )
            rows = rows.astype(np.float32)
            for right_nodes, columns in right_blocks:
                is_candidate = rows @ columns.T >= -tolerance
                has_candidate = is_candidate.any(axis=1)
                row, column = np.divmod(
                    np.flatnonzero(is_candidate[has_candidate]), len(right_nodes)
                )
                yield np.stack([left_nodes[has_candidate][row], right_nodes[column]])
