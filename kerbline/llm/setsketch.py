"""SetSketch (Ertl, 2021): registers hold the minima of exponentially distributed hashes, quantized on a log scale."""

from dataclasses import dataclass

import numpy as np

from kerbline.llm.characters import GOLDEN, mix64

REGISTER = np.dtype("<u2")

_LIKELIHOOD_GRID = np.linspace(0, 1, 33)
_REFINEMENTS = 3


@dataclass(frozen=True)
class SetSketch:
    """Register ``i`` of a set is the largest ``floor(1 - log_base(h_i(element)))``, where ``h_i ~ Exp(rate)``.

    With the default base and rate, 16 bits suffice for sets of 1 to 10^18 elements, and the probability that two sets
    have the same value in a register is almost exactly their Jaccard similarity.
    """

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def of_sets(
        self, hashes: np.ndarray, set_ids: np.ndarray, num_sets: int
    ) -> np.ndarray:
        """Build one row of registers per set from the element hashes. An empty set gets all zeros.

        Each element draws ascending points with exponential spacings, each for a random register, and stops once it
        exceeds its set's largest minimum. A large set thus costs about one point per element, not one per register.
        """
        minima = np.full((num_sets, self.registers), np.inf)
        last_points, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            steps = (
                np.arange(num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64)[
                    :, None
                ]
                + 1
            )
            bits = mix64(hashes + steps * GOLDEN)
            spacings = -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
            points = last_points + np.cumsum(spacings, axis=0)
            register_indices = ((bits & 0xFFFFFFFF) * self.registers >> 32).view(
                np.int64
            ) + set_ids * self.registers
            np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
            is_active = points[-1] < minima.max(axis=1)[set_ids]
            hashes = hashes[is_active]
            set_ids = set_ids[is_active]
            last_points = points[-1][is_active]
            num_drawn = num_drawn + len(steps)
        levels = np.floor(
            1 - np.log(minima / (self.registers * self.rate)) / np.log(self.base)
        )
        return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)

    @staticmethod
    def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(first, second)

    def compare(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> "JointLikelihood":
        """Return the similarity likelihood between ``sketch`` and each of ``others``, given their set sizes."""
        greater = (sketch > others).sum(axis=1)
        smaller = (sketch < others).sum(axis=1)
        counts = np.stack([greater, smaller, self.registers - greater - smaller])
        return JointLikelihood(
            self.base, counts[..., None], (size / (size + other_sizes))[:, None]
        )


@dataclass(frozen=True)
class JointLikelihood:
    """Likelihood of each pair's Jaccard similarity, given its counts of greater, smaller and equal registers."""

    base: float
    counts: np.ndarray
    own_share: np.ndarray

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        own_share = self.own_share
        other_share = 1 - self.own_share
        exclusive_shares = np.stack(
            [own_share - other_share * similarity, other_share - own_share * similarity]
        )
        mismatch_probs = -np.log1p(-exclusive_shares * (1 - 1 / self.base)) / np.log(
            self.base
        )
        probs = np.concatenate(
            [mismatch_probs, 1 - mismatch_probs.sum(axis=0, keepdims=True)]
        )
        return (self.counts * np.log(probs.clip(1e-300))).sum(axis=0)

    @property
    def ceiling(self) -> np.ndarray:
        """Upper bound on the similarity, given the set sizes."""
        smaller_share = np.minimum(self.own_share, 1 - self.own_share)
        return smaller_share / (1 - smaller_share)

    def estimate(self, refinements: int = _REFINEMENTS) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity. The likelihood is unimodal, so grid refinement finds it."""
        low = np.zeros_like(self.own_share)
        high = self.ceiling
        for _ in range(refinements):
            grid = low + (high - low) * _LIKELIHOOD_GRID
            step = (high - low) * _LIKELIHOOD_GRID[1]
            best = np.take_along_axis(
                grid, self.log_at(grid).argmax(axis=1, keepdims=True), axis=1
            )
            low = np.maximum(low, best - step)
            high = np.minimum(high, best + step)
        return best[:, 0]

    def could_reach(self, threshold: float, sigmas: float) -> np.ndarray:
        """Return False for pairs where the sizes or a likelihood-ratio test rule out a similarity of ``threshold``."""
        best = self.estimate(refinements=1)[:, None]
        peak, at_threshold = self.log_at(
            np.hstack([best, np.maximum(best, threshold)])
        ).T
        return (self.ceiling[:, 0] >= threshold - 1e-9) & (
            2 * (peak - at_threshold) <= sigmas**2
        )
