"""A linear-chain conditional random field with two tags, outside and inside (Lafferty, McCallum and Pereira, 2001).

A tag sequence's score is the sum of its inside tokens' emissions, plus the transition weight ``bond`` for each
inside-to-inside transition. With two tags, this is as expressive as a full transition matrix. Sequences are
concatenated into one array, and ``is_continuation`` marks tokens that follow another in the same sequence.
"""

from dataclasses import dataclass

import numpy as np

from kerbline.llm.fitting import minimise

_MAX_LOG_ODDS = 60


def _forward_odds(
    gain: np.ndarray, offset: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Evaluate the recurrence ``odds = (gain * odds + offset) / (damping * odds + 1)``, starting from 0.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a sequential loop.
    """
    odds = offset.copy()
    if len(odds) > 1:
        a = gain[:-1:2]
        b = offset[:-1:2]
        c = damping[:-1:2]
        next_a = gain[1::2]
        next_b = offset[1::2]
        next_c = damping[1::2]
        scale = 1 / (next_c * b + 1)
        composed = next_a * a + next_b * c, next_a * b + next_b, next_c * a + c
        odds[1::2] = _forward_odds(*(coefficient * scale for coefficient in composed))
        odds[2::2] = (gain[2::2] * odds[1:-1:2] + offset[2::2]) / (
            damping[2::2] * odds[1:-1:2] + 1
        )
    return odds


class Posterior:
    """The tag posterior, computed by the forward-backward algorithm on the odds of inside versus outside."""

    def __init__(self, emissions: np.ndarray, is_continuation: np.ndarray, bond: float):
        self._own = np.exp(
            emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64
        )
        self._continues = is_continuation
        self._bond = np.exp(np.clip(bond, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transitions = np.where(is_continuation, self._bond, 1.0)
        ones = np.ones(len(emissions))
        self._forward = _forward_odds(self._own * transitions, self._own, ones)
        self._backward = _forward_odds(
            (self._own * np.roll(transitions, -1))[::-1], self._own[::-1], ones
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of the inside tag."""
        odds_product = self._forward * self._backward
        return odds_product / (odds_product + self._own)

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()

    def expected_bonds(self) -> float:
        forward = self._forward[:-1]
        backward = self._backward[1:]
        joint_odds = self._bond * forward * backward
        return (joint_odds / (1 + forward + backward + joint_odds)) @ self._continues[
            1:
        ]


@dataclass(frozen=True)
class CrfWeights:
    """The ``weights`` of the ``features`` seen in training; ``bias`` is added to every token's emission score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float


def fit_crf(
    features: np.ndarray,
    is_continuation: np.ndarray,
    is_inside: np.ndarray,
    penalty: float,
    steps: int,
) -> CrfWeights:
    """Maximise the conditional likelihood with an L2 ``penalty``. ``features`` has one column of ids per token."""
    feature_ids, counts = np.unique(features, return_counts=True)
    id_to_index = np.zeros(feature_ids[-1] + 1, np.int32)
    id_to_index[feature_ids] = np.arange(len(feature_ids))
    feature_indices = id_to_index[features]
    n_transitions = (is_inside[1:] & is_inside[:-1] & is_continuation[1:]).sum()
    # Optimise rescaled weights, because frequent features would otherwise force tiny steps.
    inside_counts = np.bincount(
        feature_indices[:, is_inside].ravel(), minlength=len(feature_ids)
    )
    scales = (
        1 + np.append(inside_counts + counts / 100, [is_inside.sum(), n_transitions])
    ) ** -0.25

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        emissions = sum(weights.take(row) for row in feature_indices) + weights[-2]
        posterior = Posterior(emissions, is_continuation, weights[-1])
        residuals = posterior.marginals() - is_inside
        gradient = sum(
            np.bincount(row, residuals, len(weights)) for row in feature_indices
        )
        gradient[-2:] = residuals.sum(), posterior.expected_bonds() - n_transitions
        gold = (
            emissions[is_inside].clip(max=_MAX_LOG_ODDS).sum()
            + min(weights[-1], _MAX_LOG_ODDS) * n_transitions
        )
        loss = posterior.log_partition() - gold + penalty * weights @ weights / 2
        return loss, (gradient + penalty * weights) * scales

    initial_params = np.zeros(len(scales))
    initial_params[-2] = (
        np.log((is_inside.sum() + 1) / (len(is_inside) + 1)) / scales[-2]
    )
    *weights, bias, transition_weight = (
        minimise(objective, initial_params, steps, tolerance=1e-3) * scales
    ).tolist()
    return CrfWeights(
        feature_ids, np.array(weights, np.float32), bias, transition_weight
    )
