"""A linear-chain conditional random field (CRF) with binary tags, vectorised over a batch of sequences.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus ``coupling`` for each pair
of adjacent positive tokens. With binary tags, the coupling and the bias are as expressive as a full transition matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

L2_PENALTY = 0.05
TRAINING_STEPS = 80

_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated token sequences with sparse features: token ``tokens[i]`` has feature index ``features[i]``."""

    bounds: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF defined by feature weights, a bias per positive token and a coupling between adjacent positive tokens."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        sequences: SequenceBatch,
        tags: np.ndarray,
        counts: np.ndarray,
        n_features: int,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised likelihood of the tags with Rprop, weighting sequences by ``counts``."""
        token_counts = np.repeat(counts, np.diff(sequences.bounds))
        pair_tags = tags & np.roll(tags, 1) & _has_predecessor(sequences.bounds)
        penalties = np.r_[np.full(n_features, L2_PENALTY), 0, 1]
        params = np.r_[
            np.zeros(n_features),
            np.log((token_counts @ tags + 1e-9) / (token_counts.sum() + 1)),
            0,
        ]
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(TRAINING_STEPS):
            token_probs, pair_probs = cls(params[:-2], *params[-2:]).marginals(
                sequences
            )
            errors = token_counts * (tags - token_probs)
            feature_grads = np.bincount(
                sequences.features, errors[sequences.tokens], n_features
            )
            signs = np.sign(
                np.r_[
                    feature_grads, errors.sum(), token_counts @ (pair_tags - pair_probs)
                ]
                - penalties * params
            )
            sign_products = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_products > 0, sign_products < 0], [1.2, 0.5], 1),
                1,
            )
            prev_signs = np.where(sign_products < 0, 0, signs)
            params = params + prev_signs * step_sizes
        return cls(params[:-2], *params[-2:])

    def marginals(self, sequences: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute marginal probabilities with the forward-backward algorithm.

        Returns the probability that each token is positive, and that both it and its predecessor are.
        """
        scores = self.bias + np.bincount(
            sequences.tokens, self.weights[sequences.features], sequences.bounds[-1]
        )
        odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transitions = np.where(
            _has_predecessor(sequences.bounds), np.exp(self.coupling), 1.0
        )
        forward = _forward_odds(odds, transitions)
        backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
        product = forward * backward
        prev_forward = np.roll(forward, 1)
        joint = transitions * prev_forward * backward
        return product / (product + odds), joint / (
            1 + prev_forward + backward + joint
        ) * _has_predecessor(sequences.bounds)


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Evaluate the forward recursion ``x[t] = odds[t] * (transitions[t] * x[t-1] + 1) / (x[t-1] + 1)``."""
    return _scan_mobius_maps(odds * transitions, odds, np.ones(len(odds)))


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` for every ``t``, starting from 0.

    Möbius maps are closed under composition, so a prefix scan replaces the per-token loop with O(log n) array steps.
    """
    values = b.copy()
    if len(values) > 1:
        (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _scan_mobius_maps(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (
            c[2::2] * values[1:-1:2] + 1
        )
    return values
