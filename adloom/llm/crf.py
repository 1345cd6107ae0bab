"""Inference and training for a binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a transition
weight for each adjacent positive pair. In all functions ``features`` has shape (templates, tokens),
and ``is_start`` marks the first token of each sequence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 50.0
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with one weight per hashed feature, plus bias and transition weights shared by all tokens."""

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(token is positive) and P(token and its predecessor are both positive)."""
        scores = self.bias + self.weights[features].sum(axis=0, dtype=np.float64)
        odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        coupling = np.exp(self.transition)
        forward_odds = odds * _forward_messages(odds, is_start, coupling)
        marginal_odds = (
            forward_odds
            * _forward_messages(odds[::-1], np.roll(is_start, -1)[::-1], coupling)[::-1]
        )
        unary = marginal_odds / (1 + marginal_odds)
        prev_odds = coupling * np.roll(forward_odds, 1) * ~is_start
        return unary, unary * prev_odds / (1 + prev_odds)


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each token's forward message: the factor by which earlier tokens in its sequence scale its odds.

    The forward recursion is vectorized over all tokens and repeated wherever the previous message
    changed. Influence decays along a sequence, so it converges to full precision in a few iterations.
    """
    has_prev = np.append(~is_start, False)
    messages = np.ones_like(odds)
    pending = np.flatnonzero(has_prev)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + coupling * prev_odds) / (1 + prev_odds)
        changed = np.abs(updated - messages[pending]) > _TOLERANCE * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[has_prev[pending]]
    return messages


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    sample_weight: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of ``tags``.

    Each sequence is weighted by the ``sample_weight`` of its tokens.
    """
    active_features, feature_indices = np.unique(features, return_inverse=True)
    positive_pairs = tags & np.roll(tags, 1) & ~is_start
    initial_params = np.zeros(len(active_features) + 2)
    initial_params[-2] = np.log(
        (sample_weight @ tags + _TOLERANCE) / (sample_weight.sum() + 1)
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        unary, pairwise = LinearChainCRF(params[:-2], *params[-2:]).marginals(
            feature_indices, is_start
        )
        errors = sample_weight * (unary - tags)
        feature_grad = sum(
            np.bincount(row, errors, len(active_features)) for row in feature_indices
        )
        return np.append(
            feature_grad, [errors.sum(), sample_weight @ (pairwise - positive_pairs)]
        ) + l2_penalty * (params - initial_params)

    fitted_params = minimize_rprop(gradient, initial_params)
    weights = np.zeros(n_features, np.float32)
    weights[active_features] = fitted_params[:-2]
    return LinearChainCRF(weights, *fitted_params[-2:])


def minimize_rprop(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """Minimize with resilient propagation (Rprop), whose per-parameter step sizes suit skewed feature frequencies."""
    params = initial_params.copy()
    step_sizes = np.full_like(initial_params, 0.1)
    prev_sign = np.zeros_like(initial_params)
    for _ in range(steps):
        grad_sign = np.sign(gradient(params))
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        params -= step_sizes * prev_sign
    return params
