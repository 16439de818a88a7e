"""Interpolated n-gram smoothing (Jelinek and Mercer, 1980) and estimation of its weights.

A token's probability is a weighted sum of a uniform estimate and, for each order, its n-gram count divided by the
context count. The weights depend on the token's *bucket*: the highest order with an observed context, and the log2
of that context's count. Rare contexts therefore receive less weight than common ones.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MAX_ORDER = 4

_FREQUENCY_CLASSES = 64
# For fitting, estimates are quantised to half-bit steps, which leaves few enough distinct events to count them all.
_LEVELS_PER_HALVING, _LEVEL_BITS = 2, 8
_MOST_PASSES, _SETTLED = 2000, 1e-9


class NgramCounts(NamedTuple):
    """Counts of the n-gram ending at each token and of its context, with one row per order and one column per token."""

    counts: np.ndarray
    contexts: np.ndarray

    def estimates(self) -> np.ndarray:
        return self.counts / np.maximum(self.contexts, 1)

    def buckets(self) -> np.ndarray:
        orders = np.count_nonzero(self.contexts, axis=0)
        frequencies = np.take_along_axis(self.contexts, orders[None] - 1, axis=0)[0]
        return orders * _FREQUENCY_CLASSES + np.where(
            orders > 1, np.frexp(frequencies)[1], 0
        )


def uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights split equally across the uniform estimate and the bucket's available orders."""
    order_mask = np.tri(order + 1).repeat(_FREQUENCY_CLASSES, axis=0)
    return order_mask / order_mask.sum(axis=1, keepdims=True)


def interpolate_probabilities(
    evidence: NgramCounts, uniform_prob: float, weights: np.ndarray
) -> np.ndarray:
    buckets = evidence.buckets()
    return sum(
        column[buckets] * estimate
        for column, estimate in zip(weights.T, [uniform_prob, *evidence.estimates()])
    )


def count_events(
    held_out: Iterable[NgramCounts], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, bit-packed quantised estimates and count of each distinct held-out event."""
    events, counts = np.unique(
        np.concatenate([*map(_encode_events, held_out)]), return_counts=True
    )
    return *np.divmod(events, 1 << _LEVEL_BITS * order), counts


def _encode_events(evidence: NgramCounts) -> np.ndarray:
    events = evidence.buckets()
    for estimate in evidence.estimates():
        surprisal = -np.log2(estimate, where=estimate > 0, out=np.zeros(len(estimate)))
        events = events << _LEVEL_BITS | (
            np.rint(surprisal * _LEVELS_PER_HALVING).astype(np.int64) + (estimate > 0)
        )
    return events


def fit_weights(
    bucket: int, events: np.ndarray, counts: np.ndarray, uniform_prob: float, order: int
) -> np.ndarray:
    """Fit one bucket's weights to maximise held-out likelihood, using expectation-maximisation.

    Add-one smoothing of the expected counts keeps the weight of every available estimate above zero.
    """
    levels = events[:, None] >> _LEVEL_BITS * np.arange(order)[::-1] & (
        (1 << _LEVEL_BITS) - 1
    )
    estimates = np.insert(
        np.exp2((1 - levels) / _LEVELS_PER_HALVING) * (levels > 0),
        0,
        uniform_prob,
        axis=1,
    )
    weights = uniform_weights(order)[bucket]
    for _ in range(_MOST_PASSES):
        expected_counts = weights * (counts / (estimates @ weights) @ estimates) + (
            weights > 0
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _SETTLED:
            break
    return weights
