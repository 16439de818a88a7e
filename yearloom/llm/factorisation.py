"""A factorisation machine (Rendle, 2010) for binary classification on sparse rows.

Each feature has a weight and a short latent factor vector, and pairwise interactions are dot products of these
vectors. The sum over all pairs equals half the difference between the squared sum and the sum of squares, so
scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from yearloom.llm.batches import lengths_to_offsets, get_parent_indices, reduce_lists

_BATCH_ROWS = 128
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.999


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        offsets = lengths_to_offsets(lengths)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], lengths
        )
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = get_parent_indices(rows.offsets)
        entry_grads = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights))

        all_pair_grads = np.stack(
            [
                sum_by_feature(entry_grads * column[row_indices])
                for column in factor_sums.T
            ],
            axis=1,
        )
        self_pair_grads = (
            sum_by_feature(entry_grads * rows.values)[:, None] * self.factors
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            all_pair_grads - self_pair_grads,
        ]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's positive-class probability and the sum of its scaled factors."""
        scaled = self.factors[rows.features] * rows.values[:, None]
        factor_sums = reduce_lists(np.add, rows.offsets, scaled)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            self.bias
            + reduce_lists(np.add, rows.offsets, unary_terms)
            + np.einsum("ij,ij->i", factor_sums, factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    steps: int,
    learning_rate: float,
    seed: int,
) -> FactorisationMachine:
    """Minimise log loss with per-feature L2 penalties, using mini-batch Adam with linear learning rate decay.

    With no training rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = len(penalties)
    if not len(labels):
        return FactorisationMachine(
            np.zeros(1), np.zeros(n_features), np.zeros((n_features, rank))
        )
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    parameters = [
        np.log([prior_odds]),
        np.zeros(n_features),
        rng.normal(0, 0.01, (n_features, rank)),
    ]
    model = FactorisationMachine(*parameters)
    decays = [0, penalties, penalties[:, None]]
    means, variances = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _VARIANCE_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        gradients = model.gradients(rows.take(batch), labels[batch])
        for parameter, gradient, decay, mean, variance in zip(
            parameters, gradients, decays, means, variances
        ):
            gradient = gradient + decay * parameter
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
            parameter -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return model
