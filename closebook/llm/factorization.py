"""A factorization machine (Rendle, ICDM 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closebook.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored as flat arrays of feature indices and values, with entry counts per row."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        positions = concat_ranges(
            counts_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return SparseRows(
            self.features[positions], self.values[positions], self.counts[row_indices]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss.

    `rank` is the number of latent factors per feature.
    """

    rank: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 1


def predict_probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Predict the probability of label 1 for each row.

    `parameters[0]` holds the linear weights and `parameters[1:]` holds the latent factors.
    """
    return _forward(parameters, rows)[0]


def fit(
    rows: SparseRows, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit parameters for `predict_probabilities`. Parameters of unseen features are zero."""
    rng = np.random.default_rng(config.seed)
    parameters = np.zeros((1 + config.rank, n_features), np.float32)
    seen_features = np.flatnonzero(np.bincount(rows.features, minlength=1))
    parameters[1:, seen_features] = rng.normal(
        0, 0.01, (config.rank, len(seen_features))
    )
    grad_sq_sum = np.full_like(parameters, 1e-3)

    for _ in range(config.steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=config.batch_size)
        batch = rows.take(batch_indices)
        features, local_indices = np.unique(batch.features, return_inverse=True)
        batch_params = parameters.take(features, axis=1)
        batch = SparseRows(local_indices, batch.values, batch.counts)
        gradient = (
            _gradient(batch_params, batch, labels[batch_indices])
            + config.penalty * batch_params
        )
        grad_sq_sum[:, features] += gradient**2
        parameters[:, features] -= (
            config.learning_rate * gradient / np.sqrt(grad_sq_sum[:, features])
        )
    return parameters


def _forward(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probabilities and the per-row weighted sum of each latent factor.

    The pairwise interaction term equals half the difference between the squared sums and the sum of
    squares, so it needs only one pass over a row's features per factor.
    """
    row_indices = counts_to_parent_indices(rows.counts)
    sums = np.zeros((len(parameters), len(rows.counts)))
    squares = np.zeros(len(row_indices))
    for i, weights in enumerate(parameters):
        terms = np.multiply(weights[rows.features], rows.values, dtype=np.float64)
        sums[i] = np.bincount(row_indices, terms, len(rows.counts))
        if i:
            squares += terms**2
    interactions = (
        (sums[1:] ** 2).sum(axis=0)
        - np.bincount(row_indices, squares, len(rows.counts))
    ) / 2
    return (1 + np.tanh((sums[0] + interactions) / 2)) / 2, sums[1:]


def _gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    probabilities, factor_sums = _forward(parameters, rows)
    row_indices = counts_to_parent_indices(rows.counts)
    linear_grads = ((probabilities - labels) / len(labels))[row_indices] * rows.values
    cross_terms = (
        factor_sum[row_indices] - factor[rows.features] * rows.values
        for factor_sum, factor in zip(factor_sums, parameters[1:])
    )
    return np.array(
        [
            np.bincount(rows.features, linear_grads * term)
            for term in (1.0, *cross_terms)
        ]
    )
