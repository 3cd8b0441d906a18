"""A factorization machine (Rendle, ICDM 2010) for binary classification.

Each feature has a weight and a latent vector, and each pairwise interaction is the dot product of two such vectors.
The sum over all pairs takes linear time, since it equals half of (the square of the sum minus the sum of the squares).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BATCH_SIZE = 128
MIN_STEPS = 100
LEARNING_RATE = 0.03
WEIGHT_PENALTY, FACTOR_PENALTY = 1e-4, 3e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `size` rows. Entries may be in any order."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.size)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a single `bias`, per-feature `weights`, and latent vectors as the columns of `factors`."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, matrix: SparseMatrix) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._forward(matrix)[0]

    def gradients(self, matrix: SparseMatrix, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the L2-regularized mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(matrix)
        errors = (probabilities - labels) / matrix.size
        weighted_errors = errors[matrix.rows] * matrix.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(matrix.features, terms, len(self.weights))

        interaction_grads = np.array(
            [
                sum_by_feature(weighted_errors * factor_sum[matrix.rows])
                for factor_sum in factor_sums
            ]
        )
        factor_grads = (
            interaction_grads
            + (FACTOR_PENALTY - sum_by_feature(weighted_errors * matrix.values))
            * self.factors
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors) + WEIGHT_PENALTY * self.weights,
            factor_grads,
        ]

    def _forward(self, matrix: SparseMatrix) -> tuple[np.ndarray, np.ndarray]:
        features, values = matrix.features, matrix.values
        factor_sums = np.array(
            [matrix.row_sums(factor[features] * values) for factor in self.factors]
        )
        sum_of_squares = matrix.row_sums(
            np.square(self.factors).sum(axis=0)[features] * np.square(values)
        )
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        logits = (
            self.bias + matrix.row_sums(self.weights[features] * values) + interactions
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def fit_factorization_machine(
    get_batch: Callable[[np.ndarray], SparseMatrix],
    labels: np.ndarray,
    features: int,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorizationMachine:
    """Fit a factorization machine with Adam. `get_batch` returns the examples at the given indices.

    If either class is missing, training is skipped and the model predicts the smoothed class 1 rate for every row.
    """
    num_positives = labels.sum()
    bias = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
    if not 0 < num_positives < len(labels):
        return FactorizationMachine(
            bias, np.zeros(features), np.zeros((rank, features))
        )

    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        bias, np.zeros(features), rng.normal(0, 0.01, (rank, features))
    )
    parameters = model.bias, model.weights, model.factors
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    steps_per_epoch = -(-len(labels) // BATCH_SIZE)
    permutations = (
        rng.permutation(len(labels))
        for _ in range(max(epochs, -(-MIN_STEPS // steps_per_epoch)))
    )
    batches = [
        batch
        for permutation in permutations
        for batch in np.array_split(permutation, steps_per_epoch)
    ]
    for step, batch in enumerate(batches, 1):
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = model.gradients(get_batch(batch), labels[batch])
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return model
