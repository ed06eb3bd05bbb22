"""A second-order factorization machine for binary classification (Rendle 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs is half of (square of the sum minus sum of the squares), which takes time linear in the
number of features.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chainlake.llm import ragged

# Train for at least MIN_EPOCHS epochs. Small datasets get extra epochs to reach MIN_STEPS steps.
MIN_EPOCHS = 3
MIN_STEPS = 600
BATCH_SIZE = 48
LEARNING_RATE = 0.15
REGULARIZATION = 0.002


class SparseRows(NamedTuple):
    """Examples in compressed sparse row (CSR) format. Every row must have at least one feature."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ragged.spread(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            ragged.lengths_to_bounds(lengths),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2


@dataclass
class FactorizationMachine:
    """A binary classifier. Each row of `parameters` is a feature's linear weight followed by its latent vector."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, examples: SparseRows, labels: np.ndarray, feature_count: int, rank: int
    ) -> "FactorizationMachine":
        """Minimize log loss with Adagrad. If either class is absent, the model predicts the smoothed positive rate."""
        positive_count = int(labels.sum())
        bias = np.log((positive_count + 1) / (len(labels) - positive_count + 1))
        model = cls(float(bias), np.zeros((feature_count, 1 + rank), np.float32))
        if 0 < positive_count < len(labels):
            rng = np.random.default_rng(0)
            model.parameters[:, 1:] = rng.normal(0, 0.01, (feature_count, rank))
            squared_grad_sums = np.ones_like(model.parameters)
            for step, indices in enumerate(_shuffled_batches(len(labels), rng)):
                features, gradients, bias_gradient = model._gradients(
                    examples.take(indices), labels[indices]
                )
                squared_grad_sums[features] += gradients**2
                model.parameters[features] -= (
                    LEARNING_RATE * gradients / np.sqrt(squared_grad_sums[features])
                )
                model.bias -= LEARNING_RATE * bias_gradient / np.sqrt(BATCH_SIZE + step)
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.bounds[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
        )
        return (
            sigmoid(
                self.bias
                + sums[:, 0]
                + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
            ),
            terms,
            sums,
        )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the batch's distinct features, the gradient of the summed loss for each, and the bias gradient."""
        predictions, terms, sums = self._forward(rows)
        errors = (predictions - labels).astype(np.float32)
        row_indices = ragged.row_numbers(rows.bounds)
        entry_gradients = sums[row_indices] - terms
        entry_gradients[:, 0] = 1
        entry_gradients *= (errors[row_indices] * rows.values)[:, None]
        order = np.argsort(rows.features, kind="stable")
        features, starts = np.unique(rows.features[order], return_index=True)
        gradients = (
            np.add.reduceat(entry_gradients[order], starts)
            + REGULARIZATION * self.parameters[features]
        )
        return features, gradients, float(errors.sum())


def _shuffled_batches(example_count: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return mini-batches of row indices covering a whole number of epochs, reshuffled each epoch."""
    epochs = max(MIN_EPOCHS, math.ceil(MIN_STEPS * BATCH_SIZE / example_count))
    indices = np.concatenate([rng.permutation(example_count) for _ in range(epochs)])
    return np.array_split(indices, math.ceil(len(indices) / BATCH_SIZE))
