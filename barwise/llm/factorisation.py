"""A second-order factorisation machine binary classifier (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product
of two latent vectors. The sum over all pairs is half of "the square of the sum minus the sum of the
squares", so the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barwise.llm.ragged import Ragged, ranges, run_offsets

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.01
# Initial AdaGrad accumulator value. Prevents a full-size update for a feature seen only once.
_INERTIA = 1.0
_DECAY = 0.05


class SparseRows(NamedTuple):
    """Sparse rows in CSR layout: per-row feature indices and a flat array of their values."""

    features: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        indices = ranges(self.features.offsets[rows], self.features.lengths[rows])
        features = indices.holding(self.features.values[indices.values])
        return SparseRows(features, self.values[indices.values])


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` row per feature: linear weight, then latent vector."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
    ) -> "FactorisationMachine":
        """Minimise log loss with AdaGrad for ``steps`` steps or one epoch, whichever is longer.

        Training is deterministic for a given input.
        """
        if not len(labels):
            return cls(np.zeros((n_features, 1 + rank), np.float32))
        rng = np.random.default_rng(0)
        model = cls(
            rng.normal(0, _INIT_SCALE, (n_features, 1 + rank)).astype(np.float32)
        )
        accumulator = np.full_like(model.parameters, _INERTIA)
        steps = max(steps, -(-len(labels) // _BATCH_ROWS))
        for batch in np.resize(rng.permutation(len(labels)), (steps, _BATCH_ROWS)):
            features, grads = model.gradient(rows.take(batch), labels[batch])
            grads += _DECAY * model.parameters[features]
            accumulator[features] += grads**2
            model.parameters[features] -= (
                _LEARNING_RATE * grads / np.sqrt(accumulator[features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and their gradients of the summed log loss."""
        probabilities, terms, sums = self._forward(rows)
        row_ids = rows.features.owners()
        grads = sums[row_ids] - terms
        grads[:, 0] = 1
        grads *= ((probabilities - labels)[row_ids] * rows.values).astype(grads.dtype)[
            :, None
        ]
        order = np.argsort(rows.features.values)
        offsets = run_offsets(rows.features.values[order])
        return (
            rows.features.values[order[offsets[:-1]]],
            Ragged(grads[order], offsets).reduce(),
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features.values, axis=0)
        terms *= rows.values[:, None]
        sums = rows.features.holding(terms).reduce()
        sum_sq = rows.features.holding(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        ).reduce()
        log_odds = (
            sums[:, 0].astype(np.float64)
            + ((sums[:, 1:] ** 2).sum(axis=1) - sum_sq) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, terms, sums
