"""Linear models on sparse features, fitted on a bounded set of examples."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from arealis.llm.kernels.arrays import group_sums, owners, run_bounds

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200

# Returns the loss and its gradient at a given point.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def indicators(
        cls, row_idx: np.ndarray, col_idx: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a binary matrix with a 1 at each given coordinate, ignoring duplicates."""
        cells = np.sort(row_idx.astype(np.int64) << 32 | col_idx.astype(np.int64))
        cells = cells[run_bounds(cells)[:-1]]
        return cls(
            cells & 0xFFFFFFFF,
            np.ones(len(cells)),
            np.searchsorted(cells, np.arange(n_rows + 1) << 32),
        )

    def normalised(self) -> SparseRows:
        """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
        norms = np.sqrt(group_sums(self.values**2, self.bounds))
        return self._replace(
            values=self.values
            / np.repeat(np.where(norms, norms, 1), np.diff(self.bounds))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        return group_sums(
            (weights.take(self.columns, axis=0).T * self.values).T, self.bounds
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_logistic(
    rows: SparseRows, labels: np.ndarray, n_columns: int, n_classes: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised multinomial logistic regression. Return ``(n_columns, n_classes)`` weights and the biases."""
    targets = np.eye(n_classes)[labels]

    def log_loss(logits: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(logits)
        return -(targets * log_probs).sum(), np.exp(log_probs) - targets

    return _fit_linear_model(rows, log_loss, n_columns, n_classes, penalty)


def fit_one_vs_rest(
    rows: SparseRows, targets: np.ndarray, n_columns: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised multi-label logistic regression. ``targets`` has a 0 or 1 for each row and class."""

    def log_loss(logits: np.ndarray) -> tuple[float, np.ndarray]:
        return (np.logaddexp(0, logits) - targets * logits).sum(), logistic(
            logits
        ) - targets

    return _fit_linear_model(rows, log_loss, n_columns, targets.shape[1], penalty)


def _fit_linear_model(
    rows: SparseRows,
    loss_fn: LossFunction,
    n_columns: int,
    n_classes: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    active_columns, columns = np.unique(rows.columns, return_inverse=True)
    rows, order = rows._replace(columns=columns), np.argsort(columns, kind="stable")
    transposed = SparseRows(
        owners(rows.bounds)[order], rows.values[order], run_bounds(columns[order])
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = loss_fn(rows.dot(params[:-1]) + params[-1])
        gradient = (
            np.vstack([transposed.dot(residuals), residuals.sum(axis=0)])
            + penalty * params
        )
        return loss + penalty / 2 * (params**2).sum(), gradient

    solution = _minimise_lbfgs(
        objective, np.zeros((len(active_columns) + 1, n_classes))
    )
    weights = np.zeros((n_columns, n_classes))
    weights[active_columns] = solution[:-1]
    return weights, solution[-1]


def _minimise_lbfgs(objective: LossFunction, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append((step * direction).sum() / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = direction * history[-1][2] / (history[-1][1] ** 2).sum()
        for step, grad_diff, curvature in history:
            direction = (
                direction
                + (alphas.pop() - (grad_diff * direction).sum() / curvature) * step
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient * direction
        ).sum():
            direction = direction / 2
        grad_diff = trial[1] - gradient
        if (curvature := (direction * grad_diff).sum()) <= 0:
            break
        history.append((direction, grad_diff, curvature))
        params, (loss, gradient) = params + direction, trial
    else:
        logger.warning(
            "logistic regression has not converged after %d steps", MAX_ITERATIONS
        )
    return params


def fit_linear_svm(
    rows: SparseRows,
    signs: np.ndarray,
    n_columns: int,
    cost: float,
    epochs: int = 50,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al. 2008). Return the weights and bias.

    Each step solves exactly for one example's dual variable, clipped to ``[0, cost]``. The bias is the weight of a
    constant feature. Training stops once all projected gradients are below ``tolerance`` in magnitude.
    """
    examples = [
        (rows.columns[start:end], rows.values[start:end])
        for start, end in pairwise(rows.bounds.tolist())
    ]
    curvatures = (group_sums(rows.values**2, rows.bounds) + 1).tolist()
    signs = signs.tolist()
    weights = np.zeros(n_columns)
    bias = 0.0
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(signs)).tolist():
            columns, values = examples[i]
            gradient = signs[i] * (float(weights.take(columns) @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[columns] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    else:
        logger.warning(
            "dual coordinate descent has not converged after %d epochs", epochs
        )
    return weights, bias
