"""Sparse logistic regression with a logit pairing penalty."""

from typing import NamedTuple

import numpy as np

# L1 and L2 regularisation strengths, relative to the loss of a single example.
_LASSO, _RIDGE = 0.3, 0.01
# The fit has converged when no weight violates its optimality (KKT) condition by more than this.
_TOLERANCE = 0.01


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def summing(
        cls, row: np.ndarray, column: np.ndarray, value: np.ndarray | None = None
    ):
        """Build a matrix by summing duplicate entries. Values default to one."""
        cells, inverse = np.unique(
            row.astype(np.int64) << 32 | column, return_inverse=True
        )
        sums = np.bincount(inverse, value, len(cells))
        return cls(
            cells[sums != 0] >> 32, cells[sums != 0] & 0xFFFFFFFF, sums[sums != 0]
        )

    def minus(self, other: "Sparse") -> "Sparse":
        """Return the element-wise difference `self - other`."""
        negated = other._replace(value=-other.value)
        return self.summing(*map(np.concatenate, zip(self, negated)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: Sparse,
    labels: np.ndarray,
    pair_diffs: Sparse,
    n_features: int,
    pair_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model by coordinate descent and return its weights and bias.

    Minimises the regularised log loss plus `pair_penalty / 2 * ||pair_diffs @ weights||^2`. Steps
    are clipped to [-1, 1], so with feature values up to 1 no logit moves by more than 1, the
    curvature can't double within a step, and every Newton step lowers the convex objective.
    """
    n_examples = len(labels)
    intercept = Sparse(
        np.arange(n_examples), np.full(n_examples, n_features), np.ones(n_examples)
    )
    stacked = zip(
        examples, intercept, pair_diffs._replace(row=pair_diffs.row + n_examples)
    )
    row, column, value = map(np.concatenate, stacked)
    column_order = np.argsort(column, kind="stable")
    row, column, value = row[column_order], column[column_order], value[column_order]
    offsets = np.searchsorted(column, np.arange(n_features + 2))

    logits = np.zeros(row.max(initial=-1) + 1)
    targets = np.pad(labels, (0, len(logits) - n_examples))
    weights = np.zeros(n_features + 1)
    l1_penalty = np.append(np.full(n_features, _LASSO), 0)

    def compute_derivatives(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_example = rows < n_examples
        probs = sigmoid(logits[rows])
        logit_grads = np.where(
            is_example, probs - targets[rows], pair_penalty * logits[rows]
        )
        return logit_grads, np.where(is_example, probs * (1 - probs), pair_penalty)

    def find_unconverged_features() -> np.ndarray:
        logit_grads, _ = compute_derivatives(np.arange(len(logits)))
        gradient = (
            np.bincount(column, value * logit_grads[row], len(weights))
            + _RIDGE * weights
        )
        violation = np.abs(gradient + l1_penalty * np.sign(weights)) - l1_penalty * (
            weights == 0
        )
        return np.argsort(-violation, kind="stable")[: np.sum(violation > _TOLERANCE)]

    while len(features := find_unconverged_features()):
        for feature in features:
            rows, values = (
                arr[offsets[feature] : offsets[feature + 1]] for arr in (row, value)
            )
            logit_grads, curvatures = compute_derivatives(rows)
            curvature = np.sum(curvatures * values**2) + _RIDGE
            unthresholded = weights[feature] * (curvature - _RIDGE) - np.sum(
                logit_grads * values
            )
            new_weight = (
                np.sign(unthresholded)
                * max(abs(unthresholded) - l1_penalty[feature], 0)
                / curvature
            )
            step = min(max(new_weight - weights[feature], -1), 1)
            weights[feature] += step
            logits[rows] += step * values
    return weights[:-1], float(weights[-1])
