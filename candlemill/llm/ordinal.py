"""Ordinal regression with a cumulative logit link (McCullagh, 1980), on sparse binary features.

An example's score is the sum of its feature weights. All grades share those weights and differ
only in their thresholds, which are ordered: ``P(grade >= g) = sigmoid(score - t[g - 1])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import sizes_to_offsets, offsets_to_row_indices, row_sums

# Stop fitting once an iteration reduces the penalized loss by less than this fraction.
_TOLERANCE = 2e-4
# Minimum number of zero-weight features considered per iteration, highest estimated gain first.
_NEW_FEATURES = 50
# Clip Newton steps to this size, beyond which the local curvature is unreliable.
_MAX_STEP = 1.0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the active features, their non-zero weights, and the ascending thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the score of each example in a ragged array of distinct features."""
        indices = pc.index_in(features, pa.array(self.features)).fill_null(
            len(self.features)
        )
        return row_sums(np.append(self.weights, 0.0)[indices.to_numpy()], offsets)


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
    l1: float,
) -> OrdinalModel:
    """Maximize the log-likelihood by coordinate descent, with an L1 penalty of strength ``l1``.

    One pseudo-example with no features is added per grade. This keeps the thresholds finite and
    distinct when a grade is missing. With no training examples, all grades are equally likely.
    """
    vocabulary, columns = np.unique(features, return_inverse=True)
    row_indices = offsets_to_row_indices(offsets)
    rows_by_column = row_indices[np.argsort(columns, kind="stable")]
    column_offsets = sizes_to_offsets(np.bincount(columns, minlength=len(vocabulary)))

    grades = np.append(grades, np.arange(n_grades))
    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    thresholds = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    weights = np.zeros(len(vocabulary))
    scores = np.zeros(len(grades))

    def compute_tail_probs(rows) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(grade >= g)`` and ``P(grade > g)`` for each example's observed grade ``g``."""
        score, grade = scores[rows], grades[rows]
        return _sigmoid(score - thresholds[grade]), _sigmoid(
            score - thresholds[grade + 1]
        )

    previous_loss = np.inf
    while True:
        p_at_least, p_above = compute_tail_probs(slice(None))
        loss = (
            l1 * np.abs(weights).sum()
            - np.log(np.maximum(p_at_least - p_above, 1e-300)).sum()
        )
        if previous_loss - loss <= _TOLERANCE * loss:
            return OrdinalModel(
                vocabulary[weights != 0], weights[weights != 0], thresholds[1:-1]
            )
        previous_loss = loss

        gradients, curvatures = (
            np.bincount(columns, values[row_indices], len(vocabulary))
            for values in _loss_derivatives(p_at_least, p_above)
        )
        gains = np.maximum(np.abs(gradients) - l1, 0) ** 2 / curvatures * (weights == 0)
        candidates = np.argsort(-gains, kind="stable")[
            : _NEW_FEATURES + np.count_nonzero(weights)
        ]
        for column in (*candidates[gains[candidates] > 0], *np.flatnonzero(weights)):
            rows = rows_by_column[column_offsets[column] : column_offsets[column + 1]]
            gradient, curvature = (
                values.sum() for values in _loss_derivatives(*compute_tail_probs(rows))
            )
            unpenalized = weights[column] - gradient / curvature
            soft_thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - l1 / curvature, 0
            )
            step = min(max(soft_thresholded - weights[column], -_MAX_STEP), _MAX_STEP)
            weights[column] += step
            scores[rows] += step
        thresholds[1:-1] += _threshold_steps(
            *compute_tail_probs(slice(None)), grades, thresholds
        )


def _loss_derivatives(
    p_at_least: np.ndarray, p_above: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each example's loss with respect to its score."""
    return (
        p_at_least + p_above - 1,
        p_at_least * (1 - p_at_least) + p_above * (1 - p_above) + 1e-9,
    )


def _threshold_steps(
    p_at_least: np.ndarray,
    p_above: np.ndarray,
    grades: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return Newton steps, clipped to a third of each adjacent gap to keep thresholds ordered."""
    likelihoods = np.maximum(p_at_least - p_above, 1e-12)
    lower_ratio = p_at_least * (1 - p_at_least) / likelihoods
    upper_ratio = p_above * (1 - p_above) / likelihoods

    def sum_by_threshold(
        lower_terms: np.ndarray, upper_terms: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(grades, lower_terms)[1:] + np.bincount(grades, upper_terms)[:-1]
        )

    curvatures = sum_by_threshold(
        lower_ratio * (lower_ratio + 2 * p_at_least - 1),
        upper_ratio * (upper_ratio + 1 - 2 * p_above),
    )
    max_steps = np.minimum(np.diff(thresholds) / 3, _MAX_STEP)
    return np.clip(
        -sum_by_threshold(lower_ratio, -upper_ratio) / np.maximum(curvatures, 1e-9),
        -max_steps[:-1],
        max_steps[1:],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
