"""A support vector machine over n-gram indicators scaled by naive Bayes log-count ratios (NBSVM).

The features are from Wang and Manning, "Baselines and Bigrams" (2012), the solver from Hsieh et
al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008), and the calibration
from Platt, "Probabilistic Outputs for Support Vector Machines" (1999).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

FEATURE_BITS = 21
# Additive smoothing: the pseudocount given to every feature in each class.
SMOOTHING = 1.0
# The SVM's C parameter: the weight of the hinge loss relative to the L2 penalty.
COST = 1.0
TOLERANCE = 0.01
MAX_EPOCHS = 50
CALIBRATION_FOLDS = 4


class Example(NamedTuple):
    """The sparse feature vector of one text: distinct feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the decision function value of each example."""
        return (
            np.array([self.weights[indices] @ values for indices, values in examples])
            + self.bias
        )

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return each example's probability of label 1. Requires a model calibrated by ``fit``."""
        return _logistic(self.margins(examples).astype(np.float64))

    @classmethod
    def fit(cls, examples: Sequence[Example], labels: np.ndarray) -> Self:
        """Fit to boolean ``labels`` and calibrate the margins to log odds on held-out folds.

        With fewer than two classes, the model always predicts the smoothed positive rate.
        """
        if labels.all() or not labels.any():
            odds = (labels.sum() + 1) / ((~labels).sum() + 1)
            return cls(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(odds)))
        model = fit_svm(examples, labels)
        margins = model.margins(examples)
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            test_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
                folds != fold
            )
            if labels[train_idx].any() and not labels[train_idx].all():
                fold_model = fit_svm(
                    [examples[i] for i in train_idx], labels[train_idx]
                )
                margins[test_idx] = fold_model.margins([examples[i] for i in test_idx])
        slope, intercept = _calibrate(margins, labels).tolist()
        return cls(slope * model.weights, slope * model.bias + intercept)


def log_count_ratios(examples: Sequence[Example], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative examples."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for example, label in zip(examples, labels):
        counts[int(label), example.features] += 1
    seen = counts.any(axis=0)
    frequencies = counts[:, seen] + SMOOTHING
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_svm(examples: Sequence[Example], labels: np.ndarray) -> LinearModel:
    """Fit an SVM on features scaled by log-count ratios, and fold the scaling into its weights."""
    ratios = log_count_ratios(examples, labels)
    scaled = [
        Example(indices, values * ratios[indices]) for indices, values in examples
    ]
    weights, bias = dual_coordinate_descent(scaled, np.where(labels, 1.0, -1.0))
    return LinearModel(weights * ratios, bias)


def dual_coordinate_descent(
    examples: Sequence[Example], signs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared norm plus ``COST`` * hinge loss.

    Each step optimises one example's dual variable, clipped to between 0 and ``COST``.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), sign, dual = examples[i], float(signs[i]), duals[i]
            gradient = sign * (float(weights[indices] @ values) + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0.0), COST)
            if step := (duals[i] - dual) * sign:
                weights[indices] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < TOLERANCE:
            break
    return weights, bias


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to smoothed labels using Newton's method."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)).sum()

    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(inputs @ coefs)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefs = min([coefs + step / 2**halvings for halvings in range(8)], key=loss)
    return coefs
