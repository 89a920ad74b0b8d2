"""Calibrate raw scores into probabilities, so that thresholds are comparable across corpora."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exp, lit

BINS_PER_UNIT = 32
L2_PENALTY = 1e-3
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A logistic model over one or more scores."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, scores: Sequence[Column]) -> Column:
        logit = sum(
            (slope * score for slope, score in zip(self.slopes, scores)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))


def fit_platt_scaling(
    examples: DataFrame, scores: Sequence[Column], is_positive: Column
) -> Calibration:
    """Fit Platt scaling on all examples, which must be held out from the scoring model's training data.

    Examples are counted in bins of width 1/``BINS_PER_UNIT``, so the size of the collected histogram is bounded by the
    range of the scores. With no examples, the calibration always predicts 0.5.
    """
    bin_columns = [
        F.round(score * BINS_PER_UNIT).alias(f"score_{i}")
        for i, score in enumerate(scores)
    ]
    bin_counts = examples.groupBy(*bin_columns).agg(
        count_if(is_positive), count_if(~is_positive)
    )
    histogram = np.array(sorted(bin_counts.collect()), float).reshape(
        -1, len(scores) + 2
    )
    features = np.column_stack(
        [np.ones(len(histogram)), histogram[:, :-2] / BINS_PER_UNIT]
    )
    positives = histogram[:, -2]
    negatives = histogram[:, -1]
    # Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable.
    successes = positives * (positives.sum() + 1) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    intercept, *slopes = _fit_logistic(
        features, successes, positives + negatives
    ).tolist()
    return Calibration(intercept, tuple(slopes))


def _fit_logistic(
    features: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            trials * probs * (1 - probs)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (trials * probs - successes) + L2_PENALTY * weights
        )
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) <= TOLERANCE * (1 + prev_loss):
            return weights
