"""Logistic regression, fitted on a bounded sample and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ITERATIONS = 50
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log odds of label 1."""

    intercept: float
    slopes: Sequence[float]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Compute the log odds for each row of a feature matrix."""
        return self.intercept + features @ np.asarray(self.slopes)

    def log_odds_column(self, features: Column) -> Column:
        """Compute the log odds for an array column of features."""
        terms = F.zip_with(
            features,
            F.lit(np.asarray(self.slopes, float)),
            lambda x, weight: x * weight,
        )
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda acc, term: acc + term
        )

    def refit(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Fit by Newton's method, with L2 regularisation towards this model's coefficients.

        Returns this model unchanged unless both classes are present in ``labels``.
        """
        if len(set(labels)) < 2:
            return self
        design = np.column_stack([np.ones(len(labels)), features])
        prior = np.array([self.intercept, *self.slopes], float)

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
            return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

        weights = prior
        for _ in range(MAX_ITERATIONS):
            probs = np.exp(-np.logaddexp(0, -design @ weights))
            gradient = design.T @ (probs - labels) + penalty * (weights - prior)
            hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
                len(prior)
            )
            step = np.linalg.solve(hessian, gradient)
            current_loss = loss(weights)
            while (
                np.abs(step).max() > TOLERANCE and loss(weights - step) > current_loss
            ):
                step /= 2
            weights = weights - step
            if np.abs(step).max() <= TOLERANCE:
                break
        return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
