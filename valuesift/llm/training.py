"""Shared classifier utilities: bounded training samples and lightweight NumPy optimizers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, when

MAX_CLASSES = 1000


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def class_sizes(df: DataFrame, label: Column) -> dict:
    """Return the row count for each non-null label, sorted by label."""
    counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"a classifier can learn at most {MAX_CLASSES} labels")
    return dict(sorted(counts))


def in_balanced_sample(
    label: Column, hash_col: Column, class_counts: dict, max_rows: int
) -> Column:
    """Build a deterministic filter for about ``max_rows`` rows, as class-balanced as possible."""
    rate, remaining = lit(0.0), max_rows
    for i, (value, size) in enumerate(
        sorted(class_counts.items(), key=lambda pair: pair[1])
    ):
        quota = min(size, remaining / (len(class_counts) - i))
        rate = when(label == value, quota / size).otherwise(rate)
        remaining = remaining - quota
    return hash_to_unit_interval(hash_col) < rate


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows, ordered by all columns to be independent of partitioning."""
    return df.orderBy(*df.columns).limit(max_rows).toArrow().combine_chunks()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        """Apply one update to every parameter with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit targets in [0, 1] by Newton's method, with a ridge penalty on the weights.

        With no training rows, every predicted probability is 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
        ridge = np.append(np.full(features.shape[1], penalty), 0.01)

        def loss(candidate: np.ndarray) -> float:
            logits = design @ candidate
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + ridge @ candidate**2 / 2

        coefs = np.zeros(len(ridge))
        for _ in range(50):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (probs - targets) + ridge * coefs
            hessian = (design.T * probs * (1 - probs)) @ design + np.diag(ridge)
            step = np.linalg.solve(hessian, gradient)
            if step @ gradient < 1e-6:
                break
            coefs = min(
                (coefs - step / 4**n_backtracks for n_backtracks in range(4)), key=loss
            )
        return cls(coefs[:-1], float(coefs[-1]))
