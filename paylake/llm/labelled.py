"""Labelled rows for training, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row in this many is never learnt from.
HOLD_OUT = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id's text; NULL ids are held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(True))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """One 0/1 ``label`` per document that may be learnt from: the most frequent one, 1 on a tie."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    return usable.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0, rounds: int = 25):
    """Coefficients, the intercept last, by Newton's method; ``y`` may be probabilities."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - penalty * beta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta
