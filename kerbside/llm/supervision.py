"""Shared classifier utilities for label sampling and score calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 200


def held_out() -> Column:
    """Return whether a row is in the held-out evaluation split (25% of ids, selected by hash)."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def sample_labels(labels: DataFrame, label_column: str, max_rows: int) -> Measured:
    """Return ``(doc_id, label)`` for up to ``max_rows`` ids, sampled by a hash of the id.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    deduplicated = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(label_column).cast("int").alias("label")
        )
    )
    if deduplicated.rows <= max_rows:
        return deduplicated
    sample_key = pmod(xxhash64("doc_id"), deduplicated.rows)
    candidates = deduplicated.frame.where(sample_key < 2 * max_rows)
    return materialize(candidates.orderBy(sample_key, "doc_id").limit(max_rows))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> np.ndarray:
    """Fit a logistic regression and return its intercept and weights.

    L2 regularization keeps the coefficients near ``prior`` when there are few or no rows.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.array(prior, dtype=float)

    def loss(trial_weights: np.ndarray) -> float:
        margins = design @ trial_weights
        log_loss = np.logaddexp(0, margins).sum() - margins @ labels
        return log_loss + _RIDGE_PENALTY * np.square(trial_weights - prior).sum() / 2

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + _RIDGE_PENALTY * (weights - prior)
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
