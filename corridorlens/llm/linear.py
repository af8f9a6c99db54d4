"""Logistic regression on small dense samples, and the labelled samples it is fitted on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorlens.llm.common import in_sample

#: Of the labelled rows one in five (by crc32 of the id) is never learned from.
FOLDS = 5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, alike: np.ndarray | None = None, alike_weight: float = 0.0) -> np.ndarray:
    """Weights, the intercept last, by Newton's method.

    ``alike`` holds differences between the features of texts that should score
    the same; their squared score differences are penalised. With a single class
    in ``y``, or no rows, the weights say little beyond that class's share.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.eye(x.shape[1]) * ridge
    penalty[-1, -1] = 1e-3
    if alike is not None and len(alike):
        alike = np.column_stack([alike, np.zeros(len(alike))])
        penalty += alike_weight * alike.T @ alike
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def held_out(doc_id):
    """Whether a row is kept out of learning, for measuring."""
    return in_sample(doc_id, FOLDS, 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Documents with a 0/1 column ``y``: at most ``rows`` labelled ones, chosen by a hash of their ids.

    Labels that are null or contradict each other are left out. The sample of ids is small by
    its row limit and is sent to the documents; texts are not shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    single = known.groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("high")).where("y = high")
    chosen = single.select("doc_id", "y").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")


def in_order(sample: pd.DataFrame) -> pd.DataFrame:
    """The sample in an order of its own, so that reruns fit the same model."""
    return sample.sort_values(list(sample.columns[:2]), kind="stable").reset_index(drop=True)
