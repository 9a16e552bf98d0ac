"""Learning from labelled documents: the sample, held-out rows and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import clean_text, id_remainder


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label (0 and 1) as (text, label),
    those with the smallest hash of their id. Held-out rows, where crc32 of the id
    as text is divisible by 5, and rows without a label are never among them."""
    marked = labels.where(id_remainder("doc_id") != 0).where(F.col(label).isin(0, 1))
    marked = marked.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [marked.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    texts = docs.select("doc_id", clean_text().alias("text"))
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "label")


def logistic(features: np.ndarray, labels: np.ndarray, share: float | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression by Newton's method.

    ``share`` is the share of label 1 among all rows, where the sample's differs.
    With one class only, the weights give that class's smoothed share.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    ones = labels.mean() if len(labels) else 0.5
    share = ones if share is None else share
    weight = np.where(labels == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9))
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge * max(1, len(labels)) ** 0.5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.clip(np.linalg.solve(curve, slope), -5, 5)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -50, 50)))
