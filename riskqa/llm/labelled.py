"""Bounded labelled samples for training text classifiers, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskqa.llm.batches import saved


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to the fold that training never sees, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``rows`` labelled documents of each class, chosen by a hash of the id: ``text``, ``label``, ``weight``, ``half``.

    ``weight`` is how many labelled rows one sampled row stands for; ``half`` splits the sample in two at random.
    Rows without text, id or label are left out. At most ``2 * rows`` ids are broadcast.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    counts = dict(known.groupBy(label).count().collect())
    chosen = None
    for value in (0, 1):
        own = known.filter(F.col(label) == value).select(F.col(doc_id).alias("id")).orderBy(F.xxhash64("id"), "id").limit(rows)
        own = own.distinct().withColumns({"label": F.lit(value), "weight": F.lit(max(1.0, counts.get(value, 0) / rows))})
        chosen = own if chosen is None else chosen.union(own)
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null").join(F.broadcast(chosen), "id")
    return saved(found.withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).cast("int")).drop("id"))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a weighted logistic regression on the columns of ``x``, the intercept last.

    A small ridge keeps them finite where the classes are separable or one is absent.
    """
    x = np.column_stack([x, np.ones(len(y))])
    b = np.zeros(x.shape[1])
    weight = weight / weight.mean() if len(weight) else weight
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * b
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(b)), slope)
        b += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, b))


def probability(coefficients: tuple[float, ...], *x: float) -> float:
    z = coefficients[-1] + sum(c * v for c, v in zip(coefficients, x, strict=False))
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
