"""Splitting labelled documents and turning raw measures into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planilla.llm.storage import small

#: Labelled rows on which the probabilities of a measure are fitted, at most.
CALIBRATION_ROWS = 40_000


def remainder(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def first_by_hash(count: int, wanted: int) -> int:
    """A limit for 64-bit hashes, below which about twice ``wanted`` of ``count`` rows fall.

    Taking the rows below it first leaves the smallest ``wanted`` hashes the same,
    while no task hands over more than its share of them.
    """
    return min(2**63 - 1, -(2**63) + 2 * wanted * 2**64 // max(count, 1))


def labels_of(labels: DataFrame, name: str) -> DataFrame:
    """One ``label`` (0 or 1) per document; of several the highest counts."""
    return labels.where(F.col(name).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(name)).cast("int").alias("label"))


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled rows; the labels are broadcast if their number allows."""
    return rows.join(small(labels), "doc_id")


def fitted(rows: DataFrame, measures: list[str]) -> list[float]:
    """A logistic curve's constant and weights, for ``measures`` against ``label``.

    Fitted on up to CALIBRATION_ROWS rows in an order by hash. Without rows of
    both labels the constant alone follows their share.
    """
    place = F.xxhash64("doc_id")
    sample = (
        rows.where(place <= first_by_hash(rows.count(), CALIBRATION_ROWS))
        .orderBy(place).limit(CALIBRATION_ROWS).select("label", *measures).toPandas())
    label = sample["label"].to_numpy(float)
    x = np.column_stack([np.ones(len(sample)), *[sample[m].to_numpy(float) for m in measures]])
    share = (label.sum() + 0.5) / (len(label) + 1)
    start = np.r_[np.log(share / (1 - share)), np.zeros(len(measures))]
    if len(np.unique(label)) < 2:
        return start.tolist()
    middle, scale = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0) + 1e-9
    x[:, 1:] = (x[:, 1:] - middle) / scale
    weights = start
    for _ in range(50):  # Newton's method; the small penalty keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - 1e-2 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    own = weights[1:] / scale
    return [float(weights[0] - own @ middle), *own.tolist()]


def probability(weights: list[float], measures: list[str]) -> Column:
    """The fitted curve's value, 0 to 1."""
    total = F.lit(weights[0])
    for weight, measure in zip(weights[1:], measures, strict=True):
        total = total + F.lit(weight) * F.col(measure)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))
