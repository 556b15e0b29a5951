"""Bounded samples of labelled texts, and the calibration of scores, for models trained on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pa.Table:
    """At most `max_rows` labelled documents with text, lang and y (0 or 1), in an arbitrary fixed order.

    The rows with the smallest hashes of doc_id are taken, so the sample is the same in every run.
    Its bound also bounds what is broadcast and collected. Rows without a label are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("_id"), "_id", "y")
        .limit(max_rows)
    )
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    sample = docs.join(F.broadcast(chosen), docs.doc_id == F.col("_id")).select(
        "_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), "y"
    )
    rows = sample.toArrow()
    order = np.lexsort((np.arange(len(rows)), rows["_id"].to_numpy()))
    order = order[np.random.default_rng(0).permutation(len(order))]
    return rows.take(order).select(["text", "lang", "y"]).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    chunked = table[name].combine_chunks()
    return chunked if isinstance(chunked, pa.Array) else pa.concat_arrays(chunked.chunks)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_platt(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities, by Newton steps with smoothed targets."""
    positive = y.sum()
    goal = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    x = np.stack([scores, np.ones(len(y))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ fit)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3
        step = np.linalg.solve(hessian, x.T @ (p - goal) + 1e-3 * (fit - [1.0, 0.0]))
        fit = fit - np.clip(step, -2, 2)
    return float(fit[0]), float(fit[1])


class Adam:
    """Adam steps on arrays that are updated in place."""

    def __init__(self, params: list[np.ndarray], rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, (m, v) in zip(self.params, gradients, self.moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)
