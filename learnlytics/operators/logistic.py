"""Regularised logistic regression of withdrawal and scoring with it.

The objective is ``C * sum(log-loss) + 0.5 * |w|^2`` with a free intercept.
With a few dozen features, one distributed sum gives its gradient and its
Hessian, so Newton's method needs a handful of passes over the rows. The fitted
numbers are few (one per feature), so scoring is a generated column
expression, not a model transform.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_C = 0.001
DEFAULT_MAX_ITER = 1000
DEFAULT_THRESHOLD = 0.40


@dataclass(frozen=True)
class LogisticCoefficients:
    names: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    passes: int = 0

    def margin(self, column: str = "features") -> Column:
        expr = F.lit(self.intercept)
        for i, w in enumerate(self.weights):
            expr = expr + F.col(column)[i] * F.lit(w)
        return expr

    def probability(self, column: str = "features") -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(column)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(w)) for n, w in zip(self.names, self.weights)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")


def _newton_sums(matrix: DataFrame, features: str, label: str, weights: np.ndarray) -> np.ndarray:
    """Log-loss, its gradient and its Hessian over all rows, in one row of numbers.

    Each task sums up its own rows; what is shuffled and collected depends on
    the number of features only.
    """
    size = len(weights)

    def add_up(batches):
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, size - 1)
            x = np.hstack([x, np.ones((len(x), 1))])
            y, margin = batch.column("y").to_numpy(), x @ weights
            p = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
            total += np.concatenate([[(np.logaddexp(0.0, margin) - y * margin).sum()], x.T @ (p - y),
                                     ((x * (p * (1.0 - p))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "v"])

    sums = (matrix.select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"))
            .mapInArrow(add_up, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toArrow())
    out = np.zeros(1 + size + size * size)
    out[sums.column("i").to_numpy()] = sums.column("v").to_numpy()
    return out


def fit_logistic(matrix: DataFrame, names: list[str], c: float = DEFAULT_C,
                 max_iter: int = DEFAULT_MAX_ITER, features: str = "features",
                 label: str = "label", tol: float = 1e-10) -> LogisticCoefficients:
    """Fit the L2-regularised logistic regression on an array-of-doubles feature column.

    Newton's method: every pass over the rows gives the next coefficients, or
    half the step if the last one went too far. It ends when no coefficient
    moves by more than ``tol``, after ``max_iter`` passes at the latest.
    """
    size = len(names) + 1
    free = np.append(np.full(size - 1, 1.0), 0.0)
    weights, step, best, passes = np.zeros(size), np.zeros(size), np.inf, 0
    while passes < max_iter:
        passes += 1
        sums = _newton_sums(matrix, features, label, weights)
        if not sums[-1] and not sums[0]:
            raise ValueError("cannot fit a model on no rows")
        value = c * sums[0] + 0.5 * (free * weights ** 2).sum()
        if value > best + 1e-9 * abs(best):
            step = step / 2
            weights = weights - step
            continue
        best = value
        gradient = c * sums[1:size + 1] + free * weights
        hessian = c * sums[size + 1:].reshape(size, size) + np.diag(free)
        step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        weights = weights + step
        if np.abs(step).max() <= tol:
            break
    return LogisticCoefficients(tuple(names), tuple(float(w) for w in weights[:-1]), float(weights[-1]), passes)


def predict(df: DataFrame, coefficients: LogisticCoefficients,
            threshold: float | None = DEFAULT_THRESHOLD, features: str = "features") -> DataFrame:
    """Add probability and prediction (1 when probability >= threshold, equality included).

    Without a threshold the more probable class wins: 1 when the probability exceeds one half.
    """
    p = F.col("probability")
    chosen = p > 0.5 if threshold is None else p >= F.lit(threshold)
    return (df.withColumn("probability", coefficients.probability(features))
            .withColumn("prediction", chosen.cast("int")))
