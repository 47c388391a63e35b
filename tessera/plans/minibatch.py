"""Mini-batch training of several linear models in the same passes over the data.

Every round draws its own random rows once, and all models take their step from that draw.
The drawn rows alone go to Arrow tasks, which multiply them with all weights at once and
return one row of sums; only those sums reach the driver, where the weights are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import uniform
from tessera.plans.ml import DIM, FEATURES, feature_rows, standardize
from tessera.session import read_table

Array = np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """How a model learns from rows with features ``x`` and response ``y``.

    ``slope`` and ``loss`` take the predictions ``w·x`` and the responses; a row's gradient is
    its slope times ``x``.  ``update`` takes the stepped weights and the step size, ``penalty``
    the weights.  Classifiers learn from points with a valid label only.
    """

    name: str
    data: str
    response: str
    step: float
    slope: Callable[[Array, Array], Array]
    loss: Callable[[Array, Array], Array]
    update: Callable[[Array, float], Array] = lambda w, eta: w
    penalty: Callable[[Array], float] = lambda w: 0.0

    @property
    def size(self) -> int:
        return DIM + (self.data == "with_intercept")


def _squared(z: Array, y: Array) -> Array:
    return 0.5 * (z - y) ** 2


def models(reg: float = 1.0) -> list[LinearModel]:
    """Linear regression, ridge, lasso, logistic regression and support-vector classifier."""
    shrink = lambda w, eta: w / (1 + 2 * eta * reg)
    squares = lambda w: reg * float(w @ w)
    sign = lambda y: 2 * y - 1
    return [
        LinearModel("regression", "with_intercept", "target", 0.01, np.subtract, _squared),
        LinearModel("ridge", "standardized", "centred", 1.0, np.subtract, _squared, shrink, squares),
        LinearModel("lasso", "standardized", "centred", 1.0, np.subtract, _squared,
                    lambda w, eta: np.sign(w) * np.maximum(np.abs(w) - eta * reg, 0), lambda w: reg * float(np.abs(w).sum())),
        LinearModel("logistic", "with_intercept", "label", 0.1, lambda z, y: 0.5 * (1 + np.tanh(z / 2)) - y,
                    lambda z, y: np.logaddexp(0, z) - y * z),
        LinearModel("svm", "with_intercept", "label", 1.0, lambda z, y: np.where(sign(y) * z < 1, -sign(y), 0.0),
                    lambda z, y: np.maximum(1 - sign(y) * z, 0), shrink, squares),
    ]


def training_rows(points: DataFrame) -> DataFrame:
    """Features of all points that have them, raw after a leading 1 and standardised, with
    the responses; ``label`` is null where it is neither 0 nor 1."""
    raw = feature_rows(points).select("point_id", "target", F.when(F.col("label").isin(0.0, 1.0), F.col("label")).alias("label"),
                                      F.array(F.lit(1.0), *FEATURES).alias("with_intercept"))
    scaled = standardize(points).select("point_id", F.col("y").alias("centred"), F.col("x").alias("standardized"))
    return raw.join(scaled, "point_id")


def _sums(batches: Iterator[pa.RecordBatch], learners: list[LinearModel], weights: list[Array]) -> Iterator[pa.RecordBatch]:
    """For each model the drawn rows, their loss and their gradient, in one list."""
    total = [np.zeros(model.size + 2) for model in learners]
    for batch in batches:
        for model, w, sums in zip(learners, weights, total):
            y = batch[model.response].to_numpy(zero_copy_only=False)
            x = batch[model.data].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), model.size)
            x, y = x[~np.isnan(y)], y[~np.isnan(y)]
            z = x @ w
            sums += np.concatenate([[len(y), model.loss(z, y).sum()], model.slope(z, y) @ x])
    yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(total)], pa.list_(pa.float64()))], ["sums"])


def train(points: DataFrame, learners: list[LinearModel] | None = None, rounds: int = 100, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Train all ``learners`` by mini-batches; one row for each model and round.

    Round ``t`` draws each row with probability ``fraction`` by a hash of ``seed + t`` and its
    id.  Losses and gradients are sums over the draw, divided by the rows expected in it; the
    loss is that of the weights before the step, with their penalty from the second round on.
    """
    learners = learners or models()
    rows = training_rows(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        everything, labelled = rows.agg(F.count("*"), F.count("label")).first()
        weights, history = [np.ones(model.size) for model in learners], []
        cuts = np.cumsum([model.size + 2 for model in learners])
        for t in range(1, rounds + 1 if everything else 1):
            drawn = rows.where(uniform(seed + t, "point_id") < fraction)
            parts = drawn.mapInArrow(partial(_sums, learners=learners, weights=weights), "sums array<double>")
            sums = np.array(parts.agg(*[F.sum(F.col("sums")[i]) for i in range(int(cuts[-1]))]).first(), float)
            for i, (model, (count, loss, *gradient)) in enumerate(zip(learners, np.split(sums, cuts[:-1]))):
                expected = fraction * (labelled if model.response == "label" else everything) or 1.0
                gradient, eta = np.array(gradient) / expected, model.step / math.sqrt(t)
                loss = loss / expected + (model.penalty(weights[i]) if t > 1 else 0.0)
                weights[i] = model.update(weights[i] - eta * gradient, eta)
                history.append((model.name, t, int(count), float(loss), gradient.tolist(), weights[i].tolist()))
    finally:
        rows.unpersist()
    return points.sparkSession.createDataFrame(
        history, "model string, round int, batch_rows bigint, loss double, gradient array<double>, weights array<double>")


def minibatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return train(read_table(spark, folder, "points"))
