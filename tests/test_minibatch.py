"""Mini-batch training against a plain computation over the same draws."""

import numpy as np
import pytest

from tessera.functions import uniform
from tessera.plans import minibatch
from tessera.session import read_table


def plain_round(name, x, y, w):
    """Summed loss and gradient of one model, row by row."""
    loss, gradient = 0.0, np.zeros(len(w))
    for xi, yi in zip(x, y):
        z = float(w @ xi)
        if name in ("regression", "ridge", "lasso"):
            loss, slope = loss + (z - yi) ** 2 / 2, z - yi
        elif name == "logistic":
            p = 1 / (1 + np.exp(-z))
            loss, slope = loss - np.log(p if yi else 1 - p), p - yi
        else:
            s = 1 if yi else -1
            loss, slope = loss + max(0, 1 - s * z), -s if s * z < 1 else 0
        gradient += slope * xi
    return loss, gradient


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rounds_follow_from_their_draws(spark, data_dir, folder):
    points = read_table(spark, f"{data_dir}/{folder}", "points")
    rows = minibatch.training_rows(points).toPandas()
    found = {(r.model, r.round): r for r in minibatch.train(points, rounds=4, fraction=0.2).collect()}
    assert len(found) == 20
    for t in (1, 2, 4):
        drawn = {r.point_id for r in points.where(uniform(42 + t, "point_id") < 0.2).select("point_id").collect()}
        for model in minibatch.models():
            known = rows[rows[model.response].notna()]
            batch = known[known.point_id.isin(drawn)]
            old = np.array(found[model.name, t - 1].weights) if t > 1 else np.ones(model.size)
            loss, gradient = plain_round(model.name, [np.array(x) for x in batch[model.data]], batch[model.response], old)
            penalty = {"ridge": old @ old, "svm": old @ old, "lasso": np.abs(old).sum()}.get(model.name, 0) if t > 1 else 0
            row, expected, eta = found[model.name, t], 0.2 * len(known), model.step / t ** 0.5
            assert row.batch_rows == len(batch)
            assert np.allclose(row.loss, loss / expected + penalty) and np.allclose(row.gradient, gradient / expected)
            stepped = old - eta * np.array(row.gradient)
            if model.name == "lasso":
                stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - eta, 0)
            elif model.name in ("ridge", "svm"):
                stepped = stepped / (1 + 2 * eta)
            assert np.allclose(row.weights, stepped)


def test_no_points(spark, data_dir):
    assert minibatch.train(read_table(spark, f"{data_dir}/sf0.001", "points").limit(0)).count() == 0
