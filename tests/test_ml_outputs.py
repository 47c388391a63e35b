"""Side outputs of the learning jobs, and scores and clusters against NumPy."""

import numpy as np
import pytest

from tessera.plans import ml
from tessera.session import read_table


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "points").persist()


@pytest.fixture(scope="module")
def known(points):
    """Ids, features and responses of the points with eight features."""
    rows = sorted((r for r in points.collect() if r.features is not None and len(r.features) == 8), key=lambda r: r.point_id)
    return [r.point_id for r in rows], np.array([r.features for r in rows], float), np.array([r.target for r in rows], float)


def test_points_left_out_are_reported(spark, points, scratch):
    assert ml.report_invalid_labels(points, f"{scratch}/out") is points
    reported = {(r.point_id, r.label) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert reported and reported == {(r.point_id, r.label) for r in points.collect() if r.label not in (0.0, 1.0)}


def test_error_is_stored_beside_predictions(spark, scratch):
    rows = [(1, 1, 3.0, 4.0), (1, 2, 1.0, 1.0), (2, 1, None, 5.0), (2, 2, 2.0, None), (3, 1, 5.0, 2.0)]
    predictions = spark.createDataFrame(rows, "user_id long, product_id long, prediction double, actual double")
    assert ml.store_predictions(predictions, scratch).count() == 5
    assert spark.read.parquet(f"{scratch}/error").first().rmse == pytest.approx((10 / 3) ** 0.5)


def test_standardized_points(points, known):
    ids, x, y = known
    found = {r.point_id: r for r in ml.standardize(points).collect()}
    assert sorted(found) == ids
    assert np.allclose([found[i].x for i in ids], (x - x.mean(0)) / x.std(0))
    assert np.allclose([found[i].y for i in ids], y - y.mean())


def test_scores_of_three_models(spark, points, known):
    ids, x, _ = known
    weights = {name: np.random.default_rng(seed).normal(size=9) for seed, name in enumerate(("regression", "logistic", "svm"))}
    tables = [spark.createDataFrame([(n, float(v)) for n, v in zip(["intercept", *(f"w{i}" for i in range(8))], w)], "name string, value double")
              for w in weights.values()]
    found = {r.point_id: r for r in ml.linear_predict(points, *tables).collect()}
    z = {name: w[0] + x @ w[1:] for name, w in weights.items()}
    assert np.allclose([found[i].regression for i in ids], z["regression"])
    assert [found[i].logistic_class for i in ids] == (z["logistic"] >= 0).astype(int).tolist()
    assert [found[i].svm_class for i in ids] == (z["svm"] >= 0).astype(int).tolist()


def test_clusters_are_the_nearest_centres(points, known):
    ids, x, _ = known
    centres = ml.kmeans(points)
    c = np.array([r.centre for r in centres.orderBy("centre_index").collect()])
    distances = ((x[:, None] - c[None]) ** 2).sum(-1)
    found = {r.point_id: r for r in ml.kmeans_assign(points, centres).collect()}
    assert [found[i].cluster for i in ids] == distances.argmin(1).tolist()
    assert np.allclose([found[i].distance for i in ids], distances.min(1))
    assert centres.first().cost == pytest.approx(distances.min(1).sum())


def test_the_best_run_costs_no_more_than_any_other(points):
    best = ml.kmeans_best_of(points, runs=3).first()
    costs = []
    for run in range(3):
        # Starting points of a run are those whose ids leave its number as the remainder.
        rows = ml.feature_rows(points, finite=True)
        starts = ml._first_points(rows, 5, ml.F.pmod("point_id", ml.F.lit(3)) == run)
        costs.append(ml._kmeans_summary(rows, ml._lloyd(rows, [starts], 20, 1e-4)[0])[1])
    assert best.cost == pytest.approx(min(costs)) and best.run == int(np.argmin(costs))
