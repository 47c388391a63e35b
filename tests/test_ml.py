"""Models against direct NumPy replays of the same recursions, fixtures with known
answers, and acceptance thresholds."""

import math

import numpy as np
import pytest

from tessera.plans import ml


def _points(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/points.parquet")


def _arrays(points, classifier=False):
    rows = [r for r in points.collect() if r["features"] is not None and len(r["features"]) == 8]
    if classifier:
        rows = [r for r in rows if r["label"] in (0.0, 1.0)]
    x = np.array([r["features"] for r in rows], dtype=float)
    return x, np.array([r["target"] for r in rows]), np.array([r["label"] for r in rows])


def _coefs(df):
    return {r["name"]: r["value"] for r in df.collect()}


def _close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_linear_regression_replays_gradient_descent(spark, data_dir):
    x, y, _ = _arrays(_points(spark, data_dir))
    xi = np.hstack([np.ones((len(x), 1)), x])
    w = np.ones(9)
    for t in range(1, 101):
        w = w - (0.01 / math.sqrt(t)) * (xi.T @ (xi @ w - y)) / len(y)
    got = _coefs(ml.linear_regression(_points(spark, data_dir))[0])
    assert _close(got["intercept"], w[0]) and all(_close(got[f"w{i}"], w[i + 1]) for i in range(8))


@pytest.mark.parametrize("kind", ["ridge", "lasso"])
def test_regularized_models_replay_on_standardized_data(spark, data_dir, kind):
    x, y, _ = _arrays(_points(spark, data_dir))
    m, s = x.mean(0), x.std(0)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    yc = y - y.mean()
    w = np.ones(8)
    for t in range(1, 101):
        eta = 1.0 / math.sqrt(t)
        w = w - eta * (z.T @ (z @ w - yc)) / len(y)
        w = w / (1 + 2 * eta) if kind == "ridge" else np.sign(w) * np.maximum(0, np.abs(w) - eta)
    raw = np.where(s > 0, w / np.where(s > 0, s, 1), 0.0)
    intercept = y.mean() - raw @ m
    got = _coefs(getattr(ml, kind)(_points(spark, data_dir)))
    assert _close(got["intercept"], intercept) and all(_close(got[f"w{i}"], raw[i]) for i in range(8))


def test_logistic_and_svm_replay_and_refuse_bad_labels(spark, data_dir):
    pts = _points(spark, data_dir)
    x, _, lab = _arrays(pts, classifier=True)
    xi = np.hstack([np.ones((len(x), 1)), x])
    w = np.ones(9)
    for t in range(1, 101):
        w = w - (0.1 / math.sqrt(t)) * (xi.T @ (1 / (1 + np.exp(-(xi @ w))) - lab)) / len(lab)
    got = _coefs(ml.logistic(pts, on_invalid="drop"))
    assert all(_close(got[f"w{i}"], w[i + 1]) for i in range(8))
    s = 2 * lab - 1
    v = np.ones(9)
    for t in range(1, 101):
        eta = 1.0 / math.sqrt(t)
        g = -(xi * s[:, None])[(s * (xi @ v)) < 1].sum(0) / len(lab)
        v = (v - eta * g) / (1 + 2 * eta)
    got = _coefs(ml.svm(pts, on_invalid="drop"))
    assert _close(got["intercept"], v[0]) and all(_close(got[f"w{i}"], v[i + 1]) for i in range(8))
    if ml.invalid_labels(ml.feature_rows(pts)).count():
        with pytest.raises(ml.InvalidLabels):
            ml.logistic(pts)


def test_kmeans_fixtures(spark):
    def pts(vecs):
        return spark.createDataFrame([(i, 0.0, 0.0, [float(c) for c in v] + [0.0] * 5) for i, v in enumerate(vecs)],
                                     "point_id bigint, label double, target double, features array<double>")
    one = pts([(1, 2, 6), (1, 3, 0), (1, 4, 6)])
    rows = ml.kmeans(one, k=1).collect()
    assert [round(c, 9) for c in rows[0]["centre"][:3]] == [1.0, 3.0, 4.0]
    five = pts([(1, 2, 6), (1, 3, 0), (1, 4, 6), (1, 0, 1), (1, 1, 1)])
    got = sorted(tuple(r["centre"][:3]) for r in ml.kmeans(five, k=5).collect())
    assert got == sorted([(1, 2, 6), (1, 3, 0), (1, 4, 6), (1, 0, 1), (1, 1, 1)])


def test_kmeans_matches_numpy_lloyd(spark, data_dir):
    pts = _points(spark, data_dir)
    rows = sorted([r for r in pts.collect() if r["features"] is not None and len(r["features"]) == 8],
                  key=lambda r: r["point_id"])
    x = np.array([r["features"] for r in rows])
    c = x[:5].copy()
    for _ in range(20):
        a = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[a == k].mean(0) if (a == k).any() else c[k] for k in range(5)])
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= 1e-4:
            break
    got = {r["centre_index"]: r["centre"] for r in ml.kmeans(pts).collect()}
    assert np.allclose(np.array([got[k] for k in range(5)]), c, atol=1e-9)


def test_als_fits_better_than_the_mean(spark, data_dir):
    ratings = spark.read.parquet(f"{data_dir}/sf0.001/ratings.parquet")
    users, products = ml.als(ratings, iters=10)
    rated = ratings.where("rating is not null")
    pred = ml.als_predict(rated, users, products)
    rows = rated.join(pred.select("user_id", "product_id", "prediction"), ["user_id", "product_id"]).collect()
    r = np.array([x["rating"] for x in rows])
    p = np.array([x["prediction"] for x in rows])
    assert math.sqrt(((p - r) ** 2).mean()) <= 0.8 * r.std()


def _dense_implicit_rmse(rows, rank=3, lam=0.01, iters=10):
    """Implicit-feedback ALS on a dense matrix, from random starting factors."""
    users = sorted({r[0] for r in rows})
    prods = sorted({r[1] for r in rows})
    ui, pi = {u: i for i, u in enumerate(users)}, {p: i for i, p in enumerate(prods)}
    conf, pref = np.ones((len(users), len(prods))), np.zeros((len(users), len(prods)))
    for u, p, r in rows:
        conf[ui[u], pi[p]] += r
        pref[ui[u], pi[p]] = 1.0
    x = np.random.default_rng(0).random((len(users), rank))

    def solve(f, c, pm):
        g = f.T @ f
        return np.array([np.linalg.solve(g + (f.T * (c[i] - 1)) @ f + lam * np.eye(rank), (f.T * c[i]) @ pm[i])
                         for i in range(c.shape[0])])

    for _ in range(iters):
        y = solve(x, conf.T, pref.T)
        x = solve(y, conf, pref)
    return math.sqrt((((x @ y.T) - 1) ** 2)[pref == 1].mean())


def test_implicit_als_matches_dense_model(spark, data_dir):
    ratings = spark.read.parquet(f"{data_dir}/sf0.001/ratings.parquet")
    rated = ratings.where("rating is not null")
    summed = rated.groupBy("user_id", "product_id").sum("rating").collect()
    iu, ip = ml.als(ratings, iters=10, implicit=True)
    pairs = ml.als_predict(rated, iu, ip).collect()
    rmse = math.sqrt(np.mean([(x["prediction"] - 1.0) ** 2 for x in pairs]))
    assert abs(rmse - _dense_implicit_rmse([tuple(r) for r in summed])) <= 0.02


def test_mini_batch_rounds_use_seeded_samples(spark, data_dir):
    pts = _points(spark, data_dir)
    a = _coefs(ml.logistic(pts, iters=5, on_invalid="drop", fraction=0.5))
    b = _coefs(ml.logistic(pts, iters=5, on_invalid="drop", fraction=0.5))
    full = _coefs(ml.logistic(pts, iters=5, on_invalid="drop"))
    assert a == b and a != full


def test_factor_lines_are_kept_apart_by_kind(spark, scratch):
    users = spark.createDataFrame([(1, [0.5, 2.0])], "id long, factors array<double>")
    products = spark.createDataFrame([(1, [1.0, -3.0])], "id long, factors array<double>")
    ml.write_factor_lines(ml.factor_table(users, products), f"{scratch}/factors")
    read = {kind: [r[0] for r in spark.read.text(f"{scratch}/factors/kind={kind}").collect()] for kind in ("user", "product")}
    assert read == {"user": ["1,0.5 2.0"], "product": ["1,1.0 -3.0"]}
