"""Machine learning on the labeled points and ratings tables.

Only model parameters (a few dozen numbers) ever reach the driver:

* Least-squares models (linear regression, ridge, lasso) need only the Gram
  matrix ``XᵀX``, ``Xᵀy`` and ``yᵀy`` of the (standardised) data - one
  distributed aggregation - after which the full-batch gradient recursion is
  replayed exactly on those d×d statistics.
* Logistic regression and the SVM run one aggregation per round over the cached
  training set, with the weights inlined as literals.
* k-means computes every centre's coordinate sums and sizes in one global
  aggregation per Lloyd round (several runs share the same pass).
* ALS keeps the ratings in blocks, sends one side's factors to the blocks that
  rate them, and solves the other side's normal equations there with NumPy.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import uniform
from tessera.operators.blocks import block_numbers, block_of, exchange, in_blocks
from tessera.operators.iterate import checkpointed
from tessera.operators.shards import write_shards
from tessera.session import read_table, scratch_path

DIM = 8
FEATURES = [f"f{i}" for i in range(DIM)]


class InvalidLabels(ValueError):
    """Raised when a classifier is asked to train on labels other than 0 and 1."""


# ----------------------------------------------------------------- inputs

def feature_rows(points: DataFrame, finite: bool = False) -> DataFrame:
    """Points with exactly ``DIM`` features, flattened to columns ``f0..f7``."""
    rows = points.where(F.col("features").isNotNull() & (F.size("features") == DIM))
    out = rows.select("point_id", "label", "target", *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURES)])
    if finite:
        ok = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in FEATURES]
        cond = ok[0]
        for o in ok[1:]:
            cond = cond & o
        out = out.where(cond)
    return out


def invalid_labels(points: DataFrame) -> DataFrame:
    """Points whose label is neither 0 nor 1 (null counts as invalid)."""
    return points.where(~F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))).select("point_id", "label")


def report_invalid_labels(points: DataFrame, path: str) -> DataFrame:
    """Store the points that a classifier can't learn from, and return the points."""
    invalid_labels(points).write.mode("overwrite").parquet(path)
    return points


def classifier_rows(points: DataFrame, on_invalid: str = "raise") -> DataFrame:
    """Training rows of a 0/1 classifier.

    With ``on_invalid="raise"`` training is refused when any row with valid
    features carries another label; with ``"drop"`` such rows are left out.
    """
    rows = feature_rows(points)
    if on_invalid == "raise" and not invalid_labels(rows).isEmpty():
        raise InvalidLabels("labels outside {0, 1}; see the label validation report")
    return rows.where(F.col("label").isin(0.0, 1.0))


def _dot(w, cols: list[str]) -> Column:
    expr = F.lit(float(w[0]))
    for wi, c in zip(w[1:], cols):
        expr = expr + F.lit(float(wi)) * F.col(c)
    return expr


# ----------------------------------------------------------------- statistics

def feature_stats(points: DataFrame) -> DataFrame:
    rows = feature_rows(points)
    aggs = [F.count("*").alias("n"), F.avg("target").alias("label_mean")]
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"m_{c}").alias("mean"),
                                 F.col(f"s_{c}").alias("sd")) for i, c in enumerate(FEATURES)])
    return stats.select(F.inline(entries), "label_mean", "n")


def _moments(rows: DataFrame) -> dict:
    aggs = [F.count("*").alias("n"), F.avg("target").alias("mt")]
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = rows.agg(*aggs).head().asDict()
    return {"n": r["n"], "mt": r["mt"], "m": [r[f"m_{c}"] for c in FEATURES], "s": [r[f"s_{c}"] for c in FEATURES]}


def _standardized_cols(mom: dict) -> list[Column]:
    cols = []
    for c, m, s in zip(FEATURES, mom["m"], mom["s"]):
        cols.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(f"x_{c}"))
    return cols


def standardize(points: DataFrame) -> DataFrame:
    """Centred target and z-scored features (0 for a constant feature)."""
    rows = feature_rows(points)
    mom = _moments(rows)
    z = _standardized_cols(mom)
    return rows.select("point_id", (F.col("target") - F.lit(mom["mt"])).alias("y"), F.array(*z).alias("x"))


# ----------------------------------------------------------------- least squares

def _gram(df: DataFrame, xcols: list[str], ycol: str) -> tuple[np.ndarray, np.ndarray, float, int]:
    """(XᵀX, Xᵀy, yᵀy, n) in one aggregation."""
    d = len(xcols)
    aggs = [F.count("*").alias("n"), F.sum(F.col(ycol) * F.col(ycol)).alias("yy")]
    for i in range(d):
        aggs.append(F.sum(F.col(xcols[i]) * F.col(ycol)).alias(f"b{i}"))
        for j in range(i, d):
            aggs.append(F.sum(F.col(xcols[i]) * F.col(xcols[j])).alias(f"g{i}_{j}"))
    r = df.agg(*aggs).head().asDict()
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"]
    b = np.array([r[f"b{i}"] for i in range(d)])
    return g, b, r["yy"], r["n"]


def _gd_least_squares(g, b, yy, n, w0, step, iters, update):
    """Replay ``w ← U(w − η_t·(Gw − b)/n)`` with ``η_t = step/√t``; returns (w, loss history)."""
    w = np.array(w0, dtype=float)
    history = []
    for t in range(1, iters + 1):
        eta = step / math.sqrt(t)
        grad = (g @ w - b) / n
        w = update(w - eta * grad, eta)
        history.append(float(0.5 * (w @ g @ w - 2 * w @ b + yy) / n))
    return w, history


def _coefficient_rows(spark: SparkSession, names: list[str], values, loss: float) -> DataFrame:
    return spark.createDataFrame([(nm, float(v), float(loss)) for nm, v in zip(names, values)],
                                 "name string, value double, loss double")


def _raw_loss(rows: DataFrame, intercept: float, w) -> float:
    pred = _dot([intercept, *w], FEATURES)
    return rows.agg(F.avg(F.lit(0.5) * F.pow(pred - F.col("target"), 2))).head()[0]


def linear_regression(points: DataFrame, step: float = 0.01, iters: int = 100) -> tuple[DataFrame, list[float]]:
    """Full-batch gradient descent on ``(w·x − y)x`` with an intercept, weights from 1."""
    rows = feature_rows(points).withColumn("one", F.lit(1.0))
    g, b, yy, n = _gram(rows, ["one", *FEATURES], "target")
    w, history = _gd_least_squares(g, b, yy, n, np.ones(DIM + 1), step, iters, lambda v, eta: v)
    loss = _raw_loss(rows, w[0], w[1:])
    return _coefficient_rows(points.sparkSession, ["intercept", *[f"w{i}" for i in range(DIM)]], w, loss), history


def _regularized(points: DataFrame, update, step: float, iters: int) -> DataFrame:
    rows = feature_rows(points)
    mom = _moments(rows)
    std = rows.select((F.col("target") - F.lit(mom["mt"])).alias("y"), *_standardized_cols(mom))
    xcols = [f"x_{c}" for c in FEATURES]
    g, b, yy, n = _gram(std, xcols, "y")
    w, _history = _gd_least_squares(g, b, yy, n, np.ones(DIM), step, iters, update)
    raw = [wi / s if s else 0.0 for wi, s in zip(w, mom["s"])]
    intercept = mom["mt"] - sum(r * m for r, m in zip(raw, mom["m"]))
    loss = _raw_loss(rows, intercept, raw)
    return _coefficient_rows(points.sparkSession, ["intercept", *[f"w{i}" for i in range(DIM)]],
                             [intercept, *raw], loss)


def ridge(points: DataFrame, reg: float = 1.0, step: float = 1.0, iters: int = 100) -> DataFrame:
    """L2 on standardised data: ``w ← (w − η_t g)/(1 + 2η_tλ)``; raw-unit weights."""
    return _regularized(points, lambda v, eta: v / (1.0 + 2.0 * eta * reg), step, iters)


def lasso(points: DataFrame, reg: float = 1.0, step: float = 1.0, iters: int = 100) -> DataFrame:
    """L1 on standardised data: soft-threshold by ``η_tλ`` after each step."""
    return _regularized(points, lambda v, eta: np.sign(v) * np.maximum(0.0, np.abs(v) - eta * reg), step, iters)


# ----------------------------------------------------------------- classifiers

def _per_round_gd(rows: DataFrame, row_grad, update, w0, step: float, iters: int,
                  fraction: float = 1.0) -> np.ndarray:
    """Gradient descent with one aggregation per round over the cached rows.

    With ``fraction < 1`` round ``t`` uses the rows whose hash draw with seed
    ``42 + t`` falls below ``fraction`` and divides the summed gradient by
    ``n·fraction`` (mini-batch SGD); with 1 it is full-batch descent.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    w = np.array(w0, dtype=float)
    xs = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    try:
        for t in range(1, iters + 1):
            coef = row_grad(w)
            if fraction < 1.0:
                coef = F.when(uniform(42 + t, "point_id") < F.lit(fraction), coef).otherwise(F.lit(0.0))
            sums = rows.agg(*[F.sum(coef * x).alias(f"g{i}") for i, x in enumerate(xs)]).head()
            grad = np.array([sums[f"g{i}"] or 0.0 for i in range(len(xs))]) / (n * fraction)
            eta = step / math.sqrt(t)
            w = update(w - eta * grad, eta)
    finally:
        rows.unpersist()
    return w


def logistic(points: DataFrame, step: float = 0.1, iters: int = 100, on_invalid: str = "raise",
             fraction: float = 1.0) -> DataFrame:
    """Unregularised logistic regression on 0/1 labels, with an intercept."""
    rows = classifier_rows(points, on_invalid)

    def coef(w):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(w, FEATURES))) - F.col("label")

    w = _per_round_gd(rows, coef, lambda v, eta: v, np.ones(DIM + 1), step, iters, fraction)
    z = _dot(w, FEATURES)
    # Mean log-loss, written stably as log(1 + e^z) − y·z.
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    loss = rows.agg(F.avg(softplus - F.col("label") * z)).head()[0]
    return _coefficient_rows(points.sparkSession, ["intercept", *[f"w{i}" for i in range(DIM)]], w, loss)


def svm(points: DataFrame, reg: float = 1.0, step: float = 1.0, iters: int = 100,
        on_invalid: str = "raise", fraction: float = 1.0) -> DataFrame:
    """Hinge loss on ``s = 2y − 1`` with an L2 step ``v/(1 + 2η_tλ)`` that also
    shrinks the intercept."""
    rows = classifier_rows(points, on_invalid)
    s = F.lit(2.0) * F.col("label") - F.lit(1.0)

    def coef(w):
        return F.when(s * _dot(w, FEATURES) < 1.0, -s).otherwise(F.lit(0.0))

    w = _per_round_gd(rows, coef, lambda v, eta: v / (1.0 + 2.0 * eta * reg), np.ones(DIM + 1), step, iters,
                      fraction)
    loss = rows.agg(F.avg(F.greatest(F.lit(0.0), F.lit(1.0) - s * _dot(w, FEATURES)))).head()[0]
    return _coefficient_rows(points.sparkSession, ["intercept", *[f"w{i}" for i in range(DIM)]], w, loss)


def logistic_full_batch(points: DataFrame, iters: int = 5, on_invalid: str = "raise") -> DataFrame:
    """±1 labels, no intercept, weights from 0, summed unscaled gradient steps."""
    rows = classifier_rows(points, on_invalid).withColumn("y", F.lit(2.0) * F.col("label") - F.lit(1.0))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    w = np.zeros(DIM)
    try:
        for _ in range(iters):
            margin = F.col("y") * _dot([0.0, *w], FEATURES)
            coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.lit(1.0)) * F.col("y")
            sums = rows.agg(*[F.sum(coef * F.col(c)).alias(c) for c in FEATURES]).head()
            w = w - np.array([sums[c] or 0.0 for c in FEATURES])
        margin = F.col("y") * _dot([0.0, *w], FEATURES)
        loss = rows.agg(F.avg(F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))).head()[0]
    finally:
        rows.unpersist()
    return _coefficient_rows(points.sparkSession, [f"w{i}" for i in range(DIM)], w, loss)


def linear_predict(points: DataFrame, regression: DataFrame, logistic_model: DataFrame,
                   svm_model: DataFrame) -> DataFrame:
    """Score every point with the three linear models (coefficient tables)."""
    def coefs(m):
        d = {r["name"]: r["value"] for r in m.collect()}
        return [d["intercept"], *[d[f"w{i}"] for i in range(DIM)]]

    rows = feature_rows(points)
    reg_w, log_w, svm_w = coefs(regression), coefs(logistic_model), coefs(svm_model)
    return rows.select(
        "point_id", _dot(reg_w, FEATURES).alias("regression"),
        F.when(F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(log_w, FEATURES))) >= 0.5, 1).otherwise(0).alias(
            "logistic_class"),
        F.when(_dot(svm_w, FEATURES) >= 0, 1).otherwise(0).alias("svm_class"))


# ----------------------------------------------------------------- k-means

def _sqdist(centre) -> Column:
    expr = F.lit(0.0)
    for c, v in zip(FEATURES, centre):
        expr = expr + F.pow(F.col(c) - F.lit(float(v)), 2)
    return expr


def _nearest(centres) -> Column:
    """struct(distance, index) of the nearest centre; lowest index on ties."""
    return F.array_min(F.array(*[F.struct(_sqdist(c).alias("d"), F.lit(i).alias("i"))
                                 for i, c in enumerate(centres)]))


def _lloyd(rows: DataFrame, runs: list[list[list[float]]], max_iters: int, tol: float):
    """Lloyd rounds for several runs at once; each round is one global aggregation."""
    runs = [np.array(r, dtype=float) for r in runs]
    done = [False] * len(runs)
    for _ in range(max_iters):
        active = [r for r in range(len(runs)) if not done[r]]
        if not active:
            break
        sel = [_nearest(runs[r])["i"].alias(f"c{r}") for r in active]
        assigned = rows.select(*FEATURES, *sel)
        aggs = []
        for r in active:
            for k in range(len(runs[r])):
                hit = F.col(f"c{r}") == k
                aggs.append(F.count_if(hit).alias(f"n_{r}_{k}"))
                aggs += [F.sum(F.when(hit, F.col(c))).alias(f"s_{r}_{k}_{c}") for c in FEATURES]
        res = assigned.agg(*aggs).head().asDict()
        for r in active:
            old = runs[r]
            new = old.copy()
            for k in range(len(old)):
                cnt = res[f"n_{r}_{k}"]
                if cnt:
                    new[k] = [res[f"s_{r}_{k}_{c}"] / cnt for c in FEATURES]
            moved = np.sqrt(((new - old) ** 2).sum(axis=1)).max()
            runs[r] = new
            if moved <= tol:
                done[r] = True
    return runs


def _kmeans_summary(rows: DataFrame, centres) -> tuple[list[int], float]:
    near = _nearest(centres)
    assigned = rows.select(near["i"].alias("c"), near["d"].alias("d"))
    aggs = [F.count_if(F.col("c") == k).alias(f"n{k}") for k in range(len(centres))] + [F.sum("d").alias("cost")]
    r = assigned.agg(*aggs).head().asDict()
    return [r[f"n{k}"] for k in range(len(centres))], r["cost"] or 0.0


def _first_points(rows: DataFrame, k: int, where: Column | None = None) -> list[list[float]]:
    src = rows if where is None else rows.where(where)
    return [[r[c] for c in FEATURES] for r in src.orderBy("point_id").limit(k).collect()]


def kmeans(points: DataFrame, k: int = 5, max_iters: int = 20, tol: float = 1e-4) -> DataFrame:
    """Lloyd iterations from the ``k`` valid points with the smallest ids."""
    rows = feature_rows(points, finite=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = _lloyd(rows, [_first_points(rows, k)], max_iters, tol)[0]
        sizes, cost = _kmeans_summary(rows, centres)
    finally:
        rows.unpersist()
    data = [(i, [float(v) for v in c], int(s), float(cost)) for i, (c, s) in enumerate(zip(centres, sizes))]
    return points.sparkSession.createDataFrame(data, "centre_index int, centre array<double>, size bigint, cost double")


def kmeans_best_of(points: DataFrame, k: int = 5, runs: int = 3, max_iters: int = 20, tol: float = 1e-4) -> DataFrame:
    """``runs`` k-means runs trained in the same passes; the cheapest is kept."""
    rows = feature_rows(points, finite=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = [_first_points(rows, k, F.pmod("point_id", F.lit(runs)) == j) for j in range(runs)]
        finals = _lloyd(rows, starts, max_iters, tol)
        summaries = [_kmeans_summary(rows, c) for c in finals]
    finally:
        rows.unpersist()
    best = min(range(runs), key=lambda j: (summaries[j][1], j))
    sizes, cost = summaries[best]
    data = [(best, i, [float(v) for v in c], int(s), float(cost))
            for i, (c, s) in enumerate(zip(finals[best], sizes))]
    return points.sparkSession.createDataFrame(
        data, "run int, centre_index int, centre array<double>, size bigint, cost double")


def kmeans_assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    cs = [r["centre"] for r in centres.orderBy("centre_index").collect()]
    near = _nearest(cs)
    return feature_rows(points, finite=True).select(
        "point_id", near["i"].cast("int").alias("cluster"), near["d"].alias("distance"))


def kmeans_parallel_init(points: DataFrame, k: int = 5, rounds: int = 5, seed: int = 42) -> DataFrame:
    """k-means‖ starting centres.

    Start from the point with the smallest hash draw; in each of ``rounds``
    rounds keep every point with probability ``min(1, 2k·cost/Σcost)``, its cost
    being the squared distance to the nearest candidate (one aggregation for
    Σcost, one filter for the draws).  Candidates are then weighted by the points
    nearest to them and reduced to ``k`` centres by weighted k-means++ with a few
    weighted Lloyd steps on the driver (the candidate set is about ``2k·rounds``).
    """
    rows = feature_rows(points, finite=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = rows.orderBy(uniform(seed, "point_id"), "point_id").limit(1).collect()
        cands = [[r[c] for c in FEATURES] for r in first]
        for rnd in range(1, rounds + 1):
            cost = _nearest(cands)["d"]
            total = rows.agg(F.sum(cost)).head()[0] or 0.0
            if total <= 0:
                break
            prob = F.least(F.lit(1.0), F.lit(2.0 * k / total) * cost)
            picked = rows.where(uniform(seed + rnd, "point_id") < prob).select(*FEATURES).collect()
            cands += [[r[c] for c in FEATURES] for r in picked]
        near = _nearest(cands)["i"]
        weights = {r["i"]: r["w"] for r in rows.groupBy(near.alias("i")).agg(F.count("*").alias("w")).collect()}
    finally:
        rows.unpersist()
    pts = np.array(cands, dtype=float)
    w = np.array([weights.get(i, 0) for i in range(len(cands))], dtype=float)
    centres = _weighted_kmeans_pp(pts, w, k, seed)
    data = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    return points.sparkSession.createDataFrame(data, "centre_index int, centre array<double>")


def _weighted_kmeans_pp(pts: np.ndarray, w: np.ndarray, k: int, seed: int, iters: int = 30) -> np.ndarray:
    rng = np.random.default_rng(seed)
    if len(pts) <= k:
        return pts
    centres = [pts[rng.choice(len(pts), p=w / w.sum())]]
    for _ in range(1, k):
        d = np.min(((pts[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        p = w * d
        centres.append(pts[rng.choice(len(pts), p=p / p.sum())] if p.sum() > 0 else pts[rng.integers(len(pts))])
    c = np.array(centres)
    for _ in range(iters):
        assign = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        for j in range(k):
            m = assign == j
            if w[m].sum() > 0:
                c[j] = (pts[m] * w[m, None]).sum(0) / w[m].sum()
    return c


# ----------------------------------------------------------------- ALS

def _pairs(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def _solver(rank: int, reg: float, scale_by_count: bool, alpha: float | None, gram: np.ndarray):
    """Solves the ids of a block from its ratings and the factors sent to it."""

    def solve(ratings: pa.Table, sent: pa.Table) -> pa.Table:
        block, sent = ratings["block"], sent.sort_by("id")
        ratings = ratings.filter(pc.is_in(ratings["other"], sent["id"].combine_chunks(), skip_nulls=True))
        ids = ratings["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        of, m = np.asarray(ids.indices), len(ids.dictionary)
        y = np.asarray(pc.list_flatten(sent["factors"])).reshape(-1, rank)[
            np.searchsorted(np.asarray(sent["id"]), np.asarray(ratings["other"]))].T
        r = np.asarray(ratings["r"])
        weight_g, weight_b = (1.0, r) if alpha is None else (alpha * r, 1.0 + alpha * r)
        a = np.zeros((m, rank, rank))
        for i, j in _pairs(rank):
            a[:, i, j] = a[:, j, i] = np.bincount(of, weight_g * y[i] * y[j], m)
        lam = reg * (np.bincount(of, minlength=m) if scale_by_count else np.ones(m))
        a += lam[:, None, None] * np.eye(rank) + gram
        b = np.stack([np.bincount(of, weight_b * y[i], m) for i in range(rank)], 1)
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pa.table({"block": block[:1].take(pa.array(np.zeros(m, int))), "id": ids.dictionary,
                         "factors": pa.array(list(x), pa.list_(pa.float64()))})

    return solve


def _rating_blocks(rows: DataFrame, key: str, other: str, blocks: list[int]) -> tuple[DataFrame, DataFrame]:
    """The ratings in blocks by ``key``, and the blocks that need the factors of each ``other`` id."""
    rated = in_blocks(rows.select(block_of(key, blocks).alias("block"), F.col(key).alias("id"), F.col(other).alias("other"), "r"),
                      "rating-blocks", blocks)
    needed = rated.where("other is not null").select(F.col("other").alias("id"), "block").distinct()
    name = f"factors_needed_{uuid.uuid4().hex[:12]}"
    return rated, write_shards(needed, scratch_path(rows.sparkSession, "factors-needed"), name, "id", len(blocks))


def _half_step(rated: DataFrame, needed: DataFrame, fixed: DataFrame, rank: int, reg: float,
               scale_by_count: bool, implicit: bool, alpha: float) -> DataFrame:
    """Solve the factors of one side's ids given the ``fixed`` factors of the other's."""
    gram = np.zeros((rank, rank))
    if implicit:
        y = [F.col("factors")[i] for i in range(rank)]
        r = fixed.agg(*[F.sum(y[i] * y[k]).alias(f"g{i}_{k}") for i, k in _pairs(rank)]).head()
        for i, k in _pairs(rank):
            gram[i, k] = gram[k, i] = r[f"g{i}_{k}"] or 0.0
    sent = needed.join(fixed, "id").select("block", "id", "factors")
    solve = _solver(rank, reg, scale_by_count, alpha if implicit else None, gram)
    return checkpointed(exchange(rated, sent, solve).select("id", "factors"))


def als(ratings: DataFrame, rank: int = 3, iters: int = 10, reg: float = 0.01, scale_by_count: bool = False,
        implicit: bool = False, alpha: float = 1.0, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Alternating least squares, products solved first.  Returns (user, product) factors.

    Explicit: each id solves ``(YᵀY + λI)x = Yᵀr`` over its ratings (λ scaled by
    the id's rating count when ``scale_by_count``).  Implicit: every observed pair
    has preference 1 and confidence ``1 + α·r`` (r summed over its rows), and the
    global Gram matrix of the fixed side is added.
    """
    rows = ratings.where(F.col("rating").isNotNull()).select("user_id", "product_id", F.col("rating").alias("r"))
    if implicit:
        rows = rows.groupBy("user_id", "product_id").agg(F.sum("r").alias("r"))
    rows = checkpointed(rows)
    blocks = block_numbers(rows.sparkSession, rows.count())
    by_product = _rating_blocks(rows, "product_id", "user_id", blocks)
    by_user = _rating_blocks(rows, "user_id", "product_id", blocks)
    users = rows.select(F.col("user_id").alias("id")).distinct().select(
        "id", F.array(*[uniform(seed, "id", F.lit(i)) for i in range(rank)]).alias("factors"))
    products = None
    for _ in range(iters):
        products = _half_step(*by_product, users, rank, reg, scale_by_count, implicit, alpha)
        users = _half_step(*by_user, products, rank, reg, scale_by_count, implicit, alpha)
    return users, products


def factor_table(users: DataFrame, products: DataFrame) -> DataFrame:
    return users.select(F.lit("user").alias("kind"), "id", "factors").unionByName(
        products.select(F.lit("product").alias("kind"), "id", "factors"))


def write_factor_lines(factors: DataFrame, path: str) -> None:
    """Text lines ``id,f1 f2 …`` per factor row, in one folder for each kind."""
    line = F.concat_ws(",", F.col("id").cast("string"),
                       F.array_join(F.transform("factors", lambda v: v.cast("string")), " "))
    factors.select("kind", line.alias("value")).write.partitionBy("kind").text(path)


def als_predict(ratings: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct (user, product): factor dot product and the mean actual rating."""
    pairs = ratings.groupBy("user_id", "product_id").agg(F.avg("rating").alias("actual"))
    u = users.select(F.col("id").alias("user_id"), F.col("factors").alias("uf"))
    p = products.select(F.col("id").alias("product_id"), F.col("factors").alias("pf"))
    j = pairs.join(u, "user_id", "left").join(p, "product_id", "left")
    dot = F.aggregate(F.zip_with("uf", "pf", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return j.select("user_id", "product_id", dot.alias("prediction"), "actual")


def store_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Store predictions in ``<path>/predictions`` with their overall error beside them, one
    row ``rmse`` in ``<path>/error``; returns the stored predictions."""
    predictions.write.mode("overwrite").parquet(f"{path}/predictions")
    stored = predictions.sparkSession.read.parquet(f"{path}/predictions")
    squared = F.pow(F.col("prediction") - F.col("actual"), 2)
    stored.agg(F.sqrt(F.avg(squared)).alias("rmse")).write.mode("overwrite").parquet(f"{path}/error")
    return stored


# ----------------------------------------------------------------- table jobs

def _points(spark, folder):
    return read_table(spark, folder, "points")


def feature_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_stats(_points(spark, folder))


def standardize_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(_points(spark, folder))


def validate_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_labels(_points(spark, folder))


def linear_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    coefficients, history = linear_regression(_points(spark, folder))
    spark.createDataFrame(list(enumerate(history, start=1)), "round int, loss double").write.mode(
        "overwrite").parquet(scratch_path(spark, "linear-regression-loss"))
    return coefficients


def ridge_job(spark: SparkSession, folder: str) -> DataFrame:
    return ridge(_points(spark, folder))


def lasso_job(spark: SparkSession, folder: str) -> DataFrame:
    return lasso(_points(spark, folder))


def logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    return logistic(report_invalid_labels(_points(spark, folder), scratch_path(spark, "logistic-left-out")), on_invalid="drop")


def logistic_full_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return logistic_full_batch(_points(spark, folder), on_invalid="drop")


def svm_job(spark: SparkSession, folder: str) -> DataFrame:
    return svm(report_invalid_labels(_points(spark, folder), scratch_path(spark, "svm-left-out")), on_invalid="drop")


def linear_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = _points(spark, folder)
    return linear_predict(pts, linear_regression(pts)[0], logistic(pts, on_invalid="drop"),
                          svm(pts, on_invalid="drop"))


def kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans(_points(spark, folder))


def kmeans_best_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_best_of(_points(spark, folder))


def kmeans_assign_job(spark: SparkSession, folder: str) -> DataFrame:
    pts = _points(spark, folder)
    return kmeans_assign(pts, kmeans(pts))


def kmeans_init_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_parallel_init(_points(spark, folder))


def _ratings(spark, folder):
    return read_table(spark, folder, "ratings")


def als_job(spark: SparkSession, folder: str) -> DataFrame:
    users, products = als(_ratings(spark, folder))
    factors = factor_table(users, products)
    write_factor_lines(factors, scratch_path(spark, "als-factors"))
    return factors


def als_scaled_job(spark: SparkSession, folder: str) -> DataFrame:
    return factor_table(*als(_ratings(spark, folder), scale_by_count=True))


def als_implicit_job(spark: SparkSession, folder: str) -> DataFrame:
    return factor_table(*als(_ratings(spark, folder), implicit=True))


def als_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    r = _ratings(spark, folder)
    users, products = als(r)
    return store_predictions(als_predict(r, users, products), scratch_path(spark, "rating-predictions"))


FEATURE_STATS_SQL = """
WITH p AS (SELECT * FROM points WHERE features IS NOT NULL AND len(features) = 8),
u AS (SELECT target, unnest(range(8)) AS feature, unnest(features) AS v FROM p)
SELECT CAST(feature AS INTEGER) AS feature, avg(v) AS mean, stddev_pop(v) AS sd,
       (SELECT avg(target) FROM p) AS label_mean, count(*) AS n
FROM u GROUP BY feature
"""

VALIDATE_LABELS_SQL = """
SELECT point_id, label FROM points WHERE label IS NULL OR label NOT IN (0.0, 1.0)
"""
