"""Collection and stream operators on small inputs built here (odd rows included)."""

import math

from pyspark.sql import functions as F

from tessera.operators import approx, sampling
from tessera.operators.quantiles import ecdf, exact_quantiles
from tessera.operators.relational import anti_join, cogroup, latest_by
from tessera.operators.udaf import aggregate, distinct_set_with_count
from tessera.streaming.ticks import expand_to_windows, running_totals, state_with_expiry


def test_anti_join_keeps_copies_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(2, 20), (3, 30), (4, 40), (None, 0)], "k int, w int")
    assert sorted(anti_join(left, right, ["k"]).collect()) == [(1, "a"), (1, "a")]


def test_cogroup_gives_empty_lists_for_a_missing_side(spark):
    a = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1), (None, 9)], "k int, value int")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (4, "w")], "k int, value string")
    out = {r["k"]: (sorted(r["a"]), sorted(r["b"])) for r in cogroup({"a": a, "b": b}, ["k"]).collect()}
    assert out == {1: ([1, 2], ["x"]), 2: ([1], ["y", "z"]), 3: ([1], []), 4: ([], ["w"]), None: ([9], [])}


def test_latest_by_breaks_ties_by_the_next_column(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (1, 5, 3.0), (1, 4, 9.0), (2, 1, 1.0), (2, 1, 1.0)],
                               "k int, t int, r double")
    assert sorted(latest_by(df, ["k"], ["t", "r"]).collect()) == [(1, 5, 3.0), (2, 1, 1.0)]


def test_exact_quantiles_use_floor_index_without_interpolation(spark):
    df = spark.createDataFrame([(1, v) for v in [4, 1, 3, 2]] + [(None, 7), (2, None)], "k int, v int")
    got = {(r["k"], r["p"]): r["v"] for r in exact_quantiles(df, ["k"], "v").collect()}
    assert [got[(1, p)] for p in (0.0, 0.25, 0.5, 0.75, 1.0)] == [1, 2, 3, 4, 4]
    assert got[(None, 0.5)] == 7
    assert (2, 0.5) not in got


def test_ecdf(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 5]], "v int")
    assert sorted(ecdf(df, "v").collect()) == [(1, 0.5), (2, 0.75), (5, 1.0)]


def test_mergeable_aggregate_handles_hot_keys_and_nulls(spark):
    rows = [("a", i % 3) for i in range(300)] + [("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, s bigint").repartition(7)
    out = {r["k"]: (r["stations"], r["records"]) for r in
           aggregate(df, ["k"], ["s"], distinct_set_with_count("s", "stations", "records")).collect()}
    assert out == {"a": ([0, 1, 2], 301), "b": ([], 1)}


def test_count_bounds_are_exact_when_all_shards_are_seen(spark):
    files = [f"f{i:02d}" for i in range(20)]
    df = spark.createDataFrame([(f, i) for i, f in enumerate(files) for _ in range(3)], "file_name string, d int")
    full = approx.approx_count(df, observed=10, shards=10).collect()[0]
    assert (full["estimate"], full["low"], full["high"], full["confidence"]) == (60.0, 60.0, 60.0, 1.0)
    part = approx.approx_count(df, observed=3, shards=10).collect()[0]
    n, p = 18, 0.3
    assert math.isclose(part["estimate"], (n + 1 - p) / p)
    assert part["low"] < part["estimate"] < part["high"]
    none = approx.approx_count(df, observed=0, shards=10).collect()[0]
    assert none["low"] == float("-inf") and none["confidence"] == 0.0
    m = approx.approx_mean(df, "d", observed=10, shards=10).collect()[0]
    assert m["estimate"] == m["low"] == m["high"] == 9.5


def test_mean_bounds_use_student_t_for_small_samples(spark):
    df = spark.createDataFrame([("f0", 1.0), ("f0", 2.0), ("f0", 4.0), ("f1", 100.0)], "file_name string, d double")
    r = approx.approx_mean(df, "d", observed=1, shards=2).collect()[0]
    # n = 3, mean 7/3, s² = 7/3, t(0.975, 2) = 4.302653
    half = 4.302652729911275 * math.sqrt((7 / 3) / 3)
    assert math.isclose(r["high"] - r["estimate"], half, rel_tol=1e-6)


def test_sampling_laws(spark):
    df = spark.range(20000).withColumnRenamed("id", "post_id")
    kept = sampling.bernoulli(df, 0.1, seed=5, id_cols=["post_id"]).count()
    assert abs(kept - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9) + 1
    pois = sampling.poisson(df, 0.05, seed=5, id_cols=["post_id"])
    assert abs(pois.count() - 1000) <= 4 * math.sqrt(1000) + 1
    assert pois.join(df, "post_id", "left_anti").count() == 0
    ex = sampling.exact(df, 700, seed=5, id_cols=["post_id"])
    assert ex.count() == 700 and ex.distinct().count() == 700
    assert sorted(ex.collect()) == sorted(sampling.exact(df, 700, seed=5, id_cols=["post_id"]).collect())
    assert sampling.exact(df.limit(10), 700, seed=5, id_cols=["post_id"]).count() == 10


def _windows(spark, width, slide, last):
    ticks = spark.createDataFrame([(t, t - 1) for t in range(1, 7)], "tick bigint, v int")
    out = expand_to_windows(ticks, width, slide, last).groupBy("window_end_tick").agg(
        F.sort_array(F.collect_list("v")).alias("vs"))
    return [r["vs"] for r in out.orderBy("window_end_tick").collect()]


def test_sliding_tumbling_wide_and_gapped_windows(spark):
    assert _windows(spark, 2, 1, 6) == [[0], [0, 1], [1, 2], [2, 3], [3, 4], [4, 5]]
    assert _windows(spark, 2, 2, 6) == [[0, 1], [2, 3], [4, 5]]
    assert _windows(spark, 4, 2, 8) == [[0, 1], [0, 1, 2, 3], [2, 3, 4, 5], [4, 5]]
    assert _windows(spark, 2, 3, 6) == [[1, 2], [4, 5]]


def _by_tick(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r["tick"], {})[r[key]] = r["total"]
    return out


def test_running_state_emits_every_known_key_each_tick(spark):
    batches = [["a"], ["a", "b"], ["a", "b", "c"], ["a", "b"], ["a"], []]
    df = spark.createDataFrame([(t + 1, k) for t, b in enumerate(batches) for k in b], "tick bigint, k string")
    got = _by_tick(running_totals(df, "k", 6).collect(), "k")
    assert got == {1: {"a": 1}, 2: {"a": 2, "b": 1}, 3: {"a": 3, "b": 2, "c": 1}, 4: {"a": 4, "b": 3, "c": 1},
                   5: {"a": 5, "b": 3, "c": 1}, 6: {"a": 5, "b": 3, "c": 1}}


def test_state_expires_after_two_idle_ticks(spark):
    batches = [["a", "b"], [], ["a", "c", "a"], ["c"], [], []]
    df = spark.createDataFrame([(t + 1, k) for t, b in enumerate(batches) for k in b], "tick bigint, k string")
    got = _by_tick(state_with_expiry(df, "k", 6).collect(), "k")
    assert got == {1: {"a": 1, "b": 1}, 2: {"a": 1, "b": 1}, 3: {"a": 3, "c": 1}, 4: {"a": 3, "c": 2},
                   5: {"c": 2}}
