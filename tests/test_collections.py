"""Collection operators on the small inputs of the original operator tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import collections as C


def test_null_safe_joins(spark):
    a = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1), (None, 7)], "k int, v int")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (4, "w"), (None, "n")], "k int, w string")
    assert sorted(map(tuple, C.join(a, b, ["k"]).collect()), key=repr) == sorted(
        [(1, 1, "x"), (1, 2, "x"), (2, 1, "y"), (2, 1, "z"), (None, 7, "n")], key=repr)
    assert (3, 1, None) in map(tuple, C.join(a, b, ["k"], "left").collect())
    assert (4, None, "w") in map(tuple, C.join(a, b, ["k"], "right").collect())


def test_subtract_drops_every_copy(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(C.subtract(a, b).collect()) == [(1,), (1,)]


def test_zip_by_position(spark):
    a = spark.createDataFrame([(i,) for i in (3, 1, 4, 2)], "v int")
    b = spark.createDataFrame([(float(i + 1),) for i in (1, 2, 3, 4)], "w double")
    assert [tuple(r) for r in C.zip_by_position(a, b, ["v"], ["w"]).collect()] == [
        (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0)]
    with pytest.raises(ValueError):
        C.zip_by_position(a, b.limit(3), ["v"], ["w"])


def test_aggregates(spark):
    nums = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "v int, shard int")
    assert C.fold(nums, F.sum("v"), 0).head()[0] == 10
    assert C.fold(nums.where("v > 9"), F.sum("v"), 0).head()[0] == 0
    assert sorted(map(tuple, C.glom(nums, "shard", "v", "v").collect())) == [(0, [1, 2]), (1, [3, 4])]
    st = C.stats(spark.createDataFrame([(2.0,), (4.0,)], "v double"), "v").head()
    assert (st["sum"], st["mean"], st["variance"], st["stdev"]) == (6.0, 3.0, 1.0, 1.0)
    pairs = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4)], "k int, v int, t int")
    assert sorted(C.to_map_last(pairs, "k", "v", "t").collect()) == [(1, 3), (2, 1)]
    assert sorted(C.count_by_value(pairs, "k").collect()) == [(1, 3), (2, 1)]
    seen, obs = C.observe_totals(pairs, "totals", F.sum("v").alias("total"))
    seen.count()
    assert obs.get["total"] == 7


def test_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 5.0]), ([0.0, None], [1.0, 1.0])], "a array<double>, b array<double>")
    r = df.select(C.vector_add("a", "b").alias("s"), C.vector_dot("a", "b").alias("d"),
                  C.vector_sqdist("a", "b").alias("q")).collect()
    assert r[0]["s"] == [4.0, 7.0] and r[0]["d"] == 13.0 and r[0]["q"] == 13.0
    assert C.vector_sum(df, "a").head()["a"] == [1.0, 2.0]
    bad = spark.createDataFrame([([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        bad.select(C.vector_dot("a", "b")).collect()


def test_time_buckets_and_grid(spark):
    origin = dt.datetime(2026, 3, 2, 4, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 4, 7, 30),)], "ts timestamp")
    assert df.select(C.time_bucket("ts", origin, 300)).head()[0] == dt.datetime(2026, 3, 2, 4, 5)
    grid = C.time_grid(spark, origin, origin + dt.timedelta(minutes=15), 300)
    assert grid.count() == 4


def test_tick_window_reduce_and_counts(spark):
    t = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (3, 0)], "tick bigint, v int")
    assert sorted(map(tuple, C.window_reduce(t, "v", F.sum, 2, 1, 3).collect())) == [(1, 2), (2, 4), (3, 2)]
    got = sorted(map(tuple, C.window_count_by_value(t, "v", 2, 1, 3).collect()))
    assert got == [(1, 1, 2), (2, 1, 2), (2, 2, 1), (3, 0, 1), (3, 2, 1)]
    left = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "tick bigint, k string")
    right = spark.createDataFrame([(1, "a", 1), (3, "a", 2)], "tick bigint, k string, x int")
    out = sorted(map(tuple, C.same_tick_outer_join(left, right, ["k"]).collect()), key=repr)
    assert out == sorted([(1, "a", 1), (2, "a", None), (2, "b", None)], key=repr)
