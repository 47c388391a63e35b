"""Keyed-collection operators with the semantics of distributed-collection programs,
expressed as DataFrame plans.

Differences from the obvious Spark call are deliberate: null keys match each
other in joins, ``subtract`` drops every copy of a matched row, statistics
without a prefix are population statistics, and positional operators use an
explicit order instead of the physical layout.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import with_global_position
from tessera.operators.relational import null_safe_condition
from tessera.streaming.ticks import expand_to_windows


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ----------------------------------------------------------------- joins

def join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null keys match each other; one copy of the key columns.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    key_cols = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("right", "full") else left[k] for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + [r[c] for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right`` (all columns, nulls equal);
    every copy of a matched row is dropped and every copy of the rest kept."""
    r = right.distinct()
    return left.join(r, null_safe_condition(left, r, left.columns), "left_anti")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str]
                    ) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` in the given
    orders (which must identify rows uniquely).  Unequal row counts are an error."""
    a = with_global_position(left, left_order, "_pos")
    b = with_global_position(right, right_order, "_pos")
    na, nb = a.count(), b.count()
    if na != nb:
        raise ValueError(f"cannot zip {na} rows with {nb} rows")
    return a.join(b, "_pos").orderBy("_pos").drop("_pos")


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """All rows whose key equals ``value`` (null finds null); pushed to the scan."""
    return df.where(F.col(key).eqNullSafe(F.lit(value)))


# ----------------------------------------------------------------- aggregates

def fold(df: DataFrame, aggregate: Column, zero) -> DataFrame:
    """An aggregate that returns ``zero`` on empty input instead of null."""
    return df.agg(F.coalesce(aggregate, F.lit(zero)).alias("value"))


def count_by_value(df: DataFrame, *cols: str) -> DataFrame:
    """Frequency table, left distributed (no collection to the driver)."""
    return df.groupBy(*cols).agg(F.count("*").alias("count"))


def to_map_last(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One value per key: the one with the greatest ``order`` (the last one)."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def stats(df: DataFrame, value: str) -> DataFrame:
    """One-pass moments; ``variance`` and ``stdev`` are population statistics."""
    v = F.col(value)
    return df.agg(F.count(v).alias("count"), F.sum(v).alias("sum"), F.avg(v).alias("mean"),
                  F.var_pop(v).alias("variance"), F.stddev_pop(v).alias("stdev"),
                  F.var_samp(v).alias("sample_variance"), F.stddev_samp(v).alias("sample_stdev"),
                  F.min(v).alias("min"), F.max(v).alias("max"))


def observe_totals(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach side totals gathered while ``df`` is computed by another action."""
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def glom(df: DataFrame, shard: str, order: str, value: str) -> DataFrame:
    """One array per shard, in ``order``."""
    entry = F.struct(F.col(order).alias("o"), F.col(value).alias("x"))
    return df.groupBy(shard).agg(F.array_sort(F.collect_list(entry)).alias("_v")).select(
        shard, F.transform("_v", lambda s: s["x"]).alias(value))


# ----------------------------------------------------------------- vectors

def _same_size(a: Column, b: Column, expr: Column) -> Column:
    return F.when(F.size(a) == F.size(b), expr).otherwise(F.raise_error(F.lit("vector lengths differ")))


def vector_add(a, b) -> Column:
    a, b = _c(a), _c(b)
    return _same_size(a, b, F.zip_with(a, b, lambda x, y: x + y))


def vector_sub(a, b) -> Column:
    a, b = _c(a), _c(b)
    return _same_size(a, b, F.zip_with(a, b, lambda x, y: x - y))


def vector_scale(a, k: float) -> Column:
    return F.transform(_c(a), lambda x: x * F.lit(k))


def vector_dot(a, b) -> Column:
    a, b = _c(a), _c(b)
    return _same_size(a, b, F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x))


def vector_sqdist(a, b) -> Column:
    a, b = _c(a), _c(b)
    diff = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return _same_size(a, b, F.aggregate(diff, F.lit(0.0), lambda s, x: s + x))


def vector_sum(df: DataFrame, column: str, group: list[str] | None = None) -> DataFrame:
    """Element-wise sum of an array column (per group), nulls adding nothing.

    Elements are summed per (group, position) with map-side combining, then
    reassembled; the work is spread over the elements, not gathered per row.
    """
    group = group or []
    parts = df.select(*group, F.posexplode(column).alias("pos", "x")).groupBy(*group, "pos").agg(
        F.coalesce(F.sum("x"), F.lit(0.0)).alias("x"))
    return parts.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("_v")).select(
        *group, F.transform("_v", lambda s: s["x"]).alias(column))


# ----------------------------------------------------------------- text and time

def tokenize(df: DataFrame, text: str = "text", id_col: str = "doc_id", lower: bool = True) -> DataFrame:
    """Token table ``id, position, word``: split on space and newline, empty tokens
    dropped, punctuation attached."""
    t = F.coalesce(F.lower(text) if lower else F.col(text), F.lit(""))
    return df.select(id_col, F.posexplode(F.split(t, "[ \n]")).alias("position", "word")).where(
        F.col("word") != "")


def time_bucket(ts, origin: dt.datetime, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket (aligned to ``origin``) holding ``ts``."""
    o = int(origin.timestamp() * 1_000_000)
    us = F.unix_micros(_c(ts).cast("timestamp"))
    start = F.lit(o) + F.floor((us - F.lit(o)) / F.lit(seconds * 1_000_000)) * F.lit(seconds * 1_000_000)
    return F.timestamp_micros(start.cast("bigint"))


def time_grid(spark: SparkSession, start: dt.datetime, end: dt.datetime, seconds: int) -> DataFrame:
    """Every bucket start from ``start`` to ``end`` inclusive, empty buckets included."""
    s, e = int(start.timestamp()), int(end.timestamp())
    return spark.range(s, e + 1, seconds).select(F.timestamp_seconds("id").alias("bucket"))


# ----------------------------------------------------------------- per-tick streams

def same_tick_outer_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Outer join of two ticked streams: rows match only within the same tick."""
    return join(left, right, ["tick", *keys], how)


def window_reduce(ticked: DataFrame, value: str, aggregate, width: int, slide: int, last: int) -> DataFrame:
    """One value per sliding window of ticks for a re-aggregable function
    (``F.sum``, ``F.min``, ``F.max``): reduced per tick first, then per window."""
    per_tick = ticked.groupBy("tick").agg(aggregate(value).alias("_p"))
    return expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick").agg(
        aggregate("_p").alias(value))


def window_count_by_value(ticked: DataFrame, value: str, width: int, slide: int, last: int) -> DataFrame:
    """Frequency of each value per sliding window; values absent from a window are absent."""
    per_tick = ticked.groupBy("tick", value).agg(F.count("*").alias("_c"))
    return expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick", value).agg(
        F.sum("_c").alias("count"))
