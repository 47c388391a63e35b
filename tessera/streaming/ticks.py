"""Tick-based stream operators.

A stream is cut into ticks by a time column: tick ``k >= 1`` holds the rows whose
time lies in ``[origin + (k−1)·length, origin + k·length)``.  The tick is a column,
so the same operator definitions serve a live stream (rows as they arrive, ticked
by arrival time) and a stored table replayed after the fact; results never depend
on how rows were grouped into micro-batches.

Sliding windows are named by the tick they end at: the window ending at ``e`` (a
multiple of the slide ``S``) covers ticks ``e−W+1 .. e``.  With ``S > W`` the
ticks between windows fall in none.  Every operator aggregates per tick first
and only then copies the (much smaller) per-tick partials into the ``⌈W/S⌉``
windows that contain them, so the expansion never multiplies raw rows.

Spark never fires for an empty tick, so operators that must report zeros join
their results to an explicit grid of ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default tick origin and length of the site's streams.
DEFAULT_ORIGIN = dt.datetime(2026, 3, 2, 4, 0, tzinfo=dt.timezone.utc)
DEFAULT_TICK_SECONDS = 60


def _origin_micros(origin: dt.datetime) -> int:
    return int(origin.timestamp()) * 1_000_000 + origin.microsecond


def with_tick(df: DataFrame, time_col: str, origin: dt.datetime = DEFAULT_ORIGIN,
              tick_seconds: int = DEFAULT_TICK_SECONDS, name: str = "tick") -> DataFrame:
    """Add the 1-based tick of ``time_col``; rows before the origin belong to no tick."""
    us = F.unix_micros(F.col(time_col).cast("timestamp"))
    o = _origin_micros(origin)
    return df.where(us >= F.lit(o)).withColumn(
        name, (F.floor((us - F.lit(o)) / F.lit(tick_seconds * 1_000_000)) + 1).cast("bigint")
    )


def tick_time_range(time_col: str, first: int, last: int, origin: dt.datetime = DEFAULT_ORIGIN,
                    tick_seconds: int = DEFAULT_TICK_SECONDS) -> Column:
    """Filter on the raw time column selecting ticks ``first..last``; being a plain
    comparison with literals, it reaches the file scan (row-group skipping)."""
    lo = origin + dt.timedelta(seconds=(first - 1) * tick_seconds)
    hi = origin + dt.timedelta(seconds=last * tick_seconds)
    return (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))


def tick_end_millis(tick: Column, origin: dt.datetime = DEFAULT_ORIGIN,
                    tick_seconds: int = DEFAULT_TICK_SECONDS) -> Column:
    """Epoch milliseconds of the end of a tick."""
    return F.lit(_origin_micros(origin) // 1000) + tick * F.lit(tick_seconds * 1000)


def last_tick(*ticked: DataFrame) -> int:
    """The last tick with rows over all inputs (0 when all are empty).

    One scalar aggregate per input; only that number reaches the driver.
    """
    values = [d.agg(F.max("tick")).head()[0] for d in ticked]
    return max([v for v in values if v is not None], default=0)


def round_up(t: int, step: int) -> int:
    return -(-t // step) * step


def tick_grid(spark, last: int, step: int = 1, name: str = "tick") -> DataFrame:
    """Every tick (or window end, a multiple of ``step``) from ``step`` to ``last``
    rounded up to a multiple of ``step``.  The grid grows with the stream's time
    span, not with its row count, and is generated in parallel."""
    return spark.range(step, round_up(last, step) + 1, step).select(F.col("id").alias(name))


def window_ends(tick: Column, width: int, slide: int) -> Column:
    """Array of the ends of the windows (width, slide in ticks) containing ``tick``."""
    first = (F.ceil(tick / F.lit(slide)) * F.lit(slide)).cast("bigint")
    last = (tick + F.lit(width - 1)).cast("bigint")
    return F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def expand_to_windows(partials: DataFrame, width: int, slide: int, last: int | None = None,
                      name: str = "window_end_tick") -> DataFrame:
    """Copy per-tick partial rows into each window that contains their tick.

    When ``last`` is given, windows ending after it (rounded up to the slide) are cut.
    """
    out = partials.select("*", F.explode(window_ends(F.col("tick"), width, slide)).alias(name))
    if last is not None:
        out = out.where(F.col(name) <= F.lit(round_up(last, slide)))
    return out


def partial_counts(df: DataFrame, keys: list[str], name: str = "c") -> DataFrame:
    """Per-tick partial counts to be copied into windows.

    On a stored table rows are counted per (tick, keys) first, so windows copy
    counts, not rows.  A streaming query allows one stateful aggregation only, so
    on a live stream each row enters the windows as a count of one and the
    window aggregation is the single state.
    """
    if df.isStreaming:
        return df.select("tick", *keys, F.lit(1).cast("bigint").alias(name))
    return df.groupBy("tick", *keys).agg(F.count("*").alias(name))


def counts_per_tick_with_zeros(ticked: DataFrame, last: int, name: str = "views") -> DataFrame:
    """Rows per tick for every tick 1..T, zeros included."""
    counts = ticked.groupBy("tick").agg(F.count("*").alias(name))
    return tick_grid(ticked.sparkSession, last).join(counts, "tick", "left").select(
        "tick", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def running_totals(ticked: DataFrame, key: str, last: int) -> DataFrame:
    """Running row count per key, emitted at every tick from the key's first tick to T.

    Counts are reduced to one row per (key, tick with rows); a window over those
    rows gives the running total, and each total is repeated over the ticks up to
    the key's next data tick.  Per-key window work is bounded by the number of
    ticks, so a hot key costs no more than any other.
    """
    per_tick = ticked.groupBy(key, "tick").agg(F.count("*").alias("c"))
    w = Window.partitionBy(key).orderBy("tick")
    running = per_tick.select(
        key, "tick",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lead("tick").over(w).alias("_next"),
    )
    stop = F.coalesce(F.col("_next") - 1, F.lit(last).cast("bigint"))
    return running.select(
        F.explode(F.sequence("tick", stop)).alias("tick"), key, F.col("total").cast("bigint").alias("total")
    )


def state_with_expiry(ticked: DataFrame, key: str, last: int, idle_ticks: int = 2) -> DataFrame:
    """Running count per key that is deleted on its ``idle_ticks``-th consecutive idle tick.

    A deleted key that returns starts again from zero.  For each tick 1..T the
    keys alive after that tick's update are emitted with their count.
    """
    per_tick = ticked.where(F.col(key).isNotNull()).groupBy(key, "tick").agg(F.count("*").alias("c"))
    w = Window.partitionBy(key).orderBy("tick")
    prev = F.lag("tick").over(w)
    flagged = per_tick.select(
        key, "tick", "c", F.lead("tick").over(w).alias("_next"),
        F.when(prev.isNull() | (F.col("tick") - prev > idle_ticks), 1).otherwise(0).alias("_new"),
    )
    sessions = flagged.select(
        "*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_session")
    )
    ws = Window.partitionBy(key, "_session").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    totals = sessions.select(key, "tick", "_next", F.sum("c").over(ws).alias("total"))
    continues = F.col("_next").isNotNull() & (F.col("_next") - F.col("tick") <= idle_ticks)
    stop = F.least(F.when(continues, F.col("_next") - 1).otherwise(F.col("tick") + (idle_ticks - 1)),
                   F.lit(last).cast("bigint"))
    return totals.select(
        F.explode(F.sequence("tick", stop)).alias("tick"), key, F.col("total").cast("bigint").alias("total")
    )
