"""Exact order statistics and empirical distributions without interpolation.

Values are first reduced to ``(key, value, count)`` rows, so the windows that
follow run over distinct values per key, not over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, ps=DEFAULT_PROBABILITIES) -> DataFrame:
    """For each key and p: the sorted value at 0-based index ``min(floor(p·n), n−1)``.

    Null values are ignored; null keys form their own group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = counts.select(
        *keys, value,
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_before"),
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_through"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    with_p = cum.select("*", F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"))
    idx = F.least(F.floor(F.col("p") * F.col("_n")), F.col("_n") - 1)
    return with_p.where((F.col("_before") <= idx) & (idx < F.col("_through"))).select(*keys, "p", value)


def ecdf(df: DataFrame, value: str) -> DataFrame:
    """Each distinct value with the fraction of rows at or below it.

    The window runs over the distinct values only (one partition, but its size is
    the number of distinct values, not rows).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_c"))
    w = Window.orderBy(value)
    return counts.select(
        value,
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
         / F.sum("_c").over(Window.partitionBy())).alias("fraction"),
    )
