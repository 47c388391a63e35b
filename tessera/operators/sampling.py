"""Reproducible sampling.

Draws come from a hash of a seed and a row's identity (``tessera.functions.uniform``)
wherever the table has a unique id, so a sample does not depend on how the
table is partitioned.  Without an id, Spark's seeded per-partition sampler is
used; it is reproducible for the same input files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import uniform


def bernoulli(df: DataFrame, fraction: float, seed: int, id_cols: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without ``id_cols`` every physical row (each copy of a repeated row too) is
    drawn separately by Spark's seeded sampler.
    """
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.limit(0)
    if id_cols:
        return df.where(uniform(seed, *id_cols) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def poisson_cdf_table(mean: float, eps: float = 1e-17) -> list[float]:
    """P(X <= k) for k = 0, 1, … until the tail is below ``eps``."""
    out, p, k, c = [], math.exp(-mean), 0, 0.0
    while True:
        c += p
        out.append(c)
        if 1.0 - c < eps or k > mean + 50 * math.sqrt(mean) + 50:
            return out
        k += 1
        p *= mean / k


def poisson(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Repeat each row ``k ~ Poisson(fraction)`` times (sampling with replacement).

    ``k`` is the inverse CDF of the row's hash-uniform draw: the number of CDF
    steps at or below it.
    """
    cdf = F.array(*[F.lit(c) for c in poisson_cdf_table(fraction)])
    u = uniform(seed, *id_cols)
    k = F.size(F.filter(cdf, lambda c: c <= u))
    cols = df.columns
    return (df.select("*", k.alias("_k")).where(F.col("_k") > 0)
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
            .select(*cols))


def exact(df: DataFrame, num: int, seed: int, id_cols: list[str]) -> DataFrame:
    """Exactly ``min(num, N)`` distinct rows, all equally likely, without replacement.

    The rows with the smallest hash draws are kept (a distributed top-k).
    """
    if num < 0:
        raise ValueError("sample size must be non-negative")
    cols = df.columns
    return df.orderBy(uniform(seed, *id_cols), *id_cols).limit(num).select(*cols)
