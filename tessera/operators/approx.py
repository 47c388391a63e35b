"""Bounded estimates from an explicit subset of a table's files.

Records are dealt into ``M`` shards by the index of their file in sorted file-name
order (file ``i`` goes to shard ``i mod M``).  Observing shards ``0..m−1`` gives a
fraction ``p = m/M`` of the files; the estimators scale counts and sums up from
it and attach confidence bounds:

* count: ``N = (n + 1 − p)/p``, variance ``(n + 1)(1 − p)/p²``, bounds ``N ± z√V``;
* mean: ``mean ± c√(s²/n)``;
* sum: ``mean·N`` with variance ``mean²·Vn + N²·Vm + Vm·Vn``, ``Vm = s²/n``.

``c`` is the normal quantile ``z`` for large ``n`` and the Student t quantile with
``n − 1`` degrees below.  With every shard observed the answer is exact with
confidence 1.  All arithmetic is column expressions over one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import normal_two_sided, student_t_table

T_TABLE_SIZE = 100


def with_file_shard(records: DataFrame, shards: int, file_col: str = "file_name") -> DataFrame:
    """Add ``shard``: the file's index in sorted file-name order, modulo ``shards``.

    The index is computed over the distinct file names only (one row per file), so
    the window runs over a table bounded by the number of files, and the join back
    is planned by Spark (broadcast when the file list is small).
    """
    files = records.select(file_col).distinct()
    indexed = files.select(
        file_col,
        F.pmod(F.row_number().over(Window.orderBy(file_col)) - 1, F.lit(shards)).cast("int").alias("shard"),
    )
    return records.join(indexed, file_col, "left")


def _t_or_z(n: Column, confidence: float, z_from: int) -> Column:
    """z when n >= z_from, else the two-sided t quantile with n−1 degrees; null for n <= 1."""
    table = F.array(*[F.lit(v) for v in student_t_table(confidence, T_TABLE_SIZE)])
    t = F.element_at(table, (n - 1).cast("int"))
    return F.when(n <= 1, F.lit(None).cast("double")).when(n >= z_from, F.lit(normal_two_sided(confidence))).otherwise(t)


def _result(estimate: Column, half: Column, exact: bool, confidence: float) -> list[Column]:
    if exact:
        return [estimate.alias("estimate"), estimate.alias("low"), estimate.alias("high"),
                F.lit(1.0).alias("confidence")]
    return [estimate.alias("estimate"), (estimate - half).alias("low"), (estimate + half).alias("high"),
            F.lit(confidence).alias("confidence")]


def count_bounds(n: Column, observed: int, shards: int, confidence: float) -> list[Column]:
    """Columns ``estimate, low, high, confidence`` for a count seen in ``observed`` shards."""
    n = n.cast("double")
    if observed >= shards:
        return _result(n, F.lit(0.0), True, confidence)
    if observed <= 0:
        return [F.lit(0.0).alias("estimate"), F.lit(float("-inf")).alias("low"),
                F.lit(float("inf")).alias("high"), F.lit(0.0).alias("confidence")]
    p = observed / shards
    est = (n + 1 - p) / p
    var = (n + 1) * (1 - p) / (p * p)
    return _result(est, F.lit(normal_two_sided(confidence)) * F.sqrt(var), False, confidence)


def mean_bounds(n: Column, mean: Column, var_samp: Column, observed: int, shards: int,
                confidence: float, z_from: int) -> list[Column]:
    if observed >= shards:
        return _result(mean, F.lit(0.0), True, confidence)
    half = _t_or_z(n, confidence, z_from) * F.sqrt(var_samp / n)
    return _result(mean, half, False, confidence)


def sum_bounds(n: Column, mean: Column, var_samp: Column, total: Column, observed: int, shards: int,
               confidence: float, z_from: int) -> list[Column]:
    if observed >= shards:
        return _result(total.cast("double"), F.lit(0.0), True, confidence)
    p = observed / shards
    nd = n.cast("double")
    big_n = (nd + 1 - p) / p
    vn = (nd + 1) * (1 - p) / (p * p)
    vm = var_samp / nd
    var = mean * mean * vn + big_n * big_n * vm + vm * vn
    half = _t_or_z(n, confidence, z_from) * F.sqrt(var)
    return _result(mean * big_n, half, False, confidence)


def observed_rows(records: DataFrame, observed: int, shards: int) -> DataFrame:
    return with_file_shard(records, shards).where(F.col("shard") < observed)


def approx_count(records: DataFrame, observed: int = 3, shards: int = 10, confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards)
    return rows.agg(F.count("*").alias("n")).select(*count_bounds(F.col("n"), observed, shards, confidence))


def approx_count_by_key(records: DataFrame, key: str, observed: int = 3, shards: int = 10,
                        confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards)
    return rows.groupBy(key).agg(F.count("*").alias("n")).select(
        key, *count_bounds(F.col("n"), observed, shards, confidence)
    )


def _moments(value: str) -> list[Column]:
    return [F.count(value).alias("n"), F.avg(value).alias("mean"),
            F.var_samp(value).alias("s2"), F.sum(value).alias("total")]


def approx_mean(records: DataFrame, value: str, observed: int = 3, shards: int = 10,
                confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards).where(F.col(value).isNotNull())
    return rows.agg(*_moments(value)).select(
        *mean_bounds(F.col("n"), F.col("mean"), F.col("s2"), observed, shards, confidence, z_from=101)
    )


def approx_mean_by_key(records: DataFrame, key: str, value: str, observed: int = 3, shards: int = 10,
                       confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards).where(F.col(value).isNotNull())
    return rows.groupBy(key).agg(*_moments(value)).select(
        key, *mean_bounds(F.col("n"), F.col("mean"), F.col("s2"), observed, shards, confidence, z_from=100)
    )


def approx_sum(records: DataFrame, value: str, observed: int = 3, shards: int = 10,
               confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards).where(F.col(value).isNotNull())
    return rows.agg(*_moments(value)).select(
        *sum_bounds(F.col("n"), F.col("mean"), F.col("s2"), F.col("total"), observed, shards, confidence,
                    z_from=101)
    )


def approx_sum_by_key(records: DataFrame, key: str, value: str, observed: int = 3, shards: int = 10,
                      confidence: float = 0.95) -> DataFrame:
    rows = observed_rows(records, observed, shards).where(F.col(value).isNotNull())
    return rows.groupBy(key).agg(*_moments(value)).select(
        key, *sum_bounds(F.col("n"), F.col("mean"), F.col("s2"), F.col("total"), observed, shards,
                         confidence, z_from=100)
    )


def approx_progressive(records: DataFrame, shards: int = 10, confidence: float = 0.95) -> DataFrame:
    """Count estimate after each of shards 1..M finishes; the last row is exact.

    One aggregation gives per-shard counts; a cumulative sum over the (at most M)
    shard rows gives the observed count for every m.
    """
    per_shard = with_file_shard(records, shards).groupBy("shard").agg(F.count("*").alias("c"))
    grid = records.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    cum = (
        grid.join(per_shard, "shard", "left")
        .select((F.col("shard") + 1).alias("m"),
                F.sum(F.coalesce("c", F.lit(0))).over(Window.orderBy("shard")).alias("n"))
    )
    z = normal_two_sided(confidence)
    p = F.col("m") / F.lit(float(shards))
    n = F.col("n").cast("double")
    est = (n + 1 - p) / p
    half = F.lit(z) * F.sqrt((n + 1) * (1 - p) / (p * p))
    exact = F.col("m") == shards
    return cum.select(
        F.col("m").cast("int").alias("m"),
        F.when(exact, n).otherwise(est).alias("estimate"),
        F.when(exact, n).otherwise(est - half).alias("low"),
        F.when(exact, n).otherwise(est + half).alias("high"),
        F.when(exact, F.lit(1.0)).otherwise(F.lit(confidence)).alias("confidence"),
    )
