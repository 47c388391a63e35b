"""Keyed table operators with collection semantics: null keys match each other,
duplicates are kept, and cogroups give empty (not null) lists for a missing side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; every copy is kept.

    Null keys match only null keys.  The right side is reduced to its distinct
    keys first, so a hot key on the right costs one row.
    """
    r = right.select(*keys).distinct()
    return left.join(r, null_safe_condition(left, r, keys), "left_anti")


def cogroup(sides: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """One row per key seen on any side, with one list per side.

    Each side is a DataFrame of ``keys`` plus one column ``value``.  Sides are
    tagged and unioned, so the whole cogroup is a single shuffle.  A side with no
    rows for a key gives an empty list; null keys group together; null values are
    kept in the lists.
    """
    names = list(sides)
    types = {n: sides[n].schema["value"].dataType for n in names}
    tagged = []
    for name, df in sides.items():
        cols = [F.col(k) for k in keys] + [F.lit(name).alias("_side")]
        for n in names:
            v = F.col("value") if n == name else F.lit(None)
            cols.append(v.cast(types[n]).alias(f"_v_{n}"))
        tagged.append(df.select(*cols))
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    aggs = [
        F.collect_list(F.when(F.col("_side") == n, F.struct(F.col(f"_v_{n}").alias("v")))).alias(f"_l_{n}")
        for n in names
    ]
    grouped = union.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.transform(f"_l_{n}", lambda s: s["v"]).alias(n) for n in names])


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by the ``order`` columns.

    Written as a ``max_by`` aggregate, so Spark combines map-side and a hot key
    never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def gather(*sides: DataFrame) -> DataFrame:
    """The rows of differently shaped inputs in one table, so that one shuffle brings all of
    a key's rows together; columns that an input lacks are null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left", rows_per_piece: int = 1_000_000) -> DataFrame:
    """Join in which null keys match each other and a hot key's rows go to many tasks.

    ``how`` is ``left`` or ``inner``.  A key with more than ``rows_per_piece`` rows on the
    left is cut into pieces, and its rows on the right are copied to each.  Few keys can be
    that frequent, so only their list is looked up.  A row's piece depends on its values
    alone, so a repeated task gives the same pieces.  The key columns come once, from the left.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a {how} join can't copy rows of the right side")
    pieces = left.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_piece).select(
        *keys, F.ceil(F.col("_n") / rows_per_piece).cast("int").alias("_pieces"))

    def with_pieces(table: DataFrame) -> DataFrame:
        hot = pieces.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], "_pieces")
        same = reduce(lambda a, b: a & b, [table[k].eqNullSafe(hot[f"_hot_{k}"]) for k in keys])
        return table.join(hot, same, "left").select(*[table[c] for c in table.columns], F.coalesce("_pieces", F.lit(1)).alias("_pieces"))

    a = with_pieces(left).withColumn("_piece", F.pmod(F.xxhash64(*left.columns), F.col("_pieces")).cast("int")).drop("_pieces")
    b = with_pieces(right).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).drop("_pieces")
    b = b.select(*[F.col(k).alias(f"_right_{k}") for k in [*keys, "_piece"]], *[c for c in right.columns if c not in keys])
    same = reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[f"_right_{k}"]) for k in keys], a["_piece"] == b["_right__piece"])
    return a.join(b, same, how).select(*[a[c] for c in left.columns], *[b[c] for c in right.columns if c not in keys])
