"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    Later steps then start from files that survive a lost executor, and Spark knows
    the table's size when it plans them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
