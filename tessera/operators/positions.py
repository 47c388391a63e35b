"""Global row positions in a total order, without a single-partition window.

The table is range-sorted by Spark; each row gets its index inside its sorted
partition (``monotonically_increasing_id`` carries the partition in its upper
bits), and a small table of per-partition counts (one row per partition) turns
those into global offsets.  The sorted table is checkpointed first, so the two
passes see exactly the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.iterate import checkpointed

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_cols``.

    The order columns must identify rows uniquely for the positions to be
    deterministic.
    """
    sorted_df = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sorted_df = checkpointed(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
                 - F.col("_n")).alias("_offset"))
    # One row per partition of the sorted table.
    out = sorted_df.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias(name))
