"""Per-key state kept by Structured Streaming across micro-batches.

The state is one count for each key and tick, kept by Spark's own aggregation: a hot
key's rows are counted before they are shuffled, and rows of an earlier tick that come
in a later micro-batch still count for their own tick.  Running totals at every tick,
idle keys included, follow from those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_tick_counts(ticked: DataFrame, key: str, work: str) -> DataFrame:
    """Count a stream's rows per ``key`` and ``tick`` until all landed input is read.

    Each micro-batch writes only the counts that it changed, to a folder of its own, so a
    repeated batch changes nothing.  Counts only grow: the largest is the latest.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/counts/batch={number}")

    query = (ticked.groupBy(key, "tick").agg(F.count("*").alias("n")).writeStream.outputMode("update")
             .foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return ticked.sparkSession.read.parquet(f"{work}/counts").groupBy(key, "tick").agg(F.max("n").alias("n"))


def running_totals(counts: DataFrame, key: str, last: int) -> DataFrame:
    """Every key's total at every tick from its first row to ``last``."""
    in_order = Window.partitionBy(key).orderBy("tick")
    spans = counts.select(key, "tick", F.sum("n").over(in_order).alias("total"),
                          F.coalesce(F.lead("tick").over(in_order) - 1, F.lit(last).cast("bigint")).alias("_stop"))
    return spans.select(F.explode(F.sequence("tick", "_stop")).alias("tick"), key, "total")
