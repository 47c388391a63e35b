"""Totals of a stream without state between its micro-batches.

Each micro-batch writes its own partial totals to a folder named by its number, so a
repeated batch replaces what it wrote before.  Sums, counts and extremes of the partials
are those of the whole stream, however its rows were split and however late they came.
Nothing has to be kept in memory for keys that may still change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_partials(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], work: str) -> None:
    """Read all available input; write every function's result to ``<work>/<its name>/batch=<n>``.

    Run again with the same ``work``, a query goes on where it stopped.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            for name, partial in outputs.items():
                partial(batch).write.mode("overwrite").parquet(f"{work}/{name}/batch={number}")
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
