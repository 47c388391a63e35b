"""Tables stored in matching shards, and jobs over the shards of two such tables.

Rows with the same key lie in shard ``hash(key) mod n`` of every table that is written with
the same key and number of shards.  Whatever works key by key on both tables then reads
shard ``i`` of one beside shard ``i`` of the other, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_shards(rows: DataFrame, path: str, name: str, key: str, shards: int) -> DataFrame:
    """Store ``rows`` below ``path`` in ``shards`` shards by ``key`` and read them back.

    ``name`` is what the session's catalog calls the table.  Rows are dealt to their shard
    before they are written, so each shard is one file.
    """
    rows.repartition(shards, key).write.bucketBy(shards, key).option("path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def zip_shards(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows of two tables with the same columns and shards, matching shards together.

    Grouping the result by the key, or a window over it, needs no further shuffle, as long
    as it takes the stored columns as they are: compute other ones before writing.
    """
    if left.schema.names != right.schema.names:
        raise ValueError("tables with matching shards must have the same columns")
    # Spark lines up matching partitions of rows, but not of column batches as scans give them;
    # a filter that holds everywhere turns batches into rows.
    everywhere = F.spark_partition_id() >= 0
    return left.where(everywhere).union(right.where(everywhere))
