"""Tables in blocks for rounds that send values along fixed links.

The links of a block are stored once, in the block that receives along them.  In every round
a value then moves once to each block that needs it, however many links it has there, and the
links themselves don't move at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.shards import write_shards
from tessera.session import scratch_path

#: Links in a block, which one task handles at a time; small tables have ``LEAST_BLOCKS`` blocks.
BLOCK_LINKS, LEAST_BLOCKS = 2_000_000, 16


def block_numbers(spark: SparkSession, links: int) -> list[int]:
    """An even count of block numbers, enough for so many links.

    Spark deals rows to partitions by the hash of the number.  Numbers are chosen so that
    every partition gets one block.
    """
    blocks = max(LEAST_BLOCKS, 2 * -(-links // (2 * BLOCK_LINKS)))
    dealt = spark.range(100 * blocks).groupBy(F.pmod(F.hash("id"), F.lit(blocks)).alias("partition"))
    return [row["block"] for row in dealt.agg(F.min("id").alias("block")).orderBy("partition").collect()]


def block_of(key: str, numbers: list[int]) -> Column:
    """The block, out of ``numbers``, that the key belongs to."""
    return F.get(F.array(*[F.lit(n).cast("bigint") for n in numbers]), F.pmod(F.xxhash64(key), F.lit(len(numbers))).cast("int"))


def in_blocks(rows: DataFrame, label: str, numbers: list[int]) -> DataFrame:
    """Store ``rows`` so that every block (column ``block``) can be read without a shuffle."""
    path = scratch_path(rows.sparkSession, label)
    return write_shards(rows, path, f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}", "block", len(numbers))


def exchange(links: DataFrame, values: DataFrame, advance: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """One round: ``advance`` gets a block's links and the values sent to it, and returns the
    values to send, with the columns of ``values``."""
    return links.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(advance, values.schema)
