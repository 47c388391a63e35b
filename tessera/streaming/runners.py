"""Structured Streaming jobs over landing folders.

* ``ingest`` appends validated rows to a date-partitioned table and invalid rows to
  a quarantine, through Spark's file sink: exactly once across stops and restarts
  (the sink's commit log and the query checkpoint record which files were done).
* ``run_stateful`` keeps keyed aggregate state across micro-batches and rewrites
  the full result table per batch (an idempotent write, so a retried batch
  replaces its own output).
* ``write_tick_folders`` stores each tick's rows in its own folder named by the
  tick's end time.

Every query uses ``trigger(availableNow=True)``: it processes what has landed and
stops, which is how a scheduled job or a test drives a stream.  Restarting with
the same checkpoint folder resumes where the previous run stopped.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import FileSystem
from tessera.streaming.ticks import tick_end_millis, tick_grid

PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("view_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None
                 ) -> DataFrame:
    """Stream the parquet files of a landing folder (sub-folders included) as they
    arrive.  Names starting with ``.`` or ``_`` are skipped by Spark."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic as a stream (needs the Spark Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).load().select(F.col("value").cast("string").alias("value"),
                                                      F.col("timestamp").alias("arrival_time")))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read the table ``name`` in ``folder`` as a stream, be it one file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only by a pattern; this one matches just the table's name.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def decode_page_views(messages: DataFrame, column: str = "value") -> DataFrame:
    """Decode tab-separated page-view messages ``url, status, zip, user`` (from a
    connector or a socket) into typed columns; malformed fields become null."""
    parts = F.split(F.col(column), "\t", -1)
    return messages.select(
        "*",
        F.get(parts, 0).alias("url"),
        F.get(parts, 1).try_cast("int").alias("status"),
        F.get(parts, 2).try_cast("int").alias("zip_code"),
        F.get(parts, 3).try_cast("bigint").alias("user_id"),
    ).drop(column)


def valid_page_views(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull() & F.col("status").between(100, 599))


def ingest(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoints: str,
           files_per_batch: int | None = None) -> DataFrame:
    """Append valid page views to ``table`` (partitioned by ``view_date``) and the
    rest to ``quarantine``; returns the table as stored so far."""
    src = read_landing(spark, landing, PAGE_VIEW_SCHEMA, files_per_batch)
    # UTC calendar date, independent of the session time zone.
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds("view_time") / 86400).cast("int"))
    valid = valid_page_views(src).withColumn("view_date", utc_date)
    invalid = src.where(~F.coalesce(F.col("user_id").isNotNull() & F.col("status").between(100, 599),
                                    F.lit(False)))
    q1 = (valid.writeStream.format("parquet").partitionBy("view_date").option("path", table)
          .option("checkpointLocation", f"{checkpoints}/table").trigger(availableNow=True).start())
    q2 = (invalid.writeStream.format("parquet").option("path", quarantine)
          .option("checkpointLocation", f"{checkpoints}/quarantine").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    stored = T.StructType([*PAGE_VIEW_SCHEMA.fields, T.StructField("view_date", T.DateType())])
    return spark.read.schema(stored).parquet(table)


def run_stateful(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], output: str,
                 checkpoint: str) -> DataFrame:
    """Run a keyed streaming aggregation to completion of the landed input.

    State lives in the query's state store; after each micro-batch the complete
    result replaces ``output`` (idempotent on retry).  Returns the stored result.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    q = (aggregate(stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(output)


def write_tick_folders(ticked: DataFrame, out: str, last: int, prefix: str = "views") -> DataFrame:
    """Write each tick 1..``last`` to its own folder ``<prefix>-<end ms>``.

    All ticks are written by one partitioned job into a staging folder, whose
    per-tick folders are then moved into place (file-system metadata calls, one
    per tick); empty ticks get an empty folder.  A tick whose folder already
    exists (a rerun) is rewritten with Spark's overwrite mode.  Returns
    ``tick, folder, rows``.
    """
    spark = ticked.sparkSession
    fs = FileSystem(spark, out)
    fs.mkdirs(out)
    existing = set(fs.list_names(out))
    data_cols = [c for c in ticked.columns if c != "tick"]
    summary = (tick_grid(spark, last).join(ticked.groupBy("tick").agg(F.count("*").alias("rows")), "tick", "left")
               .select("tick", F.concat(F.lit(f"{prefix}-"), tick_end_millis(F.col("tick")).cast("string"))
                       .alias("folder"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    plan = [(r["tick"], r["folder"]) for r in summary.select("tick", "folder").toLocalIterator()]
    rerun = [t for t, f in plan if f in existing]
    staging = f"{out}/_staging-{uuid.uuid4().hex[:12]}"
    fresh = ticked.where(~F.col("tick").isin(rerun)) if rerun else ticked
    # Many write tasks: each tick becomes its own folder and file.
    tasks = max(8, spark.sparkContext.defaultParallelism * 8)
    fresh.repartition(tasks, "tick").write.partitionBy("tick").parquet(staging)
    staged = {n.split("=", 1)[1] for n in fs.list_names(staging) if n.startswith("tick=")}
    for tick, folder in plan:
        if folder in existing:
            target = f"{out}/{folder}"
            ticked.where(F.col("tick") == tick).select(*data_cols).write.mode("overwrite").parquet(target)

    def place(item):
        tick, folder = item
        if folder in existing:
            return
        if str(tick) in staged:
            fs.rename(f"{staging}/tick={tick}", f"{out}/{folder}")
        else:
            fs.mkdirs(f"{out}/{folder}")

    # Metadata calls only (no data passes the driver); a few in flight at once.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(place, plan))
    fs.delete(staging)
    return summary
