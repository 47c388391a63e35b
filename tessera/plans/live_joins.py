"""Joins and totals of live streams: log traffic by its own time, and views with the posts
that their users wrote in the same tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.logs import parse_log
from tessera.session import FileSystem, read_table, scratch_path
from tessera.streaming.partials import run_partials
from tessera.streaming.runners import PAGE_VIEW_SCHEMA, POST_SCHEMA, stream_table
from tessera.streaming.table_source import stream_rows
from tessera.streaming.ticks import DEFAULT_ORIGIN, DEFAULT_TICK_SECONDS, with_tick

LOG_SCHEMA = "file_name string, line string"
QUARTER_HOUR = 900
# Long after any row, so that it closes every tick.
CLOSING_TIME = "9000-01-01 00:00:00"


# ----------------------------------------------------------------- log traffic

def timed_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed log lines with ``window_start``, the quarter hour of the time they state, and
    the lines that don't parse or state no valid time."""
    parsed, _ = parse_log(lines.withColumn("file_name", F.struct("file_name", "line")))
    time = F.try_to_timestamp("time", F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    timed = parsed.withColumn("window_start", F.timestamp_seconds(F.floor(F.unix_seconds(time) / QUARTER_HOUR) * QUARTER_HOUR))
    untimed = timed.where("window_start is null").select("file_name.*")
    unparsed = parse_log(lines)[1].select("file_name", "line")
    return timed.where("window_start is not null"), unparsed.unionByName(untimed)


def client_totals(lines: DataFrame) -> DataFrame:
    """Requests and bytes of each client in each quarter hour."""
    return timed_requests(lines)[0].groupBy("window_start", "ip").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))


def log_traffic(lines: DataFrame, work: str) -> DataFrame:
    """Requests, clients and bytes per quarter hour of a stream of log lines.

    Every micro-batch adds its totals by client below ``work``, and its unusable lines to
    ``<work>/set_aside``.  Run again with the same ``work``, it goes on where it stopped.
    """
    run_partials(lines, {"totals": client_totals, "set_aside": lambda batch: timed_requests(batch)[1]}, work)
    totals = lines.sparkSession.read.parquet(f"{work}/totals").groupBy("window_start", "ip").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return totals.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.count("*").alias("clients"),
                                              F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))


# ----------------------------------------------------------------- outer join

def _timed(stream: DataFrame, time: str, key: str, prefix: str, closing: DataFrame, delay: str) -> DataFrame:
    """Ticked rows with the start of their tick as event time, joined by the closing row."""
    start = F.timestamp_seconds(F.lit(int(DEFAULT_ORIGIN.timestamp())) + (F.col("tick") - 1) * DEFAULT_TICK_SECONDS)
    # Spark drops rows without a key before it looks at their time, so the closing row has one.
    closing = closing.select(F.col("closing").alias(time), F.lit("0").cast(stream.schema[key].dataType).alias(key))
    rows = stream.unionByName(closing, allowMissingColumns=True)
    rows = with_tick(rows, time).withColumn("start", start).withWatermark("start", delay)
    return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in rows.columns])


def same_tick_left_join(left: DataFrame, right: DataFrame, times: tuple[str, str], key: str, work: str, delay: str = "1 hour") -> DataFrame:
    """Join two streams on ``key`` within the same tick, keeping left rows without a partner.

    ``times`` are the time columns that ticks go by.  Rows may come up to ``delay`` after
    later ones; a left row without a partner is reported once nothing more can match it, and
    forgotten.  When all input is read, a closing row on both sides moves time on, and a second
    one lets the join report the rows that were still waiting.  Columns come as ``left_...`` and ``right_...``.
    """
    spark, files = left.sparkSession, FileSystem(left.sparkSession, work)
    files.mkdirs(f"{work}/closing")

    def run() -> None:
        closing = spark.readStream.schema("closing timestamp").parquet(f"{work}/closing")
        a, b = _timed(left, times[0], key, "left", closing, delay), _timed(right, times[1], key, "right", closing, delay)
        both = a.join(b, (a[f"left_{key}"] == b[f"right_{key}"]) & (a["left_start"] == b["right_start"]), "left_outer")
        query = (both.writeStream.format("parquet").option("path", f"{work}/joined").option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    run()
    for _ in range(2):
        spark.range(1).select(F.lit(CLOSING_TIME).cast("timestamp").alias("closing")).write.mode("append").parquet(f"{work}/closing")
        run()
    return spark.read.parquet(f"{work}/joined").where(F.col("left_start") < F.lit(CLOSING_TIME).cast("timestamp"))


def views_with_posts(views: DataFrame, posts: DataFrame, work: str) -> DataFrame:
    """Every view of a stream beside the posts that its user wrote in the same tick."""
    joined = same_tick_left_join(views, posts, ("arrival_time", "posted_at"), "user_id", work)
    return joined.select(F.col("left_tick").alias("tick"), F.col("left_user_id").alias("user_id"), F.col("left_url").alias("url"),
                         F.col("left_view_time").alias("view_time"), F.col("right_post_id").alias("post_id"))


# ----------------------------------------------------------------- table jobs

def log_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log traffic of a stream that was stopped after half of the lines and started again."""
    path, work = f"{folder.rstrip('/')}/access_log.parquet", scratch_path(spark, "log-traffic")
    half = read_table(spark, folder, "access_log").count() // 2
    if half:
        log_traffic(stream_rows(spark, path, LOG_SCHEMA, until=half), work)
    return log_traffic(stream_rows(spark, path, LOG_SCHEMA), work)


def views_with_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    views = stream_table(spark, folder, "page_views", PAGE_VIEW_SCHEMA)
    posts = stream_table(spark, folder, "posts", T.StructType([f for f in POST_SCHEMA if f.name in ("post_id", "posted_at", "user_id")]))
    return views_with_posts(views, posts, scratch_path(spark, "views-with-posts"))


LOG_TRAFFIC_SQL = r"""
WITH m AS (
  SELECT regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"',
                        ['ip','ident','user','time','request','status','bytes']) AS g
  FROM access_log WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'))
SELECT time_bucket(INTERVAL 15 MINUTE, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z')) AS window_start, count(*) AS requests,
       count(DISTINCT g.ip) AS clients, CAST(sum(CASE WHEN g.bytes = '-' THEN 0 ELSE CAST(g.bytes AS BIGINT) END) AS BIGINT) AS bytes
FROM m WHERE try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL GROUP BY ALL
"""

VIEWS_WITH_POSTS_SQL = """
WITH v AS (SELECT *, (epoch_us(arrival_time) - epoch_us(TIMESTAMPTZ '2026-03-02 04:00:00+00')) // 60000000 + 1 AS tick
           FROM page_views WHERE arrival_time >= TIMESTAMPTZ '2026-03-02 04:00:00+00'),
p AS (SELECT *, (epoch_us(posted_at) - epoch_us(TIMESTAMPTZ '2026-03-02 04:00:00+00')) // 60000000 + 1 AS tick
      FROM posts WHERE posted_at >= TIMESTAMPTZ '2026-03-02 04:00:00+00')
SELECT v.tick, v.user_id, v.url, v.view_time, p.post_id FROM v LEFT JOIN p ON v.user_id = p.user_id AND v.tick = p.tick
"""
