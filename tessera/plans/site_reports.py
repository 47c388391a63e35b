"""Reports that compare page views with each other and with posts by place and by time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.positions import with_global_position
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.relational import gather, spread_join
from tessera.operators.shards import write_shards, zip_shards
from tessera.plans.clickstream import ticked_views
from tessera.session import read_table, scratch_path
from tessera.streaming.panes import window_totals
from tessera.streaming.ticks import expand_to_windows, last_tick

# Difference of local time to UTC, in seconds, by which the site's days are counted.
SITE_UTC_OFFSET = -4 * 3600


def delay_us() -> F.Column:
    """Microseconds from a view to its arrival."""
    return F.unix_micros("arrival_time") - F.unix_micros("view_time")


def slow_deliveries(views: DataFrame, reach: float = 1.5) -> DataFrame:
    """Views whose delay exceeds the upper quartile of their zip code by more than ``reach``
    times the distance between its quartiles.  Views without a zip code are one group."""
    delays = views.select("view_time", "arrival_time", "url", "zip_code", "user_id", delay_us().alias("delay_us"))
    quartiles = exact_quantiles(delays, ["zip_code"], "delay_us", (0.25, 0.75)).groupBy("zip_code").agg(
        F.min("delay_us").alias("q1"), F.max("delay_us").alias("q3"))
    limits = quartiles.select("zip_code", (F.col("q3") + reach * (F.col("q3") - F.col("q1"))).alias("limit_us"))
    # The zip code for unknown places has far more views than any other.
    return spread_join(delays, limits, ["zip_code"], "inner").where("delay_us > limit_us")


def day_change(views: DataFrame) -> DataFrame:
    """Each zip code's views and failures beside those of the day before, also where it had
    views on one of the two days only."""
    day = F.date_from_unix_date(F.floor((F.unix_seconds("view_time") + SITE_UTC_OFFSET) / 86400).cast("int"))
    totals = views.groupBy(day.alias("day"), "zip_code").agg(F.count("*").alias("views"), F.count_if(F.col("status") != 200).alias("errors"))
    earlier = totals.select(F.date_add("day", 1).alias("day"), "zip_code", F.col("views").alias("previous_views"), F.col("errors").alias("previous_errors"))
    # Both sides have a row per day and zip code, so one more aggregation joins them, nulls included.
    both = gather(totals, earlier).groupBy("day", "zip_code").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("views", "errors", "previous_views", "previous_errors")])
    days = totals.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return both.join(F.broadcast(days), (F.col("day") > F.col("first")) & (F.col("day") <= F.col("last"))).drop("first", "last")


def posts_beside_views(posts: DataFrame, views: DataFrame) -> DataFrame:
    """The first post beside the first page view, the second beside the second, and so on,
    as far as both tables go."""
    a = with_global_position(posts.select("posted_at", "post_id"), ["posted_at", "post_id"])
    order = ["arrival_time", "view_time", "url", "status", "zip_code", "user_id"]
    b = with_global_position(views.select(*order), order)
    return a.join(b, "position").select((F.col("position") + 1).alias("position"), "post_id", "posted_at", "arrival_time", "url")


def last_view_before_post(posts: DataFrame, views: DataFrame, work: str, shards: int | None = None) -> DataFrame:
    """Each post with the view by its author that came last before it, or nulls.

    Both tables are stored in shards by user below ``work``; matching shards are then merged
    in the order of time, without another shuffle.
    """
    shards = shards or max(8, int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    name = uuid.uuid4().hex[:12]
    columns = ["user_id", "at", "is_post", "post_id", "view"]
    posts = posts.select("*", F.col("posted_at").alias("at"), F.lit(1).alias("is_post"),
                         F.lit(None).cast("struct<view_time: timestamp, url: string>").alias("view"))
    # Of several views at one time, the one with the smallest url counts.
    views = views.where("user_id is not null").groupBy("user_id", "view_time").agg(F.min("url").alias("url")).select(
        "user_id", F.col("view_time").alias("at"), F.lit(0).alias("is_post"), F.lit(None).cast("bigint").alias("post_id"), F.struct("view_time", "url").alias("view"))
    rows = zip_shards(*(write_shards(table.select(*columns), f"{work}/{side}", f"{side}_{name}", "user_id", shards)
                        for side, table in (("posts", posts), ("views", views))))
    before = Window.partitionBy("user_id").orderBy("at", "is_post").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("last", F.last("view", ignorenulls=True).over(before)).where("is_post = 1")
    return found.select("post_id", "user_id", F.col("at").alias("posted_at"), "last.view_time", "last.url",
                        (F.unix_micros("at") - F.unix_micros("last.view_time")).alias("gap_us"))


def longest_delays(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    """The longest delay in each sliding window of ticks that has views."""
    per_tick = views.groupBy("tick").agg(F.max(delay_us()).alias("max_delay_us"))
    return window_totals(per_tick, "max_delay_us", F.max, width, slide, last_tick(views))


def status_frequencies(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    """How often each status occurs in each sliding window; statuses without views are absent."""
    per_tick = views.groupBy("tick", "status").agg(F.count("*").alias("n"))
    return expand_to_windows(per_tick, width, slide, last_tick(views)).groupBy("window_end_tick", "status").agg(F.sum("n").alias("views"))


# ----------------------------------------------------------------- table jobs

def slow_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return slow_deliveries(read_table(spark, folder, "page_views"))


def day_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return day_change(read_table(spark, folder, "page_views"))


def posts_beside_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return posts_beside_views(read_table(spark, folder, "posts"), read_table(spark, folder, "page_views"))


def last_view_before_post_job(spark: SparkSession, folder: str) -> DataFrame:
    return last_view_before_post(read_table(spark, folder, "posts"), read_table(spark, folder, "page_views"), scratch_path(spark, "user-shards"))


def longest_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_delays(ticked_views(spark, folder))


def status_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_frequencies(ticked_views(spark, folder))


SLOW_DELIVERIES_SQL = """
WITH v AS (SELECT *, epoch_us(arrival_time) - epoch_us(view_time) AS delay_us FROM page_views),
n AS (SELECT zip_code, delay_us, row_number() OVER (PARTITION BY zip_code ORDER BY delay_us) - 1 AS i,
             count(*) OVER (PARTITION BY zip_code) AS n FROM v),
q AS (SELECT zip_code, max(delay_us) FILTER (WHERE i = n // 4) AS q1, max(delay_us) FILTER (WHERE i = 3 * n // 4) AS q3 FROM n GROUP BY zip_code)
SELECT v.view_time, v.arrival_time, v.url, v.zip_code, v.user_id, v.delay_us, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS limit_us
FROM v JOIN q ON v.zip_code IS NOT DISTINCT FROM q.zip_code WHERE v.delay_us > q3 + 1.5 * (q3 - q1)
"""

DAY_CHANGE_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', view_time) - INTERVAL 4 HOUR AS DATE) AS day, zip_code, count(*) AS views,
                  count(*) FILTER (WHERE status <> 200) AS errors FROM page_views GROUP BY ALL),
p AS (SELECT day + 1 AS day, zip_code, views, errors FROM t)
SELECT coalesce(t.day, p.day) AS day, coalesce(t.zip_code, p.zip_code) AS zip_code, coalesce(t.views, 0) AS views, coalesce(t.errors, 0) AS errors,
       coalesce(p.views, 0) AS previous_views, coalesce(p.errors, 0) AS previous_errors
FROM t FULL JOIN p ON t.day = p.day AND t.zip_code IS NOT DISTINCT FROM p.zip_code
WHERE coalesce(t.day, p.day) > (SELECT min(day) FROM t) AND coalesce(t.day, p.day) <= (SELECT max(day) FROM t)
"""

POSTS_BESIDE_VIEWS_SQL = """
WITH a AS (SELECT row_number() OVER (ORDER BY posted_at NULLS FIRST, post_id NULLS FIRST) AS position, post_id, posted_at FROM posts),
b AS (SELECT row_number() OVER (ORDER BY arrival_time NULLS FIRST, view_time NULLS FIRST, url NULLS FIRST, status NULLS FIRST,
             zip_code NULLS FIRST, user_id NULLS FIRST) AS position, arrival_time, url FROM page_views)
SELECT position, post_id, posted_at, arrival_time, url FROM a JOIN b USING (position)
"""

LAST_VIEW_SQL = """
WITH v AS (SELECT user_id, view_time, min(url) AS url FROM page_views WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT p.post_id, p.user_id, p.posted_at, v.view_time, v.url, epoch_us(p.posted_at) - epoch_us(v.view_time) AS gap_us
FROM posts p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.posted_at >= v.view_time
"""

# Ticks of one minute from the streams' origin, and the windows of ten ticks every two that hold them.
_WINDOWED_VIEWS = """
WITH t AS (SELECT *, (epoch_us(arrival_time) - epoch_us(TIMESTAMPTZ '2026-03-02 04:00:00+00')) // 60000000 + 1 AS tick
           FROM page_views WHERE arrival_time >= TIMESTAMPTZ '2026-03-02 04:00:00+00'),
w AS (SELECT unnest(range((tick + 1) // 2 * 2, tick + 10, 2)) AS window_end_tick, * FROM t)
"""

LONGEST_DELAYS_SQL = _WINDOWED_VIEWS + """
SELECT window_end_tick, max(epoch_us(arrival_time) - epoch_us(view_time)) AS max_delay_us FROM w
WHERE window_end_tick <= (SELECT (max(tick) + 1) // 2 * 2 FROM t) GROUP BY ALL
"""

STATUS_FREQUENCIES_SQL = _WINDOWED_VIEWS + """
SELECT window_end_tick, status, count(*) AS views FROM w
WHERE window_end_tick <= (SELECT (max(tick) + 1) // 2 * 2 FROM t) GROUP BY ALL
"""
