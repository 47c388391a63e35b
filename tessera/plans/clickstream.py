"""Per-tick and windowed reports over the page-view and post streams.

Page views are ticked by arrival time (the order in which the site received them),
posts by posting time; ticks are one minute from the streams' origin.  Every job
here is a function of a ticked DataFrame, so it runs the same on a stored table
and on micro-batches of a live stream (see ``tessera.streaming``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import words
from tessera.operators.iterate import checkpointed
from tessera.operators.relational import cogroup
from tessera.session import read_table
from tessera.streaming.ticks import (
    counts_per_tick_with_zeros,
    expand_to_windows,
    last_tick,
    partial_counts,
    round_up,
    running_totals,
    state_with_expiry,
    tick_grid,
    tick_time_range,
    with_tick,
)

# Fixed watch list of the watch-list report: user id and display name.
WATCHLIST = ((1, "user-1"), (2, "user-2"), (3, "user-3"), (4, "user-4"), (5, "user-5"))


def ticked_views(spark: SparkSession, folder: str) -> DataFrame:
    return with_tick(read_table(spark, folder, "page_views"), "arrival_time")


def ticked_posts(spark: SparkSession, folder: str) -> DataFrame:
    return with_tick(read_table(spark, folder, "posts"), "posted_at")


# ----------------------------------------------------------------- per tick

def tick_counts(views: DataFrame) -> DataFrame:
    return counts_per_tick_with_zeros(views, last_tick(views), "views")


def reduce_by_key(views: DataFrame) -> DataFrame:
    """Per tick and user (null is a key): views, non-200 views and distinct urls.

    The distinct count is the size of the per-(tick, user) url set, which streaming
    aggregations support (distinct aggregates are not)."""
    return views.groupBy("tick", "user_id").agg(
        F.count("*").alias("views"),
        F.count_if(F.col("status") != 200).alias("errors"),
        F.size(F.collect_set("url")).cast("bigint").alias("urls"),
    )


def same_batch_join(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Pairs of a view and a post by the same (non-null) user in the same tick."""
    v = views.where(F.col("user_id").isNotNull()).select("tick", "user_id", "url", "view_time")
    p = posts.where(F.col("user_id").isNotNull()).select("tick", "user_id", "post_id")
    return v.join(p, ["tick", "user_id"]).select("tick", "user_id", "url", "view_time", "post_id")


def same_batch_cogroup(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tick and user: sorted urls viewed (repeats kept) and sorted post ids."""
    grouped = cogroup(
        {"urls": views.select("tick", "user_id", F.col("url").alias("value")),
         "post_ids": posts.select("tick", "user_id", F.col("post_id").alias("value"))},
        ["tick", "user_id"],
    )
    return grouped.select("tick", "user_id", F.sort_array("urls").alias("urls"),
                          F.sort_array("post_ids").alias("post_ids"))


def union_counts(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Views, posts and their sum per tick of the merged activity stream."""
    last = last_tick(views, posts)
    both = views.select("tick", F.lit(1).alias("v"), F.lit(0).alias("p")).unionByName(
        posts.select("tick", F.lit(0).alias("v"), F.lit(1).alias("p")))
    counts = both.groupBy("tick").agg(F.sum("v").alias("views"), F.sum("p").alias("posts"))
    return tick_grid(views.sparkSession, last).join(counts, "tick", "left").select(
        "tick",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        (F.coalesce("views", F.lit(0)) + F.coalesce("posts", F.lit(0))).cast("bigint").alias("events"),
    )


def slice_ticks(views: DataFrame, first: int = 60, last: int = 120) -> DataFrame:
    """Rows of ticks ``first..last`` inclusive (a pruning filter on the tick)."""
    return views.where(F.col("tick").between(first, last)).select(
        "tick", "view_time", "url", "status", "zip_code", "user_id")


def watchlist(views: DataFrame) -> DataFrame:
    """Per tick, views by users of the fixed watch list."""
    spark = views.sparkSession
    watch = spark.createDataFrame(list(WATCHLIST), "user_id bigint, name string")
    ids = [u for u, _ in WATCHLIST]
    counts = views.where(F.col("user_id").isin(ids)).groupBy("tick", "user_id").agg(
        F.count("*").alias("views"))
    # The watch list is a fixed five-row table.
    return counts.join(F.broadcast(watch), "user_id").select("tick", "user_id", "name", "views")


def grep_counts(posts: DataFrame, term: str = "an") -> DataFrame:
    """Posts whose text contains ``term`` (case-sensitive) per tick, zeros included."""
    last = last_tick(posts)
    counts = posts.groupBy("tick").agg(
        F.count_if(F.coalesce(F.col("text").contains(term), F.lit(False))).alias("matches"))
    return tick_grid(posts.sparkSession, last).join(counts, "tick", "left").select(
        "tick", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


# ----------------------------------------------------------------- windows

def window_count(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    last = last_tick(views)
    per_tick = views.groupBy("tick").agg(F.count("*").alias("c"))
    win = expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick").agg(
        F.sum("c").alias("views"))
    grid = tick_grid(views.sparkSession, last, slide, "window_end_tick")
    return grid.join(win, "window_end_tick", "left").select(
        "window_end_tick", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


def window_counts_by(views: DataFrame, key: str, width: int, slide: int, last: int | None) -> DataFrame:
    """Rows per window and key (stored tables and live streams alike)."""
    per_tick = partial_counts(views, [key])
    return expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick", key).agg(
        F.sum("c").cast("bigint").alias("views"))


def window_gapped(views: DataFrame, width: int = 2, slide: int = 3) -> DataFrame:
    return window_counts_by(views, "url", width, slide, last_tick(views))


def window_group_by_key(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    """Per window and non-null user: the urls viewed, sorted, repeats kept.

    Views are first counted per (tick, user, url), so each window holds one row per
    distinct url rather than one per view.
    """
    last = last_tick(views)
    per_tick = views.where(F.col("user_id").isNotNull()).groupBy("tick", "user_id", "url").agg(
        F.count("*").alias("c"))
    win = expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick", "user_id", "url").agg(
        F.sum("c").alias("c"))
    grouped = win.groupBy("window_end_tick", "user_id").agg(
        F.sort_array(F.collect_list(F.struct("url", "c"))).alias("_u"))
    return grouped.select(
        "window_end_tick", "user_id",
        F.flatten(F.transform("_u", lambda s: F.array_repeat(s["url"], s["c"].cast("int")))).alias("urls"))


def window_incremental(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    """Windowed counts per url for every url already seen, zeros kept.

    Equivalent to adding entering and subtracting leaving ticks without
    filtering: a url stays (at zero) once it has been seen.  Each url's rows run
    from the first window end at or after its first tick to the last window end.
    """
    last = last_tick(views)
    counts = window_counts_by(views, "url", width, slide, last)
    first_seen = views.groupBy("url").agg(F.min("tick").alias("first"))
    end = round_up(last, slide)
    start = (F.ceil(F.col("first") / F.lit(slide)) * F.lit(slide)).cast("bigint")
    grid = first_seen.select(
        "url", F.explode(F.sequence(start, F.lit(end).cast("bigint"), F.lit(slide).cast("bigint"))).alias(
            "window_end_tick"))
    return grid.join(counts, ["window_end_tick", "url"], "left").select(
        "window_end_tick", "url", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


def running_state(views: DataFrame) -> DataFrame:
    """Running view count per url, emitted at every tick from the url's first view."""
    return running_totals(views, "url", last_tick(views)).select("tick", "url", "total")


def state_expiry(views: DataFrame, idle_ticks: int = 2) -> DataFrame:
    return state_with_expiry(views, "user_id", last_tick(views), idle_ticks).select("tick", "user_id", "total")


def page_counts(views: DataFrame, width: int = 10, slide: int = 2) -> DataFrame:
    """Views per url per tick (kind 'tick') and per sliding window (kind 'window')."""
    last = last_tick(views)
    per_tick = views.groupBy("tick", "url").agg(F.count("*").alias("c"))
    ticks = per_tick.select(F.lit("tick").alias("kind"), "tick", "url", F.col("c").cast("bigint").alias("views"))
    wins = expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick", "url").agg(
        F.sum("c").cast("bigint").alias("views")).select(
        F.lit("window").alias("kind"), F.col("window_end_tick").alias("tick"), "url", "views")
    return ticks.unionByName(wins)


def error_rate(views: DataFrame, width: int = 30, slide: int = 2, threshold: float = 0.05) -> DataFrame:
    """Share of non-200 views per zip code over sliding windows, flagged above ``threshold``."""
    last = last_tick(views)
    per_tick = views.groupBy("tick", "zip_code").agg(
        F.count("*").alias("c"), F.count_if(F.col("status") != 200).alias("e"))
    win = expand_to_windows(per_tick, width, slide, last).groupBy("window_end_tick", "zip_code").agg(
        F.sum("c").alias("views"), F.sum("e").alias("errors"))
    rate = F.col("errors") / F.col("views")
    return win.select("window_end_tick", "zip_code", F.col("views").cast("bigint").alias("views"),
                      rate.alias("error_rate"), (rate > threshold).alias("flagged"))


def active_users(views: DataFrame, width: int = 15, slide: int = 2) -> DataFrame:
    """Distinct non-null users per sliding window, empty windows included."""
    last = last_tick(views)
    seen = views.where(F.col("user_id").isNotNull()).select("tick", "user_id").distinct()
    win = expand_to_windows(seen, width, slide, last).select("window_end_tick", "user_id").distinct()
    counts = win.groupBy("window_end_tick").agg(F.count("*").alias("active_users"))
    grid = tick_grid(views.sparkSession, last, slide, "window_end_tick")
    return grid.join(counts, "window_end_tick", "left").select(
        "window_end_tick", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))


def trending_tags(posts: DataFrame, widths=(60, 10), top: int = 5) -> DataFrame:
    """Top tags over the last ``w`` ticks at every tick, with the distinct tag count.

    Tags are space-separated tokens starting with ``#``, case kept.  Tag counts
    are reduced per tick before being copied into the windows, and the top-k
    filter on ``row_number`` becomes a per-partition group limit.
    """
    last = last_tick(posts)
    tags = posts.select("tick", F.explode(F.split(F.coalesce("text", F.lit("")), " ")).alias("tag")).where(
        F.col("tag").startswith("#"))
    per_tick = tags.groupBy("tick", "tag").agg(F.count("*").alias("c"))
    outs = []
    for w in widths:
        win = expand_to_windows(per_tick, w, 1, last).groupBy("window_end_tick", "tag").agg(
            F.sum("c").alias("uses"))
        win = win.select("*", F.count("*").over(Window.partitionBy("window_end_tick")).alias("distinct_tags"))
        ranked = win.withColumn(
            "rank", F.row_number().over(Window.partitionBy("window_end_tick").orderBy(F.desc("uses"), "tag")))
        outs.append(ranked.where(F.col("rank") <= top).select(
            F.col("window_end_tick").alias("tick"), F.lit(w).cast("int").alias("width"),
            F.col("rank").cast("int").alias("rank"), "tag", F.col("uses").cast("bigint").alias("uses"),
            F.col("distinct_tags").cast("bigint").alias("distinct_tags")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def word_totals(posts: DataFrame) -> DataFrame:
    """Running word counts reduced to their final state: total and last tick seen.

    Words are tokens of the text split on single spaces, empty tokens dropped.
    Works on a streaming DataFrame as a stateful aggregation.
    """
    toks = posts.select("tick", F.explode(F.split(F.coalesce("text", F.lit("")), " ")).alias("word")).where(
        F.col("word") != "")
    return toks.groupBy("word").agg(F.count("*").alias("n"), F.max("tick").alias("last_tick"))


# ----------------------------------------------------------------- sketches

def distinct_sketch(posts: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct posting users per tick and overall: HyperLogLog estimate and exact count.

    Per-tick sketches are merged for the overall row; the exact overall count is a
    separate distinct aggregation.
    """
    per_tick = posts.groupBy("tick").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sk"), F.countDistinct("user_id").alias("exact_users"))
    sketch_row = per_tick.agg(F.hll_union_agg("sk").alias("sk"), F.lit(None).cast("bigint").alias("exact_users"))
    exact_row = posts.agg(F.lit(None).cast("binary").alias("sk"), F.countDistinct("user_id").alias("exact_users"))
    # Two single-row aggregates combined into one row.
    overall = sketch_row.unionByName(exact_row).agg(
        F.first("sk", ignorenulls=True).alias("sk"), F.max("exact_users").alias("exact_users")).select(
        F.lit(None).cast("bigint").alias("tick"), F.hll_sketch_estimate("sk").alias("approx_users"), "exact_users")
    ticks = per_tick.select("tick", F.hll_sketch_estimate("sk").alias("approx_users"), "exact_users")
    return ticks.unionByName(overall).select("tick", F.col("approx_users").cast("bigint").alias("approx_users"),
                                             F.col("exact_users").cast("bigint").alias("exact_users"))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch with error ``eps`` and failure ``delta``."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def heavy_hitters(posts: DataFrame, eps: float = 0.01, delta: float = 0.001, share: float = 0.001,
                  top: int = 10, seed: int = 7) -> DataFrame:
    """Top posting users per tick and overall from a count-min sketch, beside the
    exact top list.

    The sketch is a table ``(tick, row, bucket, count)``: each post adds one to one
    bucket per row.  Posts are counted by tick and user first, in the only scan, and all
    else starts from these counts.  Sketches merge by summing buckets (the overall
    sketch sums the ticks).  A user's estimate is the minimum over rows of its buckets,
    found by an equi-join from the user's (row, bucket) cells to the sketch.
    """
    depth, width = count_min_shape(eps, delta)
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    users_tick = checkpointed(posts.groupBy("tick", "user_id").agg(F.count("*").alias("count")))
    users_all = users_tick.groupBy("user_id").agg(F.sum("count").alias("count")).select(
        F.lit(-1).cast("bigint").alias("tick"), "user_id", "count")
    users = users_tick.unionByName(users_all)
    cells = users.select("tick", "user_id", "count", F.explode(rows).alias("row")).select(
        "tick", "user_id", "count", "row",
        F.pmod(F.xxhash64(F.lit(seed), F.col("row"), F.col("user_id")), F.lit(width)).alias("bucket"))
    sketch_tick = cells.where("tick >= 0").groupBy("tick", "row", "bucket").agg(F.sum("count").alias("cnt"))
    sketch_all = sketch_tick.groupBy("row", "bucket").agg(F.sum("cnt").alias("cnt")).select(
        F.lit(-1).cast("bigint").alias("tick"), "row", "bucket", "cnt")
    sketch = sketch_tick.unionByName(sketch_all)

    estimates = cells.drop("count").join(sketch, ["tick", "row", "bucket"]).groupBy("tick", "user_id").agg(
        F.min("cnt").alias("count"))
    scope_size = users.groupBy("tick").agg(F.sum("count").alias("posts"))
    eligible = estimates.join(scope_size, "tick").where(F.col("count") >= F.lit(share) * F.col("posts"))
    w = Window.partitionBy("tick").orderBy(F.desc("count"), "user_id")
    approx = eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "tick", F.lit("sketch").alias("method"), "rank", "user_id", "count")

    exact = users.withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= top).select("tick", F.lit("exact").alias("method"), "rank", "user_id", "count")
    out = approx.unionByName(exact)
    return out.select(F.when(F.col("tick") >= 0, F.col("tick")).alias("tick"), "method",
                      F.col("rank").cast("int").alias("rank"), "user_id", F.col("count").cast("bigint").alias("count"))


# ----------------------------------------------------------------- table jobs

def tick_counts_job(spark, folder):
    return tick_counts(ticked_views(spark, folder))


def reduce_by_key_job(spark, folder):
    return reduce_by_key(ticked_views(spark, folder))


def window_count_job(spark, folder):
    return window_count(ticked_views(spark, folder))


def window_gapped_job(spark, folder):
    return window_gapped(ticked_views(spark, folder))


def window_group_by_key_job(spark, folder):
    return window_group_by_key(ticked_views(spark, folder))


def window_incremental_job(spark, folder):
    return window_incremental(ticked_views(spark, folder))


def running_state_job(spark, folder):
    return running_state(ticked_views(spark, folder))


def state_expiry_job(spark, folder):
    return state_expiry(ticked_views(spark, folder))


def same_batch_join_job(spark, folder):
    return same_batch_join(ticked_views(spark, folder), ticked_posts(spark, folder))


def same_batch_cogroup_job(spark, folder):
    return same_batch_cogroup(ticked_views(spark, folder), ticked_posts(spark, folder))


def union_job(spark, folder):
    return union_counts(ticked_views(spark, folder), ticked_posts(spark, folder))


def slice_job(spark, folder):
    views = read_table(spark, folder, "page_views").where(tick_time_range("arrival_time", 60, 120))
    return slice_ticks(with_tick(views, "arrival_time"), 60, 120)


def watchlist_job(spark, folder):
    return watchlist(ticked_views(spark, folder))


def grep_job(spark, folder):
    return grep_counts(ticked_posts(spark, folder), "an")


def page_counts_job(spark, folder):
    return page_counts(ticked_views(spark, folder))


def error_rate_job(spark, folder):
    return error_rate(ticked_views(spark, folder))


def active_users_job(spark, folder):
    return active_users(ticked_views(spark, folder))


def trending_tags_job(spark, folder):
    return trending_tags(ticked_posts(spark, folder))


def distinct_sketch_job(spark, folder):
    return distinct_sketch(ticked_posts(spark, folder))


def heavy_hitters_job(spark, folder):
    return heavy_hitters(ticked_posts(spark, folder))


# ----------------------------------------------------------------- reference SQL (DuckDB)

_ORIGIN_US = 1772424000000000  # 2026-03-02T04:00Z in epoch microseconds
_TICK_US = 60000000


def _duck_ticked(table: str, time_col: str) -> str:
    return (f"(SELECT *, CAST(floor((epoch_us({time_col}) - {_ORIGIN_US}) / {_TICK_US}) + 1 AS BIGINT) AS tick "
            f"FROM {table} WHERE epoch_us({time_col}) >= {_ORIGIN_US})")


_V = _duck_ticked("page_views", "arrival_time")
_P = _duck_ticked("posts", "posted_at")


def _duck_ends(slide: int, source: str = "v") -> str:
    return (f"(SELECT unnest(range({slide}, CAST(ceil((SELECT max(tick) FROM {source}) / {slide}.0) * {slide} "
            f"AS BIGINT) + 1, {slide})) AS e)")


TICK_COUNTS_SQL = f"""
WITH v AS {_V}, g AS (SELECT unnest(range(1, (SELECT max(tick) FROM v) + 1)) AS tick)
SELECT g.tick, count(v.tick) AS views FROM g LEFT JOIN v USING (tick) GROUP BY g.tick
"""

REDUCE_BY_KEY_SQL = f"""
WITH v AS {_V}
SELECT tick, user_id, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors,
       count(DISTINCT url) AS urls
FROM v GROUP BY tick, user_id
"""

WINDOW_COUNT_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(2)}
SELECT e.e AS window_end_tick, count(v.tick) AS views
FROM e LEFT JOIN v ON v.tick BETWEEN e.e - 9 AND e.e GROUP BY e.e
"""

WINDOW_GAPPED_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(3)}
SELECT e.e AS window_end_tick, v.url, count(*) AS views
FROM e JOIN v ON v.tick BETWEEN e.e - 1 AND e.e GROUP BY e.e, v.url
"""

WINDOW_GROUP_BY_KEY_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(2)}
SELECT e.e AS window_end_tick, v.user_id, list_sort(list(v.url)) AS urls
FROM e JOIN v ON v.tick BETWEEN e.e - 9 AND e.e WHERE v.user_id IS NOT NULL GROUP BY e.e, v.user_id
"""

SLICE_SQL = f"""
SELECT tick, view_time, url, status, zip_code, user_id FROM {_V} WHERE tick BETWEEN 60 AND 120
"""

UNION_SQL = f"""
WITH v AS {_V}, p AS {_P},
g AS (SELECT unnest(range(1, greatest((SELECT max(tick) FROM v), (SELECT max(tick) FROM p)) + 1)) AS tick),
cv AS (SELECT tick, count(*) AS c FROM v GROUP BY tick), cp AS (SELECT tick, count(*) AS c FROM p GROUP BY tick)
SELECT g.tick, coalesce(cv.c, 0) AS views, coalesce(cp.c, 0) AS posts, coalesce(cv.c, 0) + coalesce(cp.c, 0) AS events
FROM g LEFT JOIN cv USING (tick) LEFT JOIN cp USING (tick)
"""

GREP_SQL = f"""
WITH p AS {_P}, g AS (SELECT unnest(range(1, (SELECT max(tick) FROM p) + 1)) AS tick)
SELECT g.tick, count(p.tick) FILTER (WHERE contains(p.text, 'an')) AS matches
FROM g LEFT JOIN p USING (tick) GROUP BY g.tick
"""

WATCHLIST_SQL = f"""
WITH v AS {_V}, w(user_id, name) AS (VALUES (1, 'user-1'), (2, 'user-2'), (3, 'user-3'), (4, 'user-4'), (5, 'user-5'))
SELECT v.tick, v.user_id, w.name, count(*) AS views FROM v JOIN w ON v.user_id = w.user_id
GROUP BY v.tick, v.user_id, w.name
"""

PAGE_COUNTS_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(2)}
SELECT 'tick' AS kind, tick, url, count(*) AS views FROM v GROUP BY tick, url
UNION ALL
SELECT 'window' AS kind, e.e AS tick, v.url, count(*) AS views
FROM e JOIN v ON v.tick BETWEEN e.e - 9 AND e.e GROUP BY e.e, v.url
"""

ERROR_RATE_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(2)}
SELECT e.e AS window_end_tick, v.zip_code, count(*) AS views,
       count(*) FILTER (WHERE v.status <> 200) / count(*) AS error_rate,
       count(*) FILTER (WHERE v.status <> 200) / count(*) > 0.05 AS flagged
FROM e JOIN v ON v.tick BETWEEN e.e - 29 AND e.e GROUP BY e.e, v.zip_code
"""

ACTIVE_USERS_SQL = f"""
WITH v AS {_V}, e AS {_duck_ends(2)}
SELECT e.e AS window_end_tick, count(DISTINCT v.user_id) AS active_users
FROM e LEFT JOIN v ON v.tick BETWEEN e.e - 14 AND e.e GROUP BY e.e
"""

SAME_BATCH_JOIN_SQL = f"""
SELECT v.tick, v.user_id, v.url, v.view_time, p.post_id
FROM {_V} v JOIN {_P} p ON v.tick = p.tick AND v.user_id = p.user_id
"""

SAME_BATCH_COGROUP_SQL = f"""
WITH v AS {_V}, p AS {_P},
k AS (SELECT tick, user_id FROM v UNION SELECT tick, user_id FROM p),
a AS (SELECT tick, user_id, list_sort(list(url)) AS urls FROM v GROUP BY tick, user_id),
b AS (SELECT tick, user_id, list_sort(list(post_id)) AS post_ids FROM p GROUP BY tick, user_id)
SELECT k.tick, k.user_id, coalesce(a.urls, CAST([] AS VARCHAR[])) AS urls,
       coalesce(b.post_ids, CAST([] AS BIGINT[])) AS post_ids
FROM k LEFT JOIN a ON a.tick = k.tick AND a.user_id IS NOT DISTINCT FROM k.user_id
LEFT JOIN b ON b.tick = k.tick AND b.user_id IS NOT DISTINCT FROM k.user_id
"""

TRENDING_TAGS_SQL = f"""
WITH p AS {_P},
t AS (SELECT tick, unnest(string_split(coalesce(text, ''), ' ')) AS tag FROM p),
c AS (SELECT tick, tag, count(*) AS n FROM t WHERE starts_with(tag, '#') GROUP BY tick, tag),
g AS (SELECT unnest(range(1, (SELECT max(tick) FROM p) + 1)) AS e),
w AS (SELECT unnest([60, 10]) AS width),
win AS (SELECT g.e, w.width, c.tag, sum(c.n) AS uses FROM g, w JOIN c ON c.tick BETWEEN g.e - w.width + 1 AND g.e
        GROUP BY g.e, w.width, c.tag),
r AS (SELECT *, row_number() OVER (PARTITION BY e, width ORDER BY uses DESC, tag) AS rank,
             count(*) OVER (PARTITION BY e, width) AS distinct_tags FROM win)
SELECT e AS tick, CAST(width AS INTEGER) AS width, CAST(rank AS INTEGER) AS rank, tag, CAST(uses AS BIGINT) AS uses,
       distinct_tags
FROM r WHERE rank <= 5
"""
