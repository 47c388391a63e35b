"""Relational reports over the site and ratings tables: latest values, held-out
splits, anti-joins, cogroups, top lists and reproducible samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import sampling
from tessera.operators.relational import anti_join, latest_by
from tessera.session import read_table

# Ratings at or after this instant are held out of the training split.
TRAIN_CUTOFF = dt.datetime(2026, 3, 8, 4, 0, tzinfo=dt.timezone.utc)


def ratings_latest(ratings: DataFrame) -> DataFrame:
    """The latest rating of each (user, product); on equal times the greatest rating."""
    rows = ratings.where(F.col("rating").isNotNull()).select("user_id", "product_id", "rating", "rated_at")
    return latest_by(rows, ["user_id", "product_id"], ["rated_at", "rating"]).select(
        "user_id", "product_id", "rating", "rated_at")


def ratings_train_split(ratings: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Rows before the cutoff whose (user, product) pair has no rating at or after it."""
    ts = F.lit(cutoff).cast("timestamp")
    held = ratings.where(F.col("rated_at") >= ts).select("user_id", "product_id")
    train = ratings.where(F.col("rated_at") < ts)
    return anti_join(train, held, ["user_id", "product_id"]).select(
        "user_id", "product_id", "rating", "rated_at")


def views_of_silent_users(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Page views whose user never posted (null users match only null), every copy kept."""
    cols = ["view_time", "arrival_time", "url", "status", "zip_code", "user_id"]
    return anti_join(views.select(*cols), posts.select("user_id"), ["user_id"])


def user_activity(views: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per user of either table: view and post counts, distinct urls viewed
    (sorted, empty when none) and the first time seen.  One shuffle."""
    v = views.select("user_id", F.lit(1).alias("v"), F.lit(0).alias("p"), "url", F.col("view_time").alias("t"))
    p = posts.select("user_id", F.lit(0).alias("v"), F.lit(1).alias("p"), F.lit(None).cast("string").alias("url"),
                     F.col("posted_at").alias("t"))
    return v.unionByName(p).groupBy("user_id").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("p").cast("bigint").alias("posts"),
        F.sort_array(F.collect_set("url")).alias("urls"), F.min("t").alias("first_seen"))


def top_posters(posts: DataFrame, k: int = 10) -> DataFrame:
    counts = posts.groupBy("user_id").agg(F.count("*").alias("n"))
    w = Window.orderBy(F.desc("n"), "user_id")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "user_id", "n")


# ----------------------------------------------------------------- table jobs

def ratings_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_latest(read_table(spark, folder, "ratings"))


def ratings_train_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_train_split(read_table(spark, folder, "ratings"))


def views_of_silent_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return views_of_silent_users(read_table(spark, folder, "page_views"), read_table(spark, folder, "posts"))


def user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity(read_table(spark, folder, "page_views"), read_table(spark, folder, "posts"))


def top_posters_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_posters(read_table(spark, folder, "posts"), 10)


def sample_bernoulli_job(spark: SparkSession, folder: str) -> DataFrame:
    # A row's place in its file identifies it, however Spark splits the file.
    views = read_table(spark, folder, "page_views").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return sampling.bernoulli(views, 0.01, seed=11, id_cols=["_file", "_row"]).drop("_file", "_row")


def sample_poisson_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.poisson(read_table(spark, folder, "posts"), 0.05, seed=13, id_cols=["post_id"])


def sample_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.exact(read_table(spark, folder, "posts"), 1000, seed=19, id_cols=["post_id"])


RATINGS_TRAIN_SPLIT_SQL = """
SELECT r.user_id, r.product_id, r.rating, r.rated_at FROM ratings r
WHERE r.rated_at < TIMESTAMPTZ '2026-03-08 04:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM ratings h WHERE h.rated_at >= TIMESTAMPTZ '2026-03-08 04:00:00+00'
                  AND h.user_id = r.user_id AND h.product_id = r.product_id)
"""

VIEWS_OF_SILENT_USERS_SQL = """
SELECT v.view_time, v.arrival_time, v.url, v.status, v.zip_code, v.user_id FROM page_views v
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.user_id IS NOT DISTINCT FROM v.user_id)
"""

TOP_POSTERS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, user_id, n FROM (
  SELECT user_id, n, row_number() OVER (ORDER BY n DESC, user_id) AS rank
  FROM (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id)) WHERE rank <= 10
"""

RATINGS_LATEST_SQL = """
SELECT user_id, product_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""

USER_ACTIVITY_SQL = """
WITH k AS (SELECT user_id FROM page_views UNION SELECT user_id FROM posts),
v AS (SELECT user_id, count(*) AS views, list_sort(list(DISTINCT url)) AS urls, min(view_time) AS t
      FROM page_views GROUP BY user_id),
p AS (SELECT user_id, count(*) AS posts, min(posted_at) AS t FROM posts GROUP BY user_id)
SELECT k.user_id, coalesce(v.views, 0) AS views, coalesce(p.posts, 0) AS posts,
       coalesce(v.urls, CAST([] AS VARCHAR[])) AS urls,
       CASE WHEN v.t IS NULL THEN p.t WHEN p.t IS NULL THEN v.t ELSE least(v.t, p.t) END AS first_seen
FROM k LEFT JOIN v ON v.user_id IS NOT DISTINCT FROM k.user_id
LEFT JOIN p ON p.user_id IS NOT DISTINCT FROM k.user_id
"""
