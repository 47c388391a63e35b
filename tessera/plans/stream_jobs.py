"""Stream jobs that run as Structured Streaming queries or per-chunk micro-batches
over the stored tables (each table file read as a stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.clickstream import ticked_views, word_totals
from tessera.session import read_table, scratch_path
from tessera.streaming.load_chunks import incremental_load
from tessera.streaming.runners import PAGE_VIEW_SCHEMA, POST_SCHEMA, run_stateful, stream_table, write_tick_folders
from tessera.streaming.state import run_tick_counts, running_totals
from tessera.streaming.ticks import last_tick, with_tick

# Files that one micro-batch of a streamed table takes in.
FILES_PER_BATCH = 1000

# Intervals per chunk of the registered incremental-load run (one day of files).
REGISTERED_CHUNK_INTERVALS = 96


def live_word_count(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running word counts kept in streaming state; returns ``word, n, last_tick``."""
    work = scratch_path(spark, "live-word-count")
    posts = stream_table(spark, folder, "posts", POST_SCHEMA, files_per_batch)
    return run_stateful(with_tick(posts, "posted_at"), word_totals, f"{work}/out", f"{work}/checkpoint")


def live_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return live_word_count(spark, folder)


def running_state(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running view count per url with the counts kept in streaming state; every
    known url is reported at every tick."""
    views = stream_table(spark, folder, "page_views", PAGE_VIEW_SCHEMA, files_per_batch)
    counts = run_tick_counts(with_tick(views, "arrival_time"), "url", scratch_path(spark, "url-running-count"))
    last = last_tick(with_tick(read_table(spark, folder, "page_views").select("arrival_time"), "arrival_time"))
    return running_totals(counts, "url", last).select("tick", "url", "total")


def running_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_state(spark, folder)


def file_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    views = ticked_views(spark, folder)
    return write_tick_folders(views, scratch_path(spark, "view-ticks"), last_tick(views))


def load_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load run in two sittings (stopped half way, then resumed)."""
    records = read_table(spark, folder, "call_records")
    work = scratch_path(spark, "load-incremental")
    incremental_load(spark, records, work, REGISTERED_CHUNK_INTERVALS, max_chunks=4)
    return incremental_load(spark, records, work, REGISTERED_CHUNK_INTERVALS)


def url_totals(stream: DataFrame) -> DataFrame:
    """Running per-url view count (state kept per url)."""
    return stream.groupBy("url").agg(F.count("*").alias("total"))
