"""Active station load maintained chunk by chunk as call-record files arrive.

Files are taken in file-name (time) order, a chunk at a time; all files of one
15-minute interval always fall in the same chunk, so no interval is split.  The
state carried between chunks is small and explicit:

* per station: its first and last interval with records;
* per station: the subscribers still active at that last interval (open spans).

For a new chunk, the carried subscribers re-enter as open spans at the station's
last interval (the boundary interval of the previous chunk), the chunk's
records add their spans, and the shared span/delta computation of
``tessera.plans.cellular`` yields load rows for every later interval.  The
boundary row itself was already complete and is kept.

Each chunk writes its load rows and the new state to a folder of its own; a manifest,
written last, lists the chunks that hold and the files each was made from.  A stopped
job resumes after the last chunk in it.  When files have arrived since, for intervals
already done too, the chunks from the first changed interval on are made anew.  After
every chunk the stored rows equal the one-shot load over the files seen so far.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions import file_start_local
from tessera.plans.cellular import interval_summaries, load_from_spans, presence_spans
from tessera.session import FileSystem


def file_intervals(records: DataFrame) -> list[Row]:
    """One row per interval that has files, in time order: its ``start`` (seconds), first and
    last file name, and the number and a digest of its files.

    What reaches the driver grows with the time covered, not with the records or files.
    """
    files = records.select("file_name").distinct().select(
        "file_name", file_start_local("file_name").cast("long").alias("start")).where("start is not null")
    return files.groupBy("start").agg(
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        F.count("*").alias("files"), F.bit_xor(F.xxhash64("file_name")).alias("digest")).orderBy("start").collect()


def _contents(intervals: list[Row]) -> list[int]:
    """Number and digest of the files of some intervals, to tell whether they have changed."""
    return [sum(i["files"] for i in intervals), reduce(xor, (i["digest"] for i in intervals), 0)]


def _unchanged(chunks: list[dict], intervals: list[Row]) -> tuple[list[dict], list[Row]]:
    """The leading chunks whose files are still the same, and the intervals after them."""
    for n, chunk in enumerate(chunks):
        covered = [i for i in intervals if i["start"] <= chunk["last"]]
        if _contents(covered) != chunk["files"]:
            return chunks[:n], intervals
        intervals = intervals[len(covered):]
    return chunks, intervals


def _manifest(spark: SparkSession, fs: FileSystem, folder: str) -> tuple[int, list[dict]]:
    """Number and chunks of the newest manifest in ``folder``."""
    numbers = [int(name) for name in fs.list_names(folder) if name.isdigit()]
    if not numbers:
        return -1, []
    return max(numbers), json.loads(spark.read.text(f"{folder}/{max(numbers)}", wholetext=True).first()[0])


def _commit(fs: FileSystem, folder: str, number: int, chunks: list[dict]) -> None:
    """Write a manifest under a temporary name, so that a half-written one never counts."""
    fresh = f"{folder}/_{uuid.uuid4().hex}"
    fs.write_text(fresh, json.dumps(chunks))
    if not fs.rename(fresh, f"{folder}/{number}"):
        raise RuntimeError(f"manifest {number} in {folder} was written by another run")


def process_chunk(records: DataFrame, stations: DataFrame | None, carried: DataFrame | None
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One chunk: (new load rows, new station ranges, new carried subscribers)."""
    summaries = interval_summaries(records)
    new_ranges = summaries.groupBy("station_id").agg(
        F.min("interval_start").alias("first_interval"), F.max("interval_start").alias("last_interval"))
    if stations is not None:
        carried_rows = carried.join(stations.select("station_id", "last_interval"), "station_id").select(
            "station_id", "imsi", F.col("last_interval").alias("interval_start"), F.lit(False).alias("ended"))
        summaries = summaries.unionByName(carried_rows)
        prev = stations.select("station_id", F.col("first_interval").alias("pf"), F.col("last_interval").alias("pl"))
        ranges = new_ranges.join(prev, "station_id", "left").select(
            "station_id", F.coalesce("pl", "first_interval").alias("first_interval"), "last_interval", "pl")
    else:
        ranges = new_ranges.select("*", F.lit(None).cast("timestamp").alias("pl"))
    spans = presence_spans(summaries)
    load = load_from_spans(spans, ranges.select("station_id", "first_interval", "last_interval"))
    load = load.join(ranges.select("station_id", "pl"), "station_id").where(
        F.col("pl").isNull() | (F.col("interval_start") > F.col("pl"))).drop("pl")
    touched = ranges.select("station_id")
    open_now = spans.where(F.col("span_end").isNull()).select("station_id", "imsi").join(touched, "station_id")
    merged_ranges = new_ranges
    merged_carried = open_now
    if stations is not None:
        keep = stations.join(touched, "station_id", "left_anti")
        merged_ranges = new_ranges.join(stations.select("station_id", F.col("first_interval").alias("pf")),
                                        "station_id", "left").select(
            "station_id", F.coalesce("pf", "first_interval").alias("first_interval"), "last_interval"
        ).unionByName(keep.select("station_id", "first_interval", "last_interval"))
        merged_carried = open_now.unionByName(carried.join(touched, "station_id", "left_anti"))
    return load, merged_ranges, merged_carried


def incremental_load(spark: SparkSession, records: DataFrame, work_dir: str, chunk_intervals: int = 4,
                     max_chunks: int | None = None) -> DataFrame:
    """Process (or resume processing) ``records`` chunk by chunk under ``work_dir``.

    ``records`` holds all files that have arrived so far, those of earlier calls included.
    ``max_chunks`` stops after that many chunks in this call (to model a stop); calling
    again resumes.  Returns the load rows stored so far.
    """
    fs = FileSystem(spark, work_dir)
    manifests = f"{work_dir}/manifests"
    fs.mkdirs(manifests)
    number, chunks = _manifest(spark, fs, manifests)
    chunks, todo = _unchanged(chunks, file_intervals(records))
    groups = [todo[i:i + chunk_intervals] for i in range(0, len(todo), chunk_intervals)]
    start = file_start_local("file_name").cast("long")
    for group in groups[:max_chunks]:
        # The bounds on the name reach the scan; those on the start decide.
        names = F.col("file_name").between(min(i["first_file"] for i in group), max(i["last_file"] for i in group))
        chunk = records.where(names & start.between(group[0]["start"], group[-1]["start"]))
        stations, carried = (spark.read.parquet(f"{chunks[-1]['folder']}/{part}") for part in ("stations", "carried")
                             ) if chunks else (None, None)
        folder = f"{work_dir}/chunk-{uuid.uuid4().hex}"
        for part, rows in zip(("load", "stations", "carried"), process_chunk(chunk, stations, carried)):
            rows.write.parquet(f"{folder}/{part}")
        chunks = [*chunks, {"folder": folder, "last": group[-1]["start"], "files": _contents(group)}]
        number += 1
        _commit(fs, manifests, number, chunks)
    if not chunks:
        return spark.createDataFrame([], "station_id bigint, interval_start timestamp, load bigint")
    return spark.read.parquet(*(f"{c['folder']}/load" for c in chunks)).select("station_id", "interval_start", "load")
