"""Cellular-network analytics over control-plane call records.

A record names up to four cells (current, previous, source, target).  A cell's
station is named by its first 13 characters; the station id is the hex text after
the last ``:`` of those characters.  Records arrive in 15-minute files; a file's
start (from its name) is the record's *interval*.

Active load
-----------
Per station, subscriber and interval, the subscriber's last record (by start
time, higher procedure id last on ties) ends its session when it is a context
release (11) or delete bearer (3).  A subscriber seen at a station stays present
there, interval after interval, until and including the interval where its
session ends; quiet intervals repeat the carried set.  Rows run from a station's
first to its last interval with records.

Instead of building subscriber sets, the job turns each subscriber's intervals
into *spans* (window over that subscriber's per-interval summary rows), emits
+1/−1 deltas at span starts and ends, and takes a running sum over each station's
interval grid.  Work stays proportional to the records; a hot station or a busy
subscriber only adds rows to windows bounded by the number of intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import (
    SESSION_ENDING_PROCS,
    file_start_local,
    haversine_km,
    station_hex_id,
    station_id,
)
from tessera.functions.stats import normal_two_sided
from tessera.operators import approx as approx_ops
from tessera.operators.iterate import checkpointed
from tessera.operators.quantiles import ecdf, exact_quantiles
from tessera.operators.udaf import aggregate, distinct_set_with_count
from tessera.session import read_table, scratch_path
from tessera.sources.records import file_times, parse_records, station_census, write_records_by_day



# Length of one call-record interval (15 minutes).
INTERVAL_SECONDS = 900


def interval_step() -> F.Column:
    """Length of one call-record interval (15 minutes)."""
    return F.expr("INTERVAL 15 MINUTES")

# Procedures counted by the failure-prone procedure report: attach, paging,
# service request.
FAILURE_PROCS = {"attach": 1, "paging": 15, "service_request": 16}


# ----------------------------------------------------------------- simple reports

def failure_counts(records: DataFrame) -> DataFrame:
    """Attach, paging and service-request counts per current-cell station."""
    rows = records.where(F.col("proc_id").isin(*FAILURE_PROCS.values())).select(
        station_id("cur_cell").alias("station_id"), "proc_id"
    ).where(F.col("station_id").isNotNull())
    aggs = [F.count_if(F.col("proc_id") == v).alias(k) for k, v in FAILURE_PROCS.items()]
    return rows.groupBy("station_id").agg(*aggs).select(
        "station_id", *FAILURE_PROCS, (F.col("attach") + F.col("paging") + F.col("service_request")).alias("total")
    )


def handovers(records: DataFrame) -> DataFrame:
    """Records whose source and target cells name two different stations."""
    out = records.select(
        "file_name", "rec_seq_num", "imsi", "start_time",
        station_id("source_cell").alias("source_station"),
        station_id("target_cell").alias("target_station"),
    )
    return out.where(
        F.col("source_station").isNotNull() & F.col("target_station").isNotNull()
        & (F.col("source_station") != F.col("target_station"))
    )


def handover_matrix(records: DataFrame) -> DataFrame:
    """Handover count per ordered (source, target) station pair."""
    return handovers(records).groupBy("source_station", "target_station").agg(F.count("*").alias("handovers"))


def link_distance(records: DataFrame, stations: DataFrame, radius_km: float = 6367.0) -> DataFrame:
    """Great-circle length of every observed handover link.

    Spark broadcasts ``stations`` to both lookups where it is small enough.
    """
    coords = stations.select("station_id", "lat_rad", "lon_rad")
    src = coords.select(F.col("station_id").alias("source_station"), F.col("lat_rad").alias("lat1"),
                        F.col("lon_rad").alias("lon1"))
    dst = coords.select(F.col("station_id").alias("target_station"), F.col("lat_rad").alias("lat2"),
                        F.col("lon_rad").alias("lon2"))
    m = handover_matrix(records).join(src, "source_station", "left").join(dst, "target_station", "left")
    return m.select("source_station", "target_station", "handovers",
                    haversine_km("lat1", "lon1", "lat2", "lon2", radius_km).alias("km"))


def subscriber_history(records: DataFrame) -> DataFrame:
    """Per (cell, subscriber): record count, first and last start, and the record
    sequence numbers in time order (then sequence number, nulls last)."""
    cell = F.lower(F.trim(F.col("cur_cell")))
    rows = records.where(F.col("imsi").isNotNull()).select(
        cell.alias("cell"), "imsi", "start_time", "rec_seq_num"
    ).where(F.col("cell").isNotNull() & (F.col("cell") != ""))
    order_key = F.struct(
        F.col("start_time").isNull().alias("a"), F.col("start_time").alias("b"),
        F.col("rec_seq_num").isNull().alias("c"), F.col("rec_seq_num").alias("d"),
    )
    return rows.groupBy("cell", "imsi").agg(
        F.count("*").alias("n_records"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.sort_array(F.collect_list(order_key)).alias("_seq"),
    ).select("cell", "imsi", "n_records", "first_start", "last_start",
             F.transform("_seq", lambda s: s["d"]).alias("seq_nums"))


def dedup_records(records: DataFrame, path: str) -> DataFrame:
    """Keep each distinct record once (nulls equal nulls) and store the clean table."""
    records.distinct().write.mode("overwrite").parquet(path)
    return records.sparkSession.read.parquet(path)


def bler_by_station(records: DataFrame) -> DataFrame:
    """Element-wise totals of the four block-error rates per current-cell station."""
    cols = ["ul_init_bler", "ul_res_bler", "dl_init_bler", "dl_res_bler"]
    rows = records.select(station_id("cur_cell").alias("station_id"), *cols).where(
        F.col("station_id").isNotNull()
    )
    return rows.groupBy("station_id").agg(
        F.count("*").alias("records"),
        F.array(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in cols]).alias("bler_sum"),
        F.array(*[F.count(c) for c in cols]).alias("bler_count"),
    )


def duration_stats(records: DataFrame) -> DataFrame:
    """One-pass duration statistics per procedure; unprefixed variance is population."""
    rows = records.where(F.col("duration_ms").isNotNull())
    d = F.col("duration_ms")
    return rows.groupBy("proc_id").agg(
        F.count("*").alias("n"), F.sum(d).cast("bigint").alias("sum"), F.avg(d).alias("mean"),
        F.min(d).alias("min"), F.max(d).alias("max"),
        F.var_pop(d).alias("variance"), F.stddev_pop(d).alias("stdev"),
        F.var_samp(d).alias("sample_variance"), F.stddev_samp(d).alias("sample_stdev"),
    )


def duration_quantiles(records: DataFrame) -> DataFrame:
    """Quartiles (0, .25, .5, .75, 1) of duration per procedure, no interpolation."""
    return exact_quantiles(records, ["proc_id"], "duration_ms").select(
        "proc_id", "p", F.col("duration_ms").alias("value")
    )


def subscriber_station_sets(records: DataFrame) -> DataFrame:
    """Per subscriber, the sorted distinct stations of its current cells and its
    record count, via a two-phase mergeable aggregate."""
    rows = records.where(F.col("imsi").isNotNull()).select("imsi", station_id("cur_cell").alias("station"))
    return aggregate(rows, ["imsi"], ["station"], distinct_set_with_count("station", "stations", "records"))


def station_pairs_within(stations: DataFrame, max_km: float = 1.0, radius_km: float = 6367.0) -> DataFrame:
    """Ordered pairs of distinct stations at most ``max_km`` apart.

    Stations are placed on a 3-D grid of cells ``max_km`` wide (positions on the
    sphere); a pair within ``max_km`` of arc is within ``max_km`` of chord, so it
    lies in the same or an adjacent cell.  Each station is matched against the 27
    cells around it with an equi-join, then filtered by the exact distance, so no
    all-pairs product is formed.
    """
    pts = stations.where(F.col("lat_rad").isNotNull() & F.col("lon_rad").isNotNull()).select(
        "station_id", "lat_rad", "lon_rad",
        (F.lit(radius_km) * F.cos("lat_rad") * F.cos("lon_rad")).alias("x"),
        (F.lit(radius_km) * F.cos("lat_rad") * F.sin("lon_rad")).alias("y"),
        (F.lit(radius_km) * F.sin("lat_rad")).alias("z"),
    )
    def cell(c):
        return F.floor(F.col(c) / F.lit(max_km)).cast("bigint")

    home = pts.select("station_id", "lat_rad", "lon_rad", cell("x").alias("cx"), cell("y").alias("cy"),
                      cell("z").alias("cz"))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    probes = (
        home.select(F.col("station_id").alias("a_id"), F.col("lat_rad").alias("lat1"),
                    F.col("lon_rad").alias("lon1"),
                    F.explode(offsets).alias("dx"), "cx", "cy", "cz")
        .select("*", F.explode(offsets).alias("dy"))
        .select("*", F.explode(offsets).alias("dz"))
        .select("a_id", "lat1", "lon1", (F.col("cx") + F.col("dx")).alias("cx"),
                (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cz") + F.col("dz")).alias("cz"))
    )
    other = home.select(F.col("station_id").alias("b_id"), F.col("lat_rad").alias("lat2"),
                        F.col("lon_rad").alias("lon2"), "cx", "cy", "cz")
    cand = probes.join(other, ["cx", "cy", "cz"]).where(F.col("a_id") != F.col("b_id"))
    km = haversine_km("lat1", "lon1", "lat2", "lon2", radius_km)
    return cand.select("a_id", "b_id", km.alias("km")).where(F.col("km") <= max_km)


# ----------------------------------------------------------------- active load

def interval_summaries(records: DataFrame) -> DataFrame:
    """One row per (station, subscriber, interval) with whether the subscriber's last
    record there ends its session.  Records lacking station, subscriber, start time
    or a parsable file name are ignored; repeated rows change nothing."""
    rows = records.select(
        station_id("cur_cell").alias("station_id"), "imsi", "start_time", "proc_id",
        file_start_local("file_name").alias("interval_start"),
    ).where(
        F.col("station_id").isNotNull() & F.col("imsi").isNotNull() & F.col("start_time").isNotNull()
        & F.col("interval_start").isNotNull()
    )
    last_proc = F.max_by("proc_id", F.struct("start_time", "proc_id"))
    return rows.groupBy("station_id", "imsi", "interval_start").agg(
        F.coalesce(last_proc.isin(*SESSION_ENDING_PROCS), F.lit(False)).alias("ended")
    )


def station_ranges(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("station_id").agg(
        F.min("interval_start").alias("first_interval"), F.max("interval_start").alias("last_interval")
    )


def presence_spans(summaries: DataFrame) -> DataFrame:
    """Spans ``(station_id, imsi, span_start, span_end)`` of continuous presence.

    A span starts at a seen interval whose previous seen interval (same station and
    subscriber) ended the session, or at the first one; it ends at the interval
    where the session ends, or stays open (``span_end`` null) to the station's last
    interval.
    """
    w = Window.partitionBy("station_id", "imsi").orderBy("interval_start")
    prev_ended = F.lag("ended").over(w)
    starts = summaries.select(
        "*", F.coalesce(prev_ended, F.lit(True)).cast("int").alias("_start")
    )
    span_ids = starts.select(
        "*", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_span")
    )
    spans = span_ids.groupBy("station_id", "imsi", "_span").agg(
        F.min("interval_start").alias("span_start"),
        F.max("interval_start").alias("_last_seen"),
        F.max_by("ended", "interval_start").alias("_closed"),
    )
    return spans.select(
        "station_id", "imsi", "span_start",
        F.when(F.col("_closed"), F.col("_last_seen")).alias("span_end"),
    )


def interval_grid(ranges: DataFrame) -> DataFrame:
    """Every 15-minute interval from each station's first to its last."""
    return ranges.select(
        "station_id",
        F.explode(F.sequence("first_interval", "last_interval", interval_step())).alias("interval_start"),
    )


def load_from_spans(spans: DataFrame, ranges: DataFrame) -> DataFrame:
    """Running count of open spans over each station's interval grid."""
    plus = spans.select("station_id", F.col("span_start").alias("interval_start"), F.lit(1).alias("d"))
    minus = spans.where(F.col("span_end").isNotNull()).select(
        "station_id", (F.col("span_end") + interval_step()).alias("interval_start"), F.lit(-1).alias("d")
    )
    deltas = plus.unionByName(minus).groupBy("station_id", "interval_start").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("station_id").orderBy("interval_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        interval_grid(ranges).join(deltas, ["station_id", "interval_start"], "left")
        .select("station_id", "interval_start",
                F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("load"))
    )


def active_load(records: DataFrame) -> DataFrame:
    """Active subscribers per station and 15-minute interval (see module docstring)."""
    summaries = interval_summaries(records)
    return load_from_spans(presence_spans(summaries), station_ranges(summaries))


def presence(records: DataFrame) -> DataFrame:
    """Membership rows ``(station_id, imsi, interval_start)`` behind the load."""
    summaries = interval_summaries(records)
    spans = presence_spans(summaries).join(station_ranges(summaries), "station_id")
    return spans.select(
        "station_id", "imsi",
        F.explode(F.sequence("span_start", F.coalesce("span_end", "last_interval"), interval_step())).alias(
            "interval_start"),
    )


def load_rolling_mean(load: DataFrame, width: int = 4) -> DataFrame:
    """Trailing mean of the last ``width`` intervals (4 decimals); 0 until ``width`` exist."""
    w = Window.partitionBy("station_id").orderBy("interval_start").rowsBetween(1 - width, 0)
    return load.select(
        "station_id", "interval_start", "load",
        F.when(F.count("load").over(w) >= width, F.round(F.avg("load").over(w), 4))
        .otherwise(F.lit(0.0)).alias("rolling_mean"),
    )


def load_ecdf(load: DataFrame) -> DataFrame:
    return ecdf(load, "load")


def load_stddev(load: DataFrame) -> DataFrame:
    return load.groupBy("station_id").agg(
        F.count("*").alias("intervals"), F.avg("load").alias("mean_load"),
        F.stddev_pop("load").alias("sd_load"),
    )


def neighbor_pairs(stations: DataFrame) -> DataFrame:
    """Distinct (station_id, neighbor_id) pairs from the stations' neighbour lists."""
    return stations.select(
        station_hex_id("station_hex").alias("station_id"), F.explode("neighbors").alias("n")
    ).select("station_id", station_hex_id("n").alias("neighbor_id")).where(
        F.col("station_id").isNotNull() & F.col("neighbor_id").isNotNull()
    ).distinct()


def neighbor_flows(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Subscribers moving between each station and each listed neighbour.

    For station s, neighbour n and interval t (p the interval before):
    ``inflow = |present(n, p) ∩ present(s, t)|``,
    ``outflow = |present(s, p) ∩ present(n, t)|``.

    Both follow from one table of moves between stations.  A subscriber's move from x to y
    lasts while the span at x, one interval later, overlaps the span at y: it adds 1 where
    the overlap starts and takes 1 away after it.  Running sums of these changes over each
    pair's intervals give the flows, so presence is never written out by interval.
    """
    summaries = interval_summaries(records)
    ranges = checkpointed(station_ranges(summaries).select(
        "station_id", *[F.unix_seconds(c).alias(c) for c in ("first_interval", "last_interval")]))
    spans = presence_spans(summaries).join(ranges, "station_id").select(
        "station_id", "imsi", F.unix_seconds("span_start").alias("start"),
        F.coalesce(F.unix_seconds("span_end"), F.col("last_interval")).alias("end"))
    spans = checkpointed(spans)
    live = ranges.select("station_id")
    pairs = neighbor_pairs(stations).join(live, "station_id", "left_semi").join(
        live.select(F.col("station_id").alias("neighbor_id")), "neighbor_id", "left_semi").select("station_id", "neighbor_id")
    changes = _flow_changes(spans, pairs)

    # The interval before the first one is needed for the sums, not for the result.
    grid = pairs.join(ranges, "station_id").select(
        "station_id", "neighbor_id", F.explode(F.sequence("first_interval", "last_interval", F.lit(INTERVAL_SECONDS).cast("bigint"))).alias("t"),
        F.lit(0).alias("into"), F.lit(0).alias("out"), (F.col("t") > F.col("first_interval")).alias("reported"))
    rows = grid.unionByName(changes.withColumn("reported", F.lit(False))).repartition("station_id", "neighbor_id")
    rows = rows.groupBy("station_id", "neighbor_id", "t").agg(*[F.sum(c).alias(c) for c in ("into", "out")], F.max("reported").alias("reported"))
    before = Window.partitionBy("station_id", "neighbor_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("station_id", "neighbor_id", F.timestamp_seconds("t").alias("interval_start"), F.sum("into").over(before).alias("inflow"),
                       F.sum("out").over(before).alias("outflow"), "reported").where("reported").drop("reported")


def _flow_changes(spans: DataFrame, pairs: DataFrame) -> DataFrame:
    """By how much the flows between listed neighbours change at each interval ``t``."""
    both_ways = pairs.unionByName(pairs.select(F.col("neighbor_id").alias("station_id"), F.col("station_id").alias("neighbor_id"))).distinct()

    def by_day(start: F.Column, end: F.Column) -> F.Column:
        """A subscriber may come and go many times; only spans of the same day meet."""
        return F.explode(F.sequence(F.floor(start / 86400), F.floor(end / 86400))).alias("day")

    left_at, gone_at = F.col("start") + INTERVAL_SECONDS, F.col("end") + INTERVAL_SECONDS
    source = spans.join(both_ways, "station_id").select(
        F.col("station_id").alias("source"), F.col("neighbor_id").alias("target"), "imsi", left_at.alias("a"), gone_at.alias("b"), by_day(left_at, gone_at))
    target = spans.select(F.col("station_id").alias("target"), "imsi", "start", "end", by_day(F.col("start"), F.col("end")))
    overlap = source.join(target, ["target", "imsi", "day"]).select(
        "source", "target", "day", F.greatest("a", "start").alias("first"), F.least("b", "end").alias("last"))
    # Two spans that share several days count on the first of them.
    overlap = overlap.where((F.col("first") <= F.col("last")) & (F.floor(F.col("first") / 86400) == F.col("day")))
    moves = overlap.select("source", "target", F.inline(F.array(
        F.struct(F.col("first").alias("t"), F.lit(1).alias("d")),
        F.struct((F.col("last") + INTERVAL_SECONDS).alias("t"), F.lit(-1).alias("d"))))).groupBy("source", "target", "t").agg(F.sum("d").cast("int").alias("d"))
    moves = moves.where("d != 0")
    into = moves.select(F.col("target").alias("station_id"), F.col("source").alias("neighbor_id"), "t", F.col("d").alias("into"), F.lit(0).alias("out"))
    out = moves.select(F.col("source").alias("station_id"), F.col("target").alias("neighbor_id"), "t", F.lit(0).alias("into"), F.col("d").alias("out"))
    return into.unionByName(out).join(pairs, ["station_id", "neighbor_id"], "left_semi")


# ----------------------------------------------------------------- table jobs

def _records(spark, folder):
    return read_table(spark, folder, "call_records")


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Parse raw lines, store the typed records partitioned by file day and the
    malformed lines in a quarantine; returns the stored records."""
    good, bad = parse_records(lines)
    write_records_by_day(good, f"{out}/records")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return lines.sparkSession.read.parquet(f"{out}/records").drop("file_day")


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(read_table(spark, folder, "call_lines"), scratch_path(spark, "call-records-ingest"))


def station_census_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_census(read_table(spark, folder, "call_lines"))


def file_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_times(_records(spark, folder))


def failure_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return failure_counts(_records(spark, folder))


def handovers_job(spark: SparkSession, folder: str) -> DataFrame:
    return handovers(_records(spark, folder))


def handover_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return handover_matrix(_records(spark, folder))


def link_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return link_distance(_records(spark, folder), read_table(spark, folder, "stations"))


def subscriber_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return subscriber_history(_records(spark, folder))


def dedup_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_records(_records(spark, folder), scratch_path(spark, "call-records-clean"))


def bler_by_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return bler_by_station(_records(spark, folder))


def duration_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_stats(_records(spark, folder))


def duration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quantiles(_records(spark, folder))


def subscriber_station_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return subscriber_station_sets(_records(spark, folder))


def station_pairs_within_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_pairs_within(read_table(spark, folder, "stations"), max_km=1.0)


def active_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_load(_records(spark, folder))


def load_rolling_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_rolling_mean(active_load(_records(spark, folder)))


def load_ecdf_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_ecdf(active_load(_records(spark, folder)))


def load_stddev_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_stddev(active_load(_records(spark, folder)))


def neighbor_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbor_flows(_records(spark, folder), read_table(spark, folder, "stations"))


def approx_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_count(_records(spark, folder))


def approx_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_mean(_records(spark, folder), "duration_ms")


def approx_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_sum(_records(spark, folder), "duration_ms")


def approx_count_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_count_by_key(_records(spark, folder), "proc_id")


def approx_mean_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_mean_by_key(_records(spark, folder), "proc_id", "duration_ms")


def approx_sum_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_sum_by_key(_records(spark, folder), "proc_id", "duration_ms")


def approx_progressive_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_progressive(_records(spark, folder))


# ----------------------------------------------------------------- reference SQL (DuckDB)

def _duck_station(cell: str) -> str:
    part = f"lower(list_extract(string_split(left({cell}, 13), ':'), -1))"
    return f"(CASE WHEN regexp_full_match({part}, '[0-9a-f]+') THEN CAST('0x' || {part} AS BIGINT) END)"


FAILURE_COUNTS_SQL = f"""
SELECT station_id,
       count(*) FILTER (WHERE proc_id = 1) AS attach,
       count(*) FILTER (WHERE proc_id = 15) AS paging,
       count(*) FILTER (WHERE proc_id = 16) AS service_request,
       count(*) AS total
FROM (SELECT {_duck_station('cur_cell')} AS station_id, proc_id FROM call_records WHERE proc_id IN (1, 15, 16))
WHERE station_id IS NOT NULL GROUP BY station_id
"""

HANDOVERS_SQL = f"""
SELECT file_name, rec_seq_num, imsi, start_time, source_station, target_station FROM (
  SELECT *, {_duck_station('source_cell')} AS source_station, {_duck_station('target_cell')} AS target_station
  FROM call_records)
WHERE source_station IS NOT NULL AND target_station IS NOT NULL AND source_station <> target_station
"""

HANDOVER_MATRIX_SQL = f"""
SELECT source_station, target_station, count(*) AS handovers FROM ({HANDOVERS_SQL})
GROUP BY source_station, target_station
"""

LINK_DISTANCE_SQL = f"""
SELECT m.source_station, m.target_station, m.handovers,
       2 * 6367.0 * asin(sqrt(pow(sin((b.lat_rad - a.lat_rad) / 2), 2)
         + cos(a.lat_rad) * cos(b.lat_rad) * pow(sin((b.lon_rad - a.lon_rad) / 2), 2))) AS km
FROM ({HANDOVER_MATRIX_SQL}) m
LEFT JOIN stations a ON a.station_id = m.source_station
LEFT JOIN stations b ON b.station_id = m.target_station
"""

BLER_BY_STATION_SQL = f"""
SELECT station_id, count(*) AS records,
       [coalesce(sum(ul_init_bler), 0.0), coalesce(sum(ul_res_bler), 0.0),
        coalesce(sum(dl_init_bler), 0.0), coalesce(sum(dl_res_bler), 0.0)] AS bler_sum,
       [count(ul_init_bler), count(ul_res_bler), count(dl_init_bler), count(dl_res_bler)] AS bler_count
FROM (SELECT *, {_duck_station('cur_cell')} AS station_id FROM call_records)
WHERE station_id IS NOT NULL GROUP BY station_id
"""

DURATION_STATS_SQL = """
SELECT proc_id, count(*) AS n, CAST(sum(duration_ms) AS BIGINT) AS sum, avg(duration_ms) AS mean,
       min(duration_ms) AS min, max(duration_ms) AS max, var_pop(duration_ms) AS variance,
       stddev_pop(duration_ms) AS stdev, var_samp(duration_ms) AS sample_variance,
       stddev_samp(duration_ms) AS sample_stdev
FROM call_records WHERE duration_ms IS NOT NULL GROUP BY proc_id
"""

DURATION_QUANTILES_SQL = """
WITH v AS (
  SELECT proc_id, duration_ms AS value,
         row_number() OVER (PARTITION BY proc_id ORDER BY duration_ms) - 1 AS i,
         count(*) OVER (PARTITION BY proc_id) AS n
  FROM call_records WHERE duration_ms IS NOT NULL
), p AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS p)
SELECT v.proc_id, p.p, v.value FROM v, p WHERE v.i = least(floor(p.p * v.n), v.n - 1)
"""

FILE_TIME_SQL = r"""
WITH f AS (SELECT DISTINCT file_name FROM call_records),
m AS (SELECT file_name,
  regexp_matches(file_name, '^(\d{4}-\d{2}-\d{2})\.(\d{2})-(\d{2})\.-(\d{2})(\d{2})\.MMEpcmd\.gz$') AS ok,
  regexp_extract(file_name, '^(\d{4}-\d{2}-\d{2})\.(\d{2})-(\d{2})\.-(\d{2})(\d{2})\.MMEpcmd\.gz$',
                 ['d', 'hh', 'mm', 'oh', 'om']) AS g FROM f)
SELECT file_name,
  CASE WHEN ok THEN CAST(g.d || ' ' || g.hh || ':' || g.mm || ':00' AS TIMESTAMP)
       + to_hours(CAST(g.oh AS BIGINT)) + to_minutes(CAST(g.om AS BIGINT)) END AS file_start,
  CASE WHEN ok THEN ((CAST(g.hh AS BIGINT) + CAST(g.oh AS BIGINT)) * 60 + CAST(g.mm AS BIGINT)
       + CAST(g.om AS BIGINT)) * 60000 END AS ms_past_utc_midnight
FROM m
"""

STATION_CENSUS_SQL = f"""
WITH f AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ';') AS f FROM call_lines),
c AS (SELECT unnest([f[21], f[41], f[131], f[132]]) AS cell FROM f)
SELECT DISTINCT {_duck_station('cell')} AS station_id FROM c WHERE {_duck_station('cell')} IS NOT NULL
"""

SUBSCRIBER_HISTORY_SQL = """
SELECT lower(trim(cur_cell)) AS cell, imsi, count(*) AS n_records, min(start_time) AS first_start,
       max(start_time) AS last_start,
       list(rec_seq_num ORDER BY start_time NULLS LAST, rec_seq_num NULLS LAST) AS seq_nums
FROM call_records WHERE imsi IS NOT NULL AND lower(trim(cur_cell)) <> ''
GROUP BY lower(trim(cur_cell)), imsi
"""

DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM call_records"

SUBSCRIBER_STATION_SETS_SQL = f"""
SELECT imsi,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), CAST([] AS BIGINT[])) AS stations,
       count(*) AS records
FROM (SELECT imsi, {_duck_station('cur_cell')} AS s FROM call_records WHERE imsi IS NOT NULL)
GROUP BY imsi
"""

STATION_PAIRS_WITHIN_SQL = """
SELECT a_id, b_id, km FROM (
  SELECT a.station_id AS a_id, b.station_id AS b_id,
         2 * 6367.0 * asin(sqrt(pow(sin((b.lat_rad - a.lat_rad) / 2), 2)
           + cos(a.lat_rad) * cos(b.lat_rad) * pow(sin((b.lon_rad - a.lon_rad) / 2), 2))) AS km
  FROM stations a, stations b
  WHERE a.station_id <> b.station_id AND a.lat_rad IS NOT NULL AND a.lon_rad IS NOT NULL
    AND b.lat_rad IS NOT NULL AND b.lon_rad IS NOT NULL)
WHERE km <= 1.0
"""

CELL_INGEST_SQL = r"""
WITH l AS (SELECT file_name, string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM call_lines),
g AS (SELECT file_name, f FROM l WHERE len(f) >= 144)
SELECT file_name,
  TRY_CAST(nullif(f[7], '') AS INTEGER) AS proc_id, TRY_CAST(nullif(f[8], '') AS BIGINT) AS start_time,
  TRY_CAST(nullif(f[9], '') AS BIGINT) AS rec_seq_num, TRY_CAST(nullif(f[10], '') AS BIGINT) AS serv_init_num,
  TRY_CAST(nullif(f[11], '') AS INTEGER) AS duration_ms, nullif(f[18], '') AS imsi, nullif(f[21], '') AS cur_cell,
  nullif(f[38], '') AS sgw_id, nullif(f[41], '') AS prev_cell,
  TRY_CAST(nullif(f[87], '') AS BIGINT) AS stop_collection_time,
  TRY_CAST(nullif(f[92], '') AS DOUBLE) AS ul_init_bler, TRY_CAST(nullif(f[93], '') AS DOUBLE) AS ul_res_bler,
  nullif(f[131], '') AS source_cell, nullif(f[132], '') AS target_cell,
  TRY_CAST(nullif(f[137], '') AS INTEGER) AS mob_trigger,
  TRY_CAST(nullif(f[143], '') AS DOUBLE) AS dl_init_bler, TRY_CAST(nullif(f[144], '') AS DOUBLE) AS dl_res_bler
FROM g
"""


def _file_shards_sql(shards: int) -> str:
    return f"""f AS (SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) % {shards} AS shard
             FROM (SELECT DISTINCT file_name FROM call_records))"""


def _count_bounds_sql(n: str, observed: int, shards: int, z: float) -> str:
    p = observed / shards
    return (f"({n} + 1 - {p!r}) / {p!r} AS estimate, "
            f"({n} + 1 - {p!r}) / {p!r} - {z!r} * sqrt(({n} + 1) * (1 - {p!r}) / ({p!r} * {p!r})) AS low, "
            f"({n} + 1 - {p!r}) / {p!r} + {z!r} * sqrt(({n} + 1) * (1 - {p!r}) / ({p!r} * {p!r})) AS high, "
            f"CAST(0.95 AS DOUBLE) AS confidence")


_Z95 = normal_two_sided(0.95)

APPROX_COUNT_SQL = f"""
WITH {_file_shards_sql(10)}
SELECT {_count_bounds_sql('CAST(n AS DOUBLE)', 3, 10, _Z95)}
FROM (SELECT count(*) AS n FROM call_records JOIN f USING (file_name) WHERE shard < 3)
"""

APPROX_COUNT_BY_KEY_SQL = f"""
WITH {_file_shards_sql(10)}
SELECT proc_id, {_count_bounds_sql('CAST(n AS DOUBLE)', 3, 10, _Z95)}
FROM (SELECT proc_id, count(*) AS n FROM call_records JOIN f USING (file_name) WHERE shard < 3 GROUP BY proc_id)
"""

APPROX_PROGRESSIVE_SQL = f"""
WITH {_file_shards_sql(10)},
s AS (SELECT shard, count(*) AS c FROM call_records JOIN f USING (file_name) GROUP BY shard),
g AS (SELECT CAST(unnest(range(10)) AS INTEGER) AS shard),
cum AS (SELECT g.shard + 1 AS m, CAST(sum(coalesce(s.c, 0)) OVER (ORDER BY g.shard) AS DOUBLE) AS n
        FROM g LEFT JOIN s USING (shard))
SELECT CAST(m AS INTEGER) AS m,
  CASE WHEN m = 10 THEN n ELSE (n + 1 - m / 10.0) / (m / 10.0) END AS estimate,
  CASE WHEN m = 10 THEN n ELSE (n + 1 - m / 10.0) / (m / 10.0)
       - {_Z95!r} * sqrt((n + 1) * (1 - m / 10.0) / ((m / 10.0) * (m / 10.0))) END AS low,
  CASE WHEN m = 10 THEN n ELSE (n + 1 - m / 10.0) / (m / 10.0)
       + {_Z95!r} * sqrt((n + 1) * (1 - m / 10.0) / ((m / 10.0) * (m / 10.0))) END AS high,
  CAST(CASE WHEN m = 10 THEN 1.0 ELSE 0.95 END AS DOUBLE) AS confidence
FROM cum
"""
