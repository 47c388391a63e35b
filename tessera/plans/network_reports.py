"""Reports that set the call records beside the station table and the site's failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import file_start_local, station_id
from tessera.operators.relational import anti_join, gather
from tessera.plans.cellular import FAILURE_PROCS, handover_matrix
from tessera.session import read_table, scratch_path

BLER_COLUMNS = ("ul_init_bler", "ul_res_bler", "dl_init_bler", "dl_res_bler")


def station_report(records: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station named by the station table or by any cell of a record.

    The station table and a record's three roles (current, source and target cell) are
    gathered by station and subscriber in one shuffle of combined rows; a busy station's
    subscribers are counted in many tasks.
    """
    current, source, target = (station_id(c) for c in ("cur_cell", "source_cell", "target_cell"))
    moved = F.coalesce(source != target, F.lit(False)).cast("int")
    zero = F.lit(0)

    def role(station: F.Column, imsi: F.Column, records: F.Column, out: F.Column, into: F.Column) -> F.Column:
        return F.struct(station.alias("station_id"), imsi.alias("imsi"), records.alias("records"), out.alias("handovers_out"), into.alias("handovers_in"))

    # A subscriber matters at the current cell only; other roles don't need to be told apart by it.
    nobody = F.lit(None).cast("string")
    roles = records.select(F.inline(F.array(role(current, F.col("imsi"), F.lit(1), zero, zero), role(source, nobody, zero, moved, zero),
                                            role(target, nobody, zero, zero, moved)))).where("station_id is not null")
    sides = gather(stations.select("station_id", F.lit(True).alias("listed")), roles)
    counts = ["records", "handovers_out", "handovers_in"]
    per_subscriber = sides.groupBy("station_id", "imsi").agg(F.max("listed").alias("listed"), *[F.sum(c).alias(c) for c in counts])
    return per_subscriber.groupBy("station_id").agg(
        F.coalesce(F.max("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.sum("records"), zero).cast("bigint").alias("records"), F.count("imsi").alias("subscribers"),
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in counts[1:]])


def neighbor_audit(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Handover links that no neighbour list has, and listed links that no record shows."""
    observed = handover_matrix(records)
    listed = stations.select(F.col("station_id").alias("source_station"), F.explode("neighbors").alias("name")).select(
        "source_station", station_id("name").alias("target_station")).where("source_station != target_station").distinct()
    link = ["source_station", "target_station"]
    missing = anti_join(observed, listed, link).select(*link, F.lit("missing").alias("kind"), "handovers")
    unused = anti_join(listed, observed, link).select(*link, F.lit("unused").alias("kind"), F.lit(0).cast("bigint").alias("handovers"))
    return missing.unionByName(unused)


def bler_totals(records: DataFrame) -> DataFrame:
    """Element-wise totals of the four block-error rates over all records, in one row."""
    return records.agg(
        F.count("*").alias("records"),
        F.array(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in BLER_COLUMNS]).alias("bler_sum"),
        F.array(*[F.count(c) for c in BLER_COLUMNS]).alias("bler_count"))


def write_records_by_start(records: DataFrame, path: str) -> DataFrame:
    """Store records by the UTC day on which their file starts and read them back.

    Returns them with ``file_day`` and ``hour_start``; files without a start have neither.
    """
    start = file_start_local("file_name")
    stored = records.withColumn("hour_start", F.timestamp_seconds(F.floor(F.unix_seconds(start) / 3600) * 3600)).withColumn(
        "file_day", F.date_from_unix_date(F.floor(F.unix_seconds("hour_start") / 86400).cast("int")))
    stored.write.mode("overwrite").partitionBy("file_day").parquet(path)
    return records.sparkSession.read.schema(stored.schema).parquet(path)


def worst_hours(views: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` UTC hours with most failed page views, earlier ones first on ties."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("view_time") / 3600) * 3600)
    failures = views.where("status != 200").groupBy(hour.alias("hour_start")).agg(F.count("*").alias("site_failures"))
    return failures.orderBy(F.desc("site_failures"), "hour_start").limit(count)


def incident_activity(stored_records: DataFrame, views: DataFrame) -> DataFrame:
    """What each station did in the hours in which the site failed most.

    ``stored_records`` is what ``write_records_by_start`` returns.  Which days are needed is
    known only once the hours are; the join then opens no other day's folder.
    """
    hours = worst_hours(views).withColumn("file_day", F.date_from_unix_date(F.floor(F.unix_seconds("hour_start") / 86400).cast("int")))
    # Three rows, however many page views there are.
    rows = stored_records.join(F.broadcast(hours), ["file_day", "hour_start"]).select(
        "hour_start", "site_failures", station_id("cur_cell").alias("station_id"), "imsi",
        F.col("proc_id").isin(*FAILURE_PROCS.values()).alias("failure")).where("station_id is not null")
    per_subscriber = rows.groupBy("hour_start", "site_failures", "station_id", "imsi").agg(
        F.count("*").alias("records"), F.count_if("failure").alias("failures"))
    return per_subscriber.groupBy("hour_start", "site_failures", "station_id").agg(
        F.sum("records").alias("records"), F.count("imsi").alias("subscribers"), F.sum("failures").alias("failure_records"))


# ----------------------------------------------------------------- table jobs

def station_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_report(read_table(spark, folder, "call_records"), read_table(spark, folder, "stations"))


def neighbor_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbor_audit(read_table(spark, folder, "call_records"), read_table(spark, folder, "stations"))


def bler_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return bler_totals(read_table(spark, folder, "call_records"))


def incident_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    records = read_table(spark, folder, "call_records").select("file_name", "cur_cell", "imsi", "proc_id")
    stored = write_records_by_start(records, scratch_path(spark, "records-by-day"))
    return incident_activity(stored, read_table(spark, folder, "page_views"))


# Station of a cell: the hexadecimal text after the last colon of its first 13 characters.
STATION_MACRO = """
CREATE OR REPLACE TEMP MACRO station(cell) AS
  CASE WHEN regexp_matches(lower(regexp_extract(left(cell, 13), '[^:]*$')), '^[0-9a-f]+$')
       THEN CAST('0x' || lower(regexp_extract(left(cell, 13), '[^:]*$')) AS BIGINT) END;
"""

STATION_REPORT_SQL = STATION_MACRO + """
WITH r AS (SELECT station(cur_cell) AS c, station(source_cell) AS s, station(target_cell) AS t, imsi FROM call_records),
k AS (SELECT station_id FROM stations UNION SELECT c FROM r UNION SELECT s FROM r UNION SELECT t FROM r),
c AS (SELECT c AS station_id, count(*) AS n, count(DISTINCT imsi) AS subscribers FROM r GROUP BY c),
o AS (SELECT s AS station_id, count(*) AS n FROM r WHERE s <> t GROUP BY s),
i AS (SELECT t AS station_id, count(*) AS n FROM r WHERE s <> t GROUP BY t)
SELECT k.station_id, k.station_id IN (SELECT station_id FROM stations) AS listed, coalesce(c.n, 0) AS records,
       coalesce(c.subscribers, 0) AS subscribers, coalesce(o.n, 0) AS handovers_out, coalesce(i.n, 0) AS handovers_in
FROM k LEFT JOIN c USING (station_id) LEFT JOIN o USING (station_id) LEFT JOIN i USING (station_id)
WHERE k.station_id IS NOT NULL
"""

NEIGHBOR_AUDIT_SQL = STATION_MACRO + """
WITH o AS (SELECT station(source_cell) AS a, station(target_cell) AS b, count(*) AS n FROM call_records
           WHERE station(source_cell) <> station(target_cell) GROUP BY ALL),
l AS (SELECT DISTINCT a, b FROM (SELECT station_id AS a, station(unnest(neighbors)) AS b FROM stations) WHERE a <> b)
SELECT a, b, 'missing' AS kind, n FROM o WHERE (a, b) NOT IN (SELECT (a, b) FROM l)
UNION ALL SELECT a, b, 'unused', 0 FROM l WHERE (a, b) NOT IN (SELECT (a, b) FROM o)
"""

BLER_TOTALS_SQL = """
SELECT count(*) AS records,
       [coalesce(sum(ul_init_bler), 0), coalesce(sum(ul_res_bler), 0), coalesce(sum(dl_init_bler), 0), coalesce(sum(dl_res_bler), 0)] AS bler_sum,
       [count(ul_init_bler), count(ul_res_bler), count(dl_init_bler), count(dl_res_bler)] AS bler_count
FROM call_records
"""

INCIDENT_ACTIVITY_SQL = STATION_MACRO + """
WITH h AS (SELECT date_trunc('hour', view_time) AS hour_start, count(*) AS site_failures FROM page_views WHERE status <> 200
           GROUP BY ALL ORDER BY site_failures DESC, hour_start LIMIT 3),
r AS (SELECT date_trunc('hour', try_strptime(left(file_name, 22), '%Y-%m-%d.%H-%M.%z')) AS hour_start,
             station(cur_cell) AS station_id, imsi, proc_id FROM call_records)
SELECT hour_start, site_failures, station_id, count(*) AS records, count(DISTINCT imsi) AS subscribers,
       count(*) FILTER (WHERE proc_id IN (1, 15, 16)) AS failure_records
FROM r JOIN h USING (hour_start) WHERE station_id IS NOT NULL GROUP BY ALL
"""
