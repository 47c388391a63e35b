"""Web-server access logs: parse lines into typed fields and total usage per client.

A line parses when it starts with
``IP ident user [time] "request" status bytes "referer" "agent"``; anything may
follow.  The user keeps its quotes (an anonymous user is the three characters
``"-"``) and a ``-`` byte count is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, scratch_path

# Leading fields of a combined-format access-log line.
LOG_PATTERN = r'^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'
LOG_FIELDS = ("ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent")
ANONYMOUS_USER = '"-"'


def parse_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``file_name, line`` rows into (parsed rows, quarantined lines)."""
    ok = F.col("line").rlike(LOG_PATTERN)
    cols = []
    for i, name in enumerate(LOG_FIELDS, start=1):
        v = F.regexp_extract("line", LOG_PATTERN, i)
        if name == "status":
            v = v.cast("int")
        elif name == "bytes":
            v = F.when(v == "-", F.lit(0).cast("bigint")).otherwise(v.try_cast("bigint"))
        cols.append(v.alias(name))
    parsed = lines.where(ok).select("file_name", *cols)
    return parsed, lines.where(~ok | F.col("line").isNull())


def usage(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); unparsed lines and anonymous users
    share one all-null key."""
    ok = F.coalesce(F.col("line").rlike(LOG_PATTERN), F.lit(False))
    user = F.regexp_extract("line", LOG_PATTERN, 3)
    keyed = ok & (user != ANONYMOUS_USER)
    raw_bytes = F.regexp_extract("line", LOG_PATTERN, 7)
    b = F.when(ok & (raw_bytes != "-"), raw_bytes.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    rows = lines.select(
        F.when(keyed, F.regexp_extract("line", LOG_PATTERN, 1)).alias("ip"),
        F.when(keyed, user).alias("user"),
        F.when(keyed, F.regexp_extract("line", LOG_PATTERN, 5)).alias("request"),
        b.alias("b"),
    )
    return rows.groupBy("ip", "user", "request").agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"))


def log_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed, bad = parse_log(read_table(spark, folder, "access_log"))
    bad.write.mode("overwrite").parquet(scratch_path(spark, "access-log-quarantine"))
    return parsed


def log_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return usage(read_table(spark, folder, "access_log"))


LOG_PARSE_SQL = r"""
WITH m AS (
  SELECT file_name, regexp_extract(line,
    '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"',
    ['ip','ident','user','time','request','status','bytes','referer','agent']) AS g
  FROM access_log
  WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"')
)
SELECT file_name, g.ip, g.ident, g."user", g.time, g.request, CAST(g.status AS INTEGER) AS status,
       CASE WHEN g.bytes = '-' THEN 0 ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes, g.referer, g.agent
FROM m
"""

LOG_USAGE_SQL = r"""
WITH m AS (
  SELECT coalesce(regexp_matches(line,
           '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'), false) AS ok,
         regexp_extract(line,
           '^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"',
           ['ip','ident','user','time','request','status','bytes','referer','agent']) AS g
  FROM access_log),
k AS (
  SELECT CASE WHEN ok AND g."user" <> '"-"' THEN g.ip END AS ip,
         CASE WHEN ok AND g."user" <> '"-"' THEN g."user" END AS "user",
         CASE WHEN ok AND g."user" <> '"-"' THEN g.request END AS request,
         CASE WHEN ok AND g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END AS b
  FROM m)
SELECT ip, "user", request, count(*) AS requests, CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes
FROM k GROUP BY ip, "user", request
"""
