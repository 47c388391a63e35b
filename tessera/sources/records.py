"""Raw call-record lines: typed ingest with a quarantine, and file-name time stamps.

A raw record is one ``;``-separated line with 144 positional fields (1-based).
The typed table keeps the fields the analytics use.  Parsing is one ``split`` and
``try_cast`` per field, all inside code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import file_start_local, station_id

# Number of positional fields in a well-formed call-record line.
RECORD_FIELDS = 144

# Typed fields of the record table: (name, 1-based position, Spark type).
RECORD_LAYOUT = (
    ("proc_id", 7, "int"),
    ("start_time", 8, "bigint"),
    ("rec_seq_num", 9, "bigint"),
    ("serv_init_num", 10, "bigint"),
    ("duration_ms", 11, "int"),
    ("imsi", 18, "string"),
    ("cur_cell", 21, "string"),
    ("sgw_id", 38, "string"),
    ("prev_cell", 41, "string"),
    ("stop_collection_time", 87, "bigint"),
    ("ul_init_bler", 92, "double"),
    ("ul_res_bler", 93, "double"),
    ("source_cell", 131, "string"),
    ("target_cell", 132, "string"),
    ("mob_trigger", 137, "int"),
    ("dl_init_bler", 143, "double"),
    ("dl_res_bler", 144, "double"),
)

# 1-based positions of the current, previous, source and target cell fields.
CELL_POSITIONS = (21, 41, 131, 132)


def read_text_with_names(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (gzip or plain) as ``file_name, line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def _fields(line_col) -> F.Column:
    return F.split(F.regexp_replace(line_col, "\r$", ""), ";", -1)


def parse_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``file_name, line`` rows into (typed records, quarantined lines).

    A trailing carriage return is dropped.  Lines with fewer than 144 fields
    (blank or cut short) are quarantined with their file name.  Empty text fields
    become null; numeric fields that are empty or invalid become null.
    """
    with_fields = lines.select("file_name", "line", _fields(F.col("line")).alias("f"))
    good = with_fields.where(F.size("f") >= RECORD_FIELDS)
    bad = with_fields.where(F.size("f") < RECORD_FIELDS).select("file_name", "line")
    cols = [F.col("file_name")]
    for name, pos, typ in RECORD_LAYOUT:
        raw = F.get(F.col("f"), pos - 1)
        if typ == "string":
            cols.append(F.when(raw != "", raw).alias(name))
        else:
            cols.append(F.when(raw != "", raw).try_cast(typ).alias(name))
    return good.select(*cols), bad


def write_records_by_day(records: DataFrame, path: str) -> None:
    """Store typed records partitioned by the day in the file name."""
    (records.withColumn("file_day", F.substring("file_name", 1, 10))
     .write.mode("overwrite").partitionBy("file_day").parquet(path))


def station_census(lines: DataFrame) -> DataFrame:
    """Distinct station ids named by any of the four cell fields of raw lines.

    A position beyond a short line's end counts as empty.
    """
    f = _fields(F.col("line"))
    cells = F.array(*[F.get(f, p - 1) for p in CELL_POSITIONS])
    return (
        lines.select(F.explode(cells).alias("cell"))
        .select(station_id("cell").alias("station_id"))
        .where(F.col("station_id").isNotNull())
        .distinct()
    )


def file_times(records: DataFrame) -> DataFrame:
    """Start of each distinct call-record file, and its offset past UTC midnight.

    ``ms_past_utc_midnight`` is ``((HH + 4)·60 + MM)·60000`` with the offset taken
    from the name; it is not wrapped at 24 hours.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})\.(\d{2})-(\d{2})\.-(\d{2})(\d{2})\.MMEpcmd\.gz$"
    fn = F.col("file_name")
    ok = fn.rlike(pattern)
    hh = F.regexp_extract(fn, pattern, 2).cast("bigint")
    mm = F.regexp_extract(fn, pattern, 3).cast("bigint")
    off_h = F.regexp_extract(fn, pattern, 4).cast("bigint")
    off_m = F.regexp_extract(fn, pattern, 5).cast("bigint")
    ms = ((hh + off_h) * 60 + mm + off_m) * 60000
    start = file_start_local(fn)
    return records.select("file_name").distinct().select(
        "file_name",
        F.when(ok & start.isNotNull(), start).alias("file_start"),
        F.when(ok & start.isNotNull(), ms).alias("ms_past_utc_midnight"),
    )
