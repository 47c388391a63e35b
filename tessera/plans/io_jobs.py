"""Round trips through the supported file formats, and the external-command pipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.cellular import handover_matrix
from tessera.session import read_table, scratch_path
from tessera.sources import files

# 1-based positions of the subscriber and current-cell fields of a raw record.
IMSI_POSITION, CELL_POSITION = 18, 21


def text_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return files.text_roundtrip(read_table(spark, folder, "call_lines"), scratch_path(spark, "call-lines-text"))


def nested_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return files.columnar_roundtrip(read_table(spark, folder, "stations"), scratch_path(spark, "stations"))


def keyvalue_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    m = handover_matrix(read_table(spark, folder, "call_records"))
    pairs = m.select("source_station", F.concat_ws(":", F.col("target_station").cast("string"),
                                                   F.col("handovers").cast("string")).alias("value"))
    path = scratch_path(spark, "handover-seq")
    files.write_sequence_file(pairs, "source_station", "value", path)
    return files.read_sequence_file(spark, path, "source_station", "value")


def labeled_points_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "labeled-points")
    files.write_labeled_points(read_table(spark, folder, "points"), path)
    return files.read_labeled_points(spark, path)


def pipe_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    cmd = files.field_cutter([IMSI_POSITION, CELL_POSITION])
    out = files.pipe_lines(read_table(spark, folder, "call_lines"), "line", cmd)
    parts = F.split("value", ";", -1)
    return out.select(F.get(parts, 0).alias("imsi"), F.coalesce(F.get(parts, 1), F.lit("")).alias("cell"))
