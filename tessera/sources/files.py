"""File formats and external commands: compressed text, columnar files, typed
key/value (sequence) files, ``label,f1 f2 …`` point lines, and streaming a
table's lines through a command."""

from __future__ import annotations

import shlex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text(lines: DataFrame, column: str, path: str, codec: str | None = "gzip") -> None:
    """One line per row, optionally compressed."""
    w = lines.select(F.col(column).alias("value")).write.mode("overwrite")
    if codec:
        w = w.option("compression", codec)
    w.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def text_roundtrip(lines: DataFrame, path: str, column: str = "line") -> DataFrame:
    write_text(lines, column, path)
    return read_text(lines.sparkSession, path)


def columnar_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Self-describing columnar files (parquet): nested lists and timestamps survive."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sequence_file(pairs: DataFrame, key: str, value: str, path: str) -> None:
    """Typed key/value (Hadoop sequence) files: whole numbers of at most 32 bits as keys, and text.

    A file holds keys of one type, and Spark picks it by each number's size, so a larger
    key among small ones fails the job.
    """
    pairs.select(key, value).rdd.map(lambda r: (int(r[0]), str(r[1]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(value, T.StringType())])
    return spark.createDataFrame(rdd, schema)


def write_labeled_points(points: DataFrame, path: str) -> None:
    """Lines ``label,f1 f2 …``; doubles are written in a form that reads back exactly."""
    feats = F.array_join(F.transform("features", lambda v: v.cast("string")), " ")
    line = F.concat(F.col("label").cast("string"), F.lit(","), feats)
    points.where(F.col("features").isNotNull()).select(line.alias("value")).write.mode("overwrite").text(path)


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path)
    label = F.substring_index("value", ",", 1)
    rest = F.expr("substring(value, instr(value, ',') + 1)")
    feats = F.when(rest == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(rest, " "), lambda v: v.cast("double")))
    return raw.select(label.cast("double").alias("label"), feats.alias("features"))


def pipe_lines(lines: DataFrame, column: str, command: str) -> DataFrame:
    """Stream each partition's lines through ``command``; one output line per row.

    The job fails when the command exits with a non-zero status.
    """
    rdd = lines.select(column).rdd.map(lambda r: "" if r[0] is None else r[0])
    out = rdd.pipe(command, checkCode=True)
    return lines.sparkSession.createDataFrame(out.map(lambda s: (s,)), "value string")


def field_cutter(positions: list[int], sep: str = ";") -> str:
    """Command printing the given 1-based fields of each line joined by ``sep``
    (a missing field prints empty)."""
    fields = f' "{sep}" '.join(f"${p}" for p in positions)
    return f"awk -F{shlex.quote(sep)} {shlex.quote('{print ' + fields + '}')}"
