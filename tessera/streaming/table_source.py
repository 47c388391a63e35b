"""A stream source over stored tables that can be replayed from any row.

``spark.readStream.format("table_rows")`` delivers the rows of Parquet files in the order
in which the files hold them, each exactly once.  Its offset says for every file how many
rows have been delivered, so a restarted query goes on in the middle of a file, and files
that arrive later are taken in whatever they are called.  Options:

``path``
    a Parquet file or a folder of them, as a path or URI that every executor can read;
``rows_per_task``
    most rows that one task reads (default 1,000,000);
``until``
    stop after so many rows in the order of file names; by default all are delivered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


@dataclass
class RowRange(InputPartition):
    """Rows ``first`` up to ``last``, exclusive, of one file."""

    file: str
    first: int
    last: int


class TableRows(DataSource):
    @classmethod
    def name(cls) -> str:
        return "table_rows"

    def schema(self) -> T.StructType:
        raise ValueError("give the columns to read with .schema(...)")

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return TableRowsReader(schema, self.options)


class TableRowsReader(DataSourceStreamReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.columns = schema.fieldNames()
        self.path = options["path"]
        self.rows_per_task = int(options.get("rows_per_task", 1_000_000))
        self.until = int(options["until"]) if options.get("until") else None
        self.sizes: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(path, recursive=True))
        else:
            found = [found]
        files = sorted(f.path for f in found if f.type == fs.FileType.File and f.base_name[0] not in "._")
        left, offset = self.until, {}
        for file in files:
            if file not in self.sizes:
                with system.open_input_file(file) as source:
                    self.sizes[file] = pq.ParquetFile(source).metadata.num_rows
            rows = self.sizes[file] if left is None else min(left, self.sizes[file])
            left = None if left is None else left - rows
            if rows:
                offset[file] = rows
        return offset

    def partitions(self, start: dict, end: dict) -> list[RowRange]:
        return [RowRange(file, first, min(first + self.rows_per_task, rows))
                for file, rows in end.items() for first in range(start.get(file, 0), rows, self.rows_per_task)]

    def read(self, partition: RowRange) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.file) as source:
            file, before = pq.ParquetFile(source), 0
            for group in range(file.num_row_groups):
                rows = file.metadata.row_group(group).num_rows
                if before < partition.last and before + rows > partition.first:
                    at = before
                    for batch in file.iter_batches(row_groups=[group], columns=self.columns):
                        first, last = max(partition.first - at, 0), min(partition.last - at, len(batch))
                        if first < last:
                            yield batch.slice(first, last - first).select(self.columns)
                        at += len(batch)
                before += rows


def stream_rows(spark: SparkSession, path: str, schema: str | T.StructType, **options: int) -> DataFrame:
    """Read a stored table row by row as a stream; see the module for ``options``."""
    spark.dataSource.register(TableRows)
    reader = spark.readStream.format(TableRows.name()).schema(schema).option("path", path)
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()
