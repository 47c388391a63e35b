"""Session helpers: table loading, shared scratch folders and file-system calls.

Everything that writes intermediate data (checkpoints, staged tables, job state)
goes below one shared root:

1. ``spark.checkpoint.dir`` when the session names it (the cluster's shared folder);
2. otherwise the checkpoint folder already set on the SparkContext;
3. otherwise a ``tessera-scratch`` folder inside ``spark.sql.warehouse.dir``.

Each job takes a fresh, uniquely named sub-folder, so reruns never collide and
nothing outside that sub-folder is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """Shared root folder for intermediate data (see module docstring)."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tessera-scratch"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared folder to write to."""
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(scratch_root(spark) + "/checkpoints")
    return jsc.getCheckpointDir().get()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the scratch root for one job run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to the Hadoop file system of a path (HDFS, object stores, local)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._path_cls(path)

    def qualified(self, path: str) -> str:
        """The path with its scheme and host, for programs that don't know Spark's default file system."""
        return self._fs.makeQualified(self._p(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str) -> bool:
        """Recursive delete; callers only pass folders they created in this run."""
        return bool(self._fs.delete(self._p(path), True))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path))]

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
