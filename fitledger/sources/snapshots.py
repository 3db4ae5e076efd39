"""Versioned table snapshots on any Hadoop-compatible file system.

Parquet files cannot be updated in place, so every change (a delete, an
append, a curated load) writes a complete new version of the table in its own
folder, `<base>/<table>/v000001`, `v000002`, ...  Spark's output committer
writes the `_SUCCESS` marker only after all tasks have committed, so a reader
that takes the newest version holding `_SUCCESS` never sees a half-written
table, and the previous version stays readable until the new one is complete.
A write that dies part way leaves a version without the marker, which readers
skip and the next write does not reuse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def file_stamp(spark: SparkSession, path: str) -> str | None:
    """A digest of the name, time and length of a file, or of all files below a folder.

    None when there is nothing at `path`.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getModificationTime(), st.getLen()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, bool]]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER))
            out.append((int(name[1:]), status.getPath().toString(), done))
    return sorted(out)


class SnapshotStore:
    """Tables kept as numbered, immutable Parquet versions under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.base}/{table}"

    def current_path(self, table: str) -> str | None:
        done = [p for _, p, ok in _versions(self.spark, self.table_dir(table)) if ok]
        return done[-1] if done else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"no complete snapshot of {table} under {self.base}")
        return self.spark.read.parquet(path)

    def next_path(self, table: str) -> str:
        """Folder for the next version of `table`, after every earlier attempt."""
        versions = _versions(self.spark, self.table_dir(table))
        nxt = (versions[-1][0] + 1) if versions else 1
        return f"{self.table_dir(table)}/v{nxt:06d}"

    def write(self, df: DataFrame, table: str, compression: str = "snappy") -> str:
        """Write `df` as the next version of `table` and return its path."""
        path = self.next_path(table)
        df.write.mode("errorifexists").parquet(path, compression=compression)
        return path


class TableSet:
    """Several tables whose new versions readers see together or not at all.

    Each change writes complete tables into a folder of its own; a pointer to that folder, itself
    a one-row snapshot, is written last.  Until it is complete, readers get the tables before.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.pointer = SnapshotStore(spark, self.base)

    def write(self, tables: dict[str, DataFrame]) -> None:
        folder = f"{self.base}/tables-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        self.pointer.write(self.spark.createDataFrame([(folder,)], "folder string").coalesce(1), "current")

    def folder(self) -> str | None:
        """Where the latest complete tables are, as `<table>.parquet`; None before the first."""
        return self.pointer.read("current").first()["folder"] if self.pointer.exists("current") else None


def attempt_name(prefix: str, ident: str | int) -> str:
    """Folder name of one write attempt: `<prefix>=<ident>.<random>`.

    Every attempt writes a fresh folder, so nothing is ever overwritten or
    deleted; readers use only attempts that hold `_SUCCESS`.
    """
    return f"{prefix}={ident}.{uuid.uuid4().hex[:12]}"


def _complete_attempts(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """ident -> path of one complete attempt under `folder`."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return {}
    jvm = spark.sparkContext._jvm
    out: dict[str, str] = {}
    for status in sorted(fs.listStatus(jpath), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            ident = name[len(prefix) + 1:].split(".", 1)[0]
            if ident not in out and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                out[ident] = status.getPath().toString()
    return out


class SegmentedTable:
    """An append-only table kept as one complete Parquet folder per accepted batch.

    `<base>/<table>/segment=<batch id>.<attempt>/`; only segments holding
    `_SUCCESS` are read, so a batch becomes visible all at once, and a batch
    id that already has a complete segment is never written again.
    """

    def __init__(self, spark: SparkSession, base: str, table: str, schema):
        self.spark = spark
        self.dir = f"{base.rstrip('/')}/{table}"
        self.schema = schema

    def _segments(self) -> dict[str, str]:
        return _complete_attempts(self.spark, self.dir, "segment")

    def has(self, batch_id: str) -> bool:
        return batch_id in self._segments()

    def read(self, exclude: str | None = None) -> DataFrame:
        paths = [p for b, p in sorted(self._segments().items()) if b != exclude]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, batch_id: str) -> None:
        if "." in batch_id or "/" in batch_id:
            raise ValueError("batch ids may not contain '.' or '/'")
        if not self.has(batch_id):
            df.write.mode("errorifexists").parquet(f"{self.dir}/{attempt_name('segment', batch_id)}")
