"""Streaming sources and result tables.

Sources stream a table's Parquet files in file order with its declared
schema.  Results that are updated in place (totals, per-day revenue, latest
row per client) are kept by `EpochTable`: every micro-batch writes a complete
new version named by its epoch id, and readers take the newest complete one.
A micro-batch replayed after a failure finds its version already written and
does nothing, so results are exactly-once together with the query's
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fitledger import schema
from fitledger.sources.snapshots import _complete_attempts, attempt_name, is_folder


def stream_table(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream `<folder>/<table>.parquet`, one file or a folder of files, in the declared schema.

    `pattern` streams the files of `folder` with matching names instead.
    """
    declared = schema.struct_type(table)
    reader = spark.readStream.schema(declared)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern is None and is_folder(spark, path):
        return reader.parquet(path).select(*declared.fieldNames())
    return reader.option("pathGlobFilter", pattern or f"{table}.parquet").parquet(folder)


class EpochTable:
    """A result table rewritten by each micro-batch as `<dir>/epoch=<n>.<attempt>`."""

    def __init__(self, spark: SparkSession, path: str, struct: T.StructType):
        self.spark = spark
        self.dir = path.rstrip("/")
        self.struct = struct

    def _epochs(self) -> list[tuple[int, str]]:
        return sorted((int(e), p) for e, p in _complete_attempts(self.spark, self.dir, "epoch").items())

    def latest(self) -> DataFrame | None:
        eps = self._epochs()
        if not eps:
            return None
        return self.spark.read.schema(self.struct).parquet(eps[-1][1])

    def latest_before(self, epoch: int) -> DataFrame | None:
        eps = [p for e, p in self._epochs() if e < epoch]
        return self.spark.read.schema(self.struct).parquet(eps[-1]) if eps else None

    def read(self) -> DataFrame:
        df = self.latest()
        return df if df is not None else self.spark.createDataFrame([], self.struct)

    def writer(self, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        """A foreachBatch function: new version = merge(previous version, batch)."""

        def write(batch: DataFrame, epoch: int) -> None:
            if any(e == epoch for e, _ in self._epochs()):
                return
            out = merge(self.latest_before(epoch), batch).select(*self.struct.fieldNames())
            out.write.mode("errorifexists").parquet(f"{self.dir}/{attempt_name('epoch', epoch)}")

        return write


class KeyedEpochTable:
    """A keyed result table that grows by per-micro-batch deltas.

    Each micro-batch writes only the rows of the keys it changed, stamped with
    its epoch, as `<dir>/delta=<n>.<attempt>`.  The current table is, per key,
    the row of the newest epoch.  Every `compact_every` epochs the current
    table is written once as `<dir>/base=<n>.<attempt>` so readers need only
    the newest base and the deltas after it.  Writes per micro-batch are thus
    proportional to the keys that changed, not to the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, struct: T.StructType, key: str,
                 compact_every: int = 20):
        self.spark = spark
        self.dir = path.rstrip("/")
        self.struct = struct
        self.key = key
        self.compact_every = compact_every
        self._stamped = T.StructType([*struct.fields, T.StructField("__epoch", T.LongType())])

    def _parts(self, kind: str) -> list[tuple[int, str]]:
        return sorted((int(e), p) for e, p in _complete_attempts(self.spark, self.dir, kind).items())

    def _current(self, upto: int | None = None) -> DataFrame:
        from pyspark.sql import functions as F

        bases = [(e, p) for e, p in self._parts("base") if upto is None or e <= upto]
        start = bases[-1][0] if bases else -1
        paths = [bases[-1][1]] if bases else []
        paths += [p for e, p in self._parts("delta") if e > start and (upto is None or e <= upto)]
        if not paths:
            return self.spark.createDataFrame([], self._stamped)
        rows = self.spark.read.schema(self._stamped).parquet(*paths)
        rec = F.struct("__epoch", *self.struct.fieldNames())
        newest = rows.groupBy(self.key).agg(F.max(rec).alias("__r"))
        return newest.select(*[F.col("__r." + c).alias(c) for c in self._stamped.fieldNames()])

    def read(self) -> DataFrame:
        return self._current().select(*self.struct.fieldNames())

    def writer(self, changed: Callable[[DataFrame, DataFrame, int], DataFrame]):
        """A foreachBatch function; `changed(current, batch, epoch)` gives the changed keys' rows."""
        from pyspark.sql import functions as F

        def write(batch: DataFrame, epoch: int) -> None:
            if any(e == epoch for e, _ in self._parts("delta")):
                return
            current = self._current(upto=epoch - 1).select(*self.struct.fieldNames())
            rows = changed(current, batch, epoch).select(*self.struct.fieldNames())
            rows = rows.withColumn("__epoch", F.lit(epoch).cast("long"))
            rows.write.mode("errorifexists").parquet(f"{self.dir}/{attempt_name('delta', epoch)}")
            if epoch % self.compact_every == self.compact_every - 1:
                self._current(upto=epoch).write.mode("errorifexists").parquet(
                    f"{self.dir}/{attempt_name('base', epoch)}")

        return write
