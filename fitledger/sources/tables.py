"""Reading the business tables in their declared schemas.

`Tables` is a lazy mapping from table name to DataFrame.  Each table is read
once per `Tables` object and conformed to its declared schema: declared
columns only, in declared order, cast where the stored type differs.  When the
stored type already matches (the normal case) conforming is a pure projection,
so Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import weakref
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger import schema
from fitledger.sources.snapshots import file_stamp


class SchemaError(ValueError):
    """A declared column is missing or holds a value its declared type cannot represent."""


def _wider(kind: T.DataType) -> T.DataType | None:
    """A type in which text keeps what `kind` may cut off; None if nothing can be lost."""
    if isinstance(kind, T.DateType):
        return T.TimestampNTZType()
    return T.DecimalType(38, 18) if isinstance(kind, (T.DecimalType, T.IntegralType)) else None


def conform(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Return `df` with exactly the declared columns of `table`, in order and type.

    Extra columns are dropped.  A missing declared column raises `SchemaError`
    at once.  With `strict`, a value that does not fit the declared type fails
    the job with an error naming the column (checked lazily inside the same
    projection, so no extra pass over the data); otherwise it becomes NULL.
    Values are never trimmed, re-cased, de-duplicated or filled.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in schema.COLUMNS[table] if c not in present]
    if missing:
        raise SchemaError(f"{table}: missing declared column(s) {', '.join(missing)}")
    cols: list[Column] = []
    for name, _ in schema.COLUMNS[table]:
        target = schema.column_type(table, name)
        if present[name] == target:
            cols.append(F.col(name))
            continue
        tried = F.col(name).try_cast(target)
        if strict:
            bad = F.col(name).isNotNull() & tried.isNull()
            # A cast that changes the value, such as 7.5 to 7, 1.0051 to 1.01 or a time to its day.
            wide = _wider(target) if isinstance(present[name], T.StringType) else present[name]
            if wide is not None:
                bad = bad | ~F.col(name).try_cast(wide).eqNullSafe(tried.cast(wide))
            msg = f"{table}.{name}: value does not fit declared type {target.simpleString()}"
            tried = F.when(bad, F.raise_error(F.lit(msg)).cast(target)).otherwise(tried)
        cols.append(tried.alias(name))
    return df.select(*cols)


# Per session: (path, stamp of all its files) -> conformed DataFrame.  Listing a
# table and reading its Parquet footers costs a round trip to storage per query;
# an unchanged file can reuse the analysed plan.
_READS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read `<root>/<table>.parquet` conformed to the declared schema."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    key = (path, file_stamp(spark, path))
    cache = _READS.setdefault(spark, {})
    if key not in cache or key[1] is None:
        cache[key] = conform(spark.read.parquet(path), table)
    return cache[key]


class Tables(Mapping[str, DataFrame]):
    """Lazy name -> DataFrame mapping over a folder of `<table>.parquet` files.

    Frames can also be supplied directly (`Tables.of(spark, {...})`), which is
    how tests and generated datasets feed the same report code.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Tables over given frames, each conformed to its declared schema."""
        return cls(spark, None, {k: conform(v, k) if k in schema.COLUMNS else v
                                 for k, v in frames.items()})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            if name in schema.COLUMNS:
                self._frames[name] = read_table(self.spark, self.root, name)
            else:
                self._frames[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def __iter__(self):
        return iter(schema.TABLE_ORDER)

    def __len__(self) -> int:
        return len(schema.TABLE_ORDER)

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy with some tables swapped for other frames (e.g. a new snapshot)."""
        out = Tables(self.spark, self.root, self._frames)
        out._frames.update(frames)
        return out


def distinct_rows(df: DataFrame, key: str | Iterable[str] | None = None) -> DataFrame:
    """Collapse identical repeated rows.

    When the table promises that rows equal in `key` are copies, de-duplicating
    on the key alone is equivalent and hashes fewer bytes; otherwise whole rows
    are compared.
    """
    if key is None:
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
