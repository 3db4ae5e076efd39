"""Intermediate tables in the shared checkpoint folder, and joins on keys that may be hot."""

from __future__ import annotations

import uuid

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitledger.sources.workdir import shared_dir

#: Parts into which each key of `hot_join` is dealt.
SALTS = 8


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under `spark.checkpoint.dir` that no other run uses."""
    return f"{shared_dir(spark)}/fitledger/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and read it back: later steps start from the files,
    so a lost executor costs no more than the step it was working on."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unpacked(docs: DataFrame, row: str = "row", without: Collection[str] = ()) -> list[Column]:
    """The columns of `docs` from a struct of its rows, but for those whose names the result needs.

    Operators carry whole rows in one struct, so that no column of the caller's meets one of theirs.
    """
    return [F.col(row).getField(c).alias(c) for c in docs.columns if c.lower() not in without]


def without_keys(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """The rows of `docs` whose `key` is not in the only column of `gone`."""
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(gone.toDF("key"), "key", "left_anti").select(*unpacked(docs))


def hot_join(rows: DataFrame, lookup: DataFrame, on: list[str], spread: str, how: str = "left") -> DataFrame:
    """Join `rows` to a `lookup` that has one row per key, when a key may hold many of the rows.

    Rows of a key are dealt over `SALTS` tasks by the hash of column `spread`, and each lookup
    row is repeated once per part.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), spread), F.lit(SALTS)).cast("int"))
    parts = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(parts, [*on, "_salt"], how).drop("_salt")
