"""Joins to a table with one row per key, when some keys hold very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, lookup: DataFrame, on: str, spread: Column, how: str = "left", parts: int = 8) -> DataFrame:
    """Join `rows` to `lookup` (unique in `on`), dealing the rows of each key over `parts` tasks.

    `spread` is what distinguishes the rows of one key; each lookup row is repeated once per part.
    """
    salted = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    copies = lookup.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return salted.join(copies, [on, "__part"], how).drop("__part")
