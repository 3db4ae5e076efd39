"""Drawing rows by number, without numbering all rows.

Rows are in order of a hash of their key.  Its first 16 bits deal them over buckets, whose sizes
say which bucket a number falls into; only the rows of those buckets are put in order.  Drawing a
few rows therefore costs one count of the table, and drawing many spreads over all buckets.  The
order depends on the keys alone, not on how the rows are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16


def _whole(a: str | Column, b: str | Column) -> Column:
    return F.call_function("div", a if isinstance(a, Column) else F.col(a), b if isinstance(b, Column) else F.col(b))


def _hashed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    h = F.xxhash64(*key)
    return rows.withColumns({"__hash": h, "__bucket": F.shiftrightunsigned(h, 64 - _BITS)})


def offsets(rows: DataFrame, key: str, size: str, name: str) -> DataFrame:
    """Add `name`: where each row's span of length `size` begins when all spans are laid end to end."""
    dealt = _hashed(rows, [key])
    before = Window.partitionBy(F.lit(0)).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("__bucket").agg(F.sum(size).alias("__sum"))  # 65,536 rows at most
              .select("__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy("__bucket").orderBy("__hash", key).rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("__inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return dealt.join(starts, "__bucket").withColumn(name, F.col("__start") + F.col("__inside")).select(*rows.columns, name)


def nth_rows(rows: DataFrame, key: Sequence[str], picks: DataFrame, number: str, group: str | None = None) -> DataFrame:
    """`picks` with the `key` columns of row `number` (from 1) of `rows`, or of the pick's `group` of them.

    `key` is unique within a group.  Picks beyond the last row drop out.
    """
    part = F.col(group) if group else F.lit(0)
    if group:
        rows = rows.join(picks.select(group).distinct(), group, "left_semi")
    dealt = _hashed(rows.select(part.alias("__group"), *key), key)
    whole = Window.partitionBy("__group")
    before = whole.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("__group", "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # Numbers and buckets meet in cells as wide as a bucket is on average, so that each meets a few.
    sizes = sizes.withColumns({"__start": F.coalesce(F.sum("__size").over(before), F.lit(0)),
                               "__width": F.ceil(F.sum("__size").over(whole) / F.count(F.lit(1)).over(whole))})
    cells = sizes.withColumn("__cell", F.explode(F.sequence(_whole("__start", "__width"), _whole(F.col("__start") + F.col("__size") - 1, "__width"))))
    asked = picks.withColumns({"__group": part, "__at": F.col(number) - 1}).join(sizes.select("__group", "__width").distinct(), "__group")
    asked = asked.withColumn("__cell", _whole("__at", "__width")).drop("__width")
    hits = (asked.join(cells.drop("__width"), ["__group", "__cell"])
            .where((F.col("__at") >= F.col("__start")) & (F.col("__at") < F.col("__start") + F.col("__size")))
            .withColumn("__nth", F.col("__at") - F.col("__start") + 1).select(*picks.columns, "__group", "__bucket", "__nth"))
    order = Window.partitionBy("__group", "__bucket").orderBy("__hash", *key)
    ranked = (dealt.join(hits.select("__group", "__bucket").distinct(), ["__group", "__bucket"], "left_semi")
              .withColumn("__nth", F.row_number().over(order)).drop("__hash"))
    return hits.join(ranked, ["__group", "__bucket", "__nth"]).drop("__group", "__bucket", "__nth")
