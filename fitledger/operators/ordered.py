"""Previous / next row within a group, without one task per group.

`lag` / `lead` over `Window.partitionBy(group)` sends a whole group to one
task.  A single client can hold a large share of all rows (the drop-in group
account holds about a tenth of all bookings), so instead the order key is cut
into coarse buckets (for example the calendar day of a timestamp):

1. rows are windowed per (group, bucket), which spreads a hot group over as
   many tasks as it has buckets; the same window gives each row's position
   and its bucket's size;
2. the edge row of every bucket (its last row for "previous", its first for
   "next") is found by a max_by / min_by aggregation over the same shuffled
   rows and windowed per group.  There is one such row per bucket, and the
   number of buckets is bounded by the calendar, not by data volume;
3. rows at a bucket edge take their neighbour from the adjacent bucket's
   edge row, joined back on (group, bucket).

The bucket must be non-decreasing along the order.  NULL group values form one
group; NULL order values sort last and must map to a bucket after all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_G = "__grp"
_GN = "__grp_null"
_B = "__bucket"
_RN = "__rn"
_CNT = "__cnt"


def neighbor_values(
    df: DataFrame,
    group: str,
    order: str,
    tiebreak: str,
    bucket: Column,
    values: Sequence[str],
    direction: str = "prev",
    prefix: str = "prev_",
    distinct_on: str | None = None,
) -> DataFrame:
    """Add `<prefix><v>` for each v in `values`: the value on the neighbouring row.

    Rows of one `group` are ordered by `order` ascending (NULLs last), then by
    `tiebreak` ascending.  `direction` is "prev" (like `lag`) or "next" (like
    `lead`).  The first (last) row of a group gets NULLs.  With `distinct_on`,
    repeated deliveries (rows equal in that key, hence in group and bucket)
    are collapsed inside the same shuffle that the window uses.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prev = direction == "prev"
    # Exact surrogate for a nullable group key: (value or '', is-null flag),
    # so plain equi-joins and partitioning work without null-safe comparison.
    base = df.withColumns({
        _G: F.coalesce(F.col(group).cast("string"), F.lit("")),
        _GN: F.col(group).isNull(),
        _B: bucket,
    })
    gkeys = [_G, _GN]
    # One hash shuffle on (group, bucket) serves the de-duplication and the window.
    dealt = keyed = base.repartition(*gkeys, _B)
    if distinct_on is not None:
        keyed = keyed.dropDuplicates([*gkeys, _B, distinct_on])
    part = Window.partitionBy(*gkeys, _B)
    inner = part.orderBy(F.col(order).asc_nulls_last(), F.col(tiebreak).asc())
    step = F.lag if prev else F.lead
    rows = keyed.withColumns({_RN: F.row_number().over(inner), _CNT: F.count(F.lit(1)).over(part)})
    rows = rows.withColumns({prefix + v: step(F.col(v)).over(inner) for v in values})

    # The edge row a neighbouring bucket needs (last row for "prev", first for
    # "next").  It is taken from the shuffled rows, whole, so that both branches ask
    # for one and the same shuffle and Spark computes the input once.  Within a
    # bucket the order values are all non-NULL or all NULL, so comparing
    # (order, tiebreak) structs follows the window's ordering.
    pick = F.max_by if prev else F.min_by
    rank = F.struct(F.col(order), F.col(tiebreak))
    edges = dealt.groupBy(*gkeys, _B).agg(pick(F.struct(*df.columns), rank).alias("__e")).select(
        *gkeys, _B, *[F.col("__e").getField(v).alias("__e_" + v) for v in values])
    across = Window.partitionBy(*gkeys).orderBy(F.col(_B).asc())
    carried = edges.select(
        *gkeys, _B, *[step(F.col("__e_" + v)).over(across).alias("__c_" + v) for v in values]
    )
    needs_carry = (F.col(_RN) == 1) if prev else (F.col(_RN) == F.col(_CNT))
    joined = rows.join(carried, on=[*gkeys, _B], how="left")
    out = joined.withColumns({
        prefix + v: F.when(needs_carry, F.col("__c_" + v)).otherwise(F.col(prefix + v))
        for v in values
    })
    return out.drop(_G, _GN, _B, _RN, _CNT, *["__c_" + v for v in values])
