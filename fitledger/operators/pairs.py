"""Sampling pairs of rows that share a key, without listing all pairs.

The candidate set of an equi-join can be quadratic in a hot key (a client with
many bookings and many packages).  Instead, each key k owns the block
[offset_k, offset_k + left_k * right_k) of one global pair-index space.  Distinct
indices are drawn from that space with an affine permutation, each index is
located in its key's block by a bucketed range join, and the position inside
the block names one left row and one right row by their number within the key.
Only as many pairs as are sampled are ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.operators.dense import permuted_indices
from fitledger.operators.numbered import nth_rows, offsets
from fitledger.sources.workdir import ensure_checkpoint_dir


def whole(a: Column, b: Column | int) -> Column:
    """a / b in integers, which stays exact where doubles do not."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def sample_matched_pairs(left: DataFrame, right: DataFrame, key: str, n: int, seed: int,
                         left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """min(n, #pairs) distinct (left row, right row) pairs with equal non-NULL `key`.

    `left_order` and `right_order` are columns that tell the rows of one key apart.
    Returns the left columns, the right columns (prefixed `r_` where names
    clash) and `k`, the draw number 1..m in random order.
    """
    ensure_checkpoint_dir(left.sparkSession)
    left = left.where(F.col(key).isNotNull())
    right = right.where(F.col(key).isNotNull())
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("__nl"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("__nr"))
    blocks = lc.join(rc, key).withColumn("__size", F.col("__nl") * F.col("__nr"))
    blocks = offsets(blocks, key, "__size", "__off")
    total, keys = blocks.agg(F.coalesce(F.sum("__size"), F.lit(0)), F.count(F.lit(1))).first()
    if not total:
        return _empty(left, right, key)
    width = max(1, -(-total // keys))
    picks = permuted_indices(left.sparkSession, total, n, seed).withColumn(
        "__b", whole(F.col("p"), width))
    spans = blocks.withColumn("__b", F.explode(F.sequence(
        whole(F.col("__off"), width),
        whole(F.col("__off") + F.col("__size") - 1, width))))
    located = (picks.join(spans, "__b")
               .where((F.col("p") >= F.col("__off")) & (F.col("p") < F.col("__off") + F.col("__size"))))
    q = F.col("p") - F.col("__off")
    located = located.select(key, "k", (whole(q, F.col("__nr")) + 1).alias("__li"),
                             (F.pmod(q, F.col("__nr")) + 1).alias("__ri")).checkpoint()  # used several times below
    lnames, rnames = ({c: f"__{side}{i}" for i, c in enumerate(order)} for side, order in (("l", left_order), ("r", right_order)))
    lr = left.withColumnsRenamed(lnames)
    rr = right.withColumnsRenamed(rnames)
    found = nth_rows(lr, list(lnames.values()), located, "__li", group=key).checkpoint()
    found = nth_rows(rr, list(rnames.values()), found, "__ri", group=key)
    clash = set(left.columns) & set(right.columns) - {key}
    out = found.join(lr, [key, *lnames.values()]).withColumnsRenamed({v: c for c, v in lnames.items()})
    rr = rr.select(*[F.col(c).alias("r_" + c if c in clash else c) for c in rr.columns])
    back = {v: "r_" + c if c in clash else c for c, v in rnames.items()}
    return out.join(rr, [key, *rnames.values()]).withColumnsRenamed(back).drop("__li", "__ri")


def _empty(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    clash = set(left.columns) & set(right.columns) - {key}
    r = right.select(*[F.col(c).alias("r_" + c if c in clash else c) for c in right.columns])
    return left.limit(0).join(r.limit(0), key).withColumn("k", F.lit(0).cast("bigint"))
