"""Seeded, partition-independent random values.

`F.rand(seed)` depends on how rows are split into partitions, so generated
data would change with the cluster.  Here every random value is a hash of
(seed, a tag naming the column, the row's key), so the same inputs and seed
give the same rows on any number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, key: Column | Sequence[Column], lo: int, hi: int) -> Column:
    """A whole number in [lo, hi], uniform up to negligible modulo bias."""
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")


def order_hash(seed: int, tag: str, key: Column | Sequence[Column]) -> Column:
    """A 64-bit value that orders rows randomly but repeatably."""
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    return F.xxhash64(F.lit(seed), F.lit(tag), *keys)


def pick(values: Sequence[str], index: Column) -> Column:
    """The element at zero-based `index` of a fixed list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + F.lit(1)).cast("int"))
