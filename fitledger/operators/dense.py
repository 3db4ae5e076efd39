"""Dense row numbers, exact seeded samples and sampling from product spaces.

A global `row_number()` window moves every row to one task.  `dense_index`
instead range-partitions the rows on the (total) order, numbers rows inside
each partition, and adds the row count of all earlier partitions.  The tagged
rows are checkpointed to the shared checkpoint folder first, so the counts and
the numbering read the same materialized partitions.  The per-partition count
table has one row per partition, a size fixed by configuration, which is why
it may be broadcast.  The result is each row's rank in the order, so it does
not depend on how the input was split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitledger.sources.workdir import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id = (partition << 33) + position
SMALL_SAMPLE = 100_000


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "index",
                start: int = 1) -> DataFrame:
    """Add `name`: consecutive integers from `start` following `order` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumns({"__pid": F.spark_partition_id(),
                                 "__pos": F.monotonically_increasing_id()}).checkpoint(eager=True)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__pos") - F.shiftleft(F.col("__pid").cast("bigint"), _POS_BITS)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__off") + local + F.lit(start))
            .drop("__pid", "__pos", "__off"))


def take_smallest(df: DataFrame, order: Sequence[Column | str], n: int,
                  name: str | None = None) -> DataFrame:
    """The `n` first rows in `order` (total), optionally numbered 1..n in `name`.

    Small samples use Spark's top-k (each task keeps its n best rows, one task
    merges them); large ones number all rows with `dense_index` and filter.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if n <= SMALL_SAMPLE:
        top = df.orderBy(*cols).limit(n)
        if name is None:
            return top
        # n is at most SMALL_SAMPLE here, so numbering the kept rows is bounded work.
        return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
    idx = dense_index(df, cols, "__rank")
    out = idx.where(F.col("__rank") <= n)
    return out.withColumnRenamed("__rank", name) if name else out.drop("__rank")


def coprime_step(seed: int, size: int) -> int:
    """A multiplier coprime with `size`, derived from the seed (for affine permutations).

    It is the golden section of `size`, shifted by the seed, so that any few multiples of it are
    spread over the whole range.
    """
    if size <= 1:
        return 1
    a = (size * 6_180_339_887 // 10**10 + seed * 2654435761 % max(size // 1000, 1)) % size or 1
    while math.gcd(a, size) != 1:
        a = a % size + 1
    return a


def permuted_indices(spark, size: int, n: int, seed: int) -> DataFrame:
    """min(n, size) distinct indices in [0, size) in seeded random order, as column `p`.

    Uses the affine permutation x -> (a*x + b) mod size over x = 0..m-1, so
    no candidate list is built and no index repeats.  Column `k` is x + 1.
    """
    m = min(n, size)
    a = coprime_step(seed, size)
    b = (seed * 97 + 13) % max(size, 1)
    x = spark.range(0, m)
    # Python ints keep (a*x + b) exact; Spark decimal arithmetic does the same on executors.
    p = F.pmod(F.col("id").cast("decimal(38,0)") * F.lit(a) + F.lit(b), F.lit(size)).cast("bigint")
    return x.select((F.col("id") + 1).alias("k"), p.alias("p"))
