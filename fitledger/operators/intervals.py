"""Overlap join of half-open time ranges within a group, without all pairs.

An equi-join on the group alone would pair every range of a group with every
other one.  Instead each range is copied into the fixed-width time buckets it
touches and ranges are joined on (group, bucket): only ranges sharing a bucket
are ever compared.  A pair of overlapping ranges shares every bucket of their
common part, so it is kept only in the bucket where that common part starts,
which yields each pair exactly once with no de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(col: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})")


def overlapping_pairs(df: DataFrame, group: str, id_col: str, start: str, end: str,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Pairs (id_a < id_b) of one group whose ranges [start, end) overlap.

    Ranges with end <= start cover nothing and are skipped; touching ranges do
    not overlap.  Returns group, id_a, id_b, overlap_start, overlap_end.
    """
    width = F.lit(bucket_seconds * 1_000_000)
    valid = df.where(F.col(end) > F.col(start)).select(group, id_col, start, end)
    first = F.floor(_micros(start) / width)
    last = F.floor((_micros(end) - 1) / width)
    spread = valid.withColumn("__bucket", F.explode(F.sequence(first, last)))
    a = spread.select(*[F.col(c).alias(c + "_a") for c in (group, id_col, start, end, "__bucket")])
    b = spread.select(*[F.col(c).alias(c + "_b") for c in (group, id_col, start, end, "__bucket")])
    common_start = F.greatest(F.col(start + "_a"), F.col(start + "_b"))
    common_end = F.least(F.col(end + "_a"), F.col(end + "_b"))
    joined = a.join(b, (F.col(group + "_a") == F.col(group + "_b"))
                    & (F.col("__bucket_a") == F.col("__bucket_b"))
                    & (F.col(id_col + "_a") < F.col(id_col + "_b"))
                    & (common_start < common_end))
    owner = F.floor(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, greatest({start}_a, {start}_b))") / width)
    return (joined.where(F.col("__bucket_a") == owner)
            .select(F.col(group + "_a").alias(group), F.col(id_col + "_a").alias("id_a"),
                    F.col(id_col + "_b").alias("id_b"),
                    common_start.alias("overlap_start"), common_end.alias("overlap_end")))
