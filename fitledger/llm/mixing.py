"""Mixing sources to target weights.

Each document gets a whole number of copies whose mean is its source's share.  The fractions are
rounded by pivotal sampling: two documents meet, and chance moves as many words from one to the other
as make one of them whole, so the words taken stay near the target.  Every task leaves at most one
fraction for each source, and those meet again level by level until none is left.  In a source that
fits one task, documents then change places where that brings its words nearer to the target.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import hot_join, stored, unpacked
from fitledger.operators.dense import dense_index

#: Documents that one task rounds together, and fractions that meet at the next level.
GROUP_ROWS = 5_000
FAN_IN = 64


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """source, docs, source_size, target for rows of (source, size).

    Sources in code point order, null last, take the weights in turn.  They share `total` times all
    sizes by weight; a source over `most` times its size keeps that, and the others share the rest.
    """
    sums = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    ranked = dense_index(sums, [F.col("source").asc_nulls_last()], "rank", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumns({"weight": weight, "cap": F.col("source_size") * float(most)}), "source-sizes")
    wanted = total * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_cap = F.col("cap") <= F.lit(level) * F.col("weight")
        capped, free, n = ranked.agg(F.sum(F.when(at_cap, F.col("cap"))), F.sum(F.when(~at_cap, F.col("weight"))),
                                     F.count(F.when(at_cap, 1))).first()
        if n == full or not free:
            break
        full, level = n, (wanted - (capped or 0.0)) / free
    target = F.least("cap", F.lit(level) * F.col("weight")) if free else F.col("cap")
    return ranked.select("source", "docs", "source_size", target.alias("target"))


def _pivot(table: pa.Table) -> pa.Table:
    """Round the open fractions of one group; at most one stays open, and none if the group is all of its source.

    What moves between two documents is words, so the fractions give up together as many as they take.
    """
    table = table.sort_by([("size", "ascending"), ("tie", "ascending"), ("doc_id", "ascending")])
    open_, copies = table["open"].to_numpy().copy(), table["copies"].to_numpy().copy()
    sizes = table["size"].to_numpy()
    words = np.maximum(sizes, 1)
    seed = zlib.crc32(repr((table["source"][0].as_py(), table["level"][0].as_py(), table["bucket"][0].as_py())).encode())
    draws = np.random.default_rng(seed).random(len(open_))
    least, started, left = copies.copy(), open_ > 0, -1
    for i in np.flatnonzero(started):
        if left < 0:
            left = i
            continue
        gain = min((1 - open_[left]) * words[left], open_[i] * words[i])
        loss = min(open_[left] * words[left], (1 - open_[i]) * words[i])
        moved = gain if draws[i] * (gain + loss) < loss else -loss
        open_[left] += moved / words[left]
        open_[i] -= moved / words[i]
        still = -1
        for k in (left, i):
            if 1e-9 < open_[k] < 1 - 1e-9:
                still = k
            else:
                copies[k] += round(open_[k])
                open_[k] = 0.0
        left = still
    if table["whole"][0].as_py():
        if left >= 0:
            copies[left] += draws[left] < open_[left]
            open_[left] = 0.0
        _settle(sizes, copies, least, started, table["target"][0].as_py())
    for name, values in (("open", open_), ("copies", copies)):
        table = table.set_column(table.column_names.index(name), name, pa.array(values))
    return table


def _settle(sizes: np.ndarray, copies: np.ndarray, least: np.ndarray, free: np.ndarray, target: float) -> None:
    """Bring the words taken nearer to `target`: one document gains a copy, one loses one, or both.

    The last fraction is off by up to a whole document, which shows in a source of few.  The pair that
    helps most changes places, until none helps.
    """
    off = float(sizes @ copies) - target
    while True:
        high = copies > least
        gains, losses = (np.concatenate([[-1], np.flatnonzero(free & side)]) for side in (~high, high))
        more, fewer = (np.where(rows < 0, 0, sizes[rows]) for rows in (gains, losses))  # -1 stands for no document
        order = np.argsort(more, kind="stable")
        at = np.searchsorted(more[order], fewer - off)
        best = (abs(off) - 1e-6, -1, -1)
        for near in (np.maximum(at - 1, 0), np.minimum(at, len(more) - 1)):
            gap = np.abs(off + more[order[near]] - fewer)
            k = int(np.argmin(gap))
            if gap[k] < best[0]:
                best = (gap[k], order[near[k]], k)
        if best[1] < 0:
            return
        gain, loss = gains[best[1]], losses[best[2]]
        if gain >= 0:
            copies[gain] += 1
        if loss >= 0:
            copies[loss] -= 1
        off = float(sizes @ copies) - target


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
        doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, source, size (words), tie (hash of the text), source_size, target, copies.

    Reruns agree, however the rows are partitioned.  Documents without words and repeated rows are
    drawn like any others; a source without words has the target 0 and gets no copies.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"),
                              F.xxhash64(F.coalesce(text, F.lit(""))).alias("tie")), "document-sizes")
    goals = stored(targets(rows, weights, total, most), "source-targets").withColumn("known", F.coalesce("source", F.lit("")))
    key = ["known", "unnamed"]
    goals = goals.withColumn("unnamed", F.col("source").isNull()).drop("source")
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    buckets = F.ceil(F.col("docs") / GROUP_ROWS)
    now = (hot_join(rows.withColumns({"known": F.coalesce("source", F.lit("")), "unnamed": F.col("source").isNull()}), goals, key, "tie")
           .withColumns({"copies": F.floor(mean + 1e-12), "bucket": F.pmod(F.xxhash64("doc_id", "tie"), buckets), "level": F.lit(0), "whole": buckets <= 1})
           .withColumn("open", F.greatest(mean - F.col("copies"), F.lit(0.0))).drop(*key, "docs"))
    most_buckets = math.ceil((goals.agg(F.max("docs")).first()[0] or 1) / GROUP_ROWS)
    done = None
    while True:
        now = stored(now.groupBy("source", "bucket").applyInArrow(_pivot, now.schema), "rounded")
        closed = now.where(F.col("open") <= 0)
        done = closed if done is None else done.unionByName(closed)
        now = now.where(F.col("open") > 0)
        if most_buckets <= 1:
            break
        most_buckets = math.ceil(most_buckets / FAN_IN)
        now = now.withColumns({"bucket": F.floor(F.col("bucket") / FAN_IN), "level": F.col("level") + 1})
    # What is left of each source is one fraction, which chance decides.
    chance = F.pmod(F.xxhash64(F.lit("last"), "source", "tie"), F.lit(1 << 30)) / float(1 << 30)
    done = done.unionByName(now.withColumn("copies", F.col("copies") + F.when(chance < F.col("open"), 1).otherwise(0)))
    return done.select("doc_id", "source", "size", "tie", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as it was drawn."""
    drawn = mix(docs, **options).groupBy(F.xxhash64("doc_id", "source", "tie").alias("_row"), F.col("tie").alias("_tie")).agg(
        F.sum("copies").alias("_copies")).where("_copies > 0")
    names = {k: options.get(k, k) for k in ("doc_id", "source", "text")}
    tie = F.xxhash64(F.coalesce(names["text"], F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(names["doc_id"], names["source"], tie).alias("_row"), tie.alias("_tie"))
    rows = rows.dropDuplicates(["_row", "_tie"]).join(drawn, ["_row", "_tie"])
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*unpacked(docs))
