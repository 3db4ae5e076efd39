"""Removal of lines that many documents share: menus, licences, banners.

Lines are exploded, normalised and hashed; the distinct documents of each hash are counted; lines
at or over the threshold are dropped and the others put together again by position.  A line's key
is the line without white space at its ends and with A-Z lower-cased.  Everything is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import hot_join, unpacked

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z and nothing else; for pure ASCII text that is what `lower` does, only faster."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `kept_text`, `n_lines` (before) and `n_dropped`.

    A key of at least `min_length` code points that occurs in at least `min_docs` documents loses
    all its lines.  Rows with the same `doc_id` (null is one such id) count as one document.  Null
    and empty texts are one empty line; other columns pass through, whatever their names.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # A row is known by its content, so that repeated rows share their result.
    keys = [F.xxhash64(body), F.xxhash64(F.lit(1), F.col(doc_id), body)]
    lines = docs.select(F.col(doc_id).alias("_id"), keys[0].alias("_k1"), keys[1].alias("_k2"),
                        F.posexplode(F.split(body, "\n", -1)).alias("_at", "_line"))
    key = ascii_lower(F.btrim("_line", F.lit(WHITE_SPACE)))
    lines = (lines.withColumn("_key", key)
             .withColumn("_long", F.char_length("_key") >= min_length)
             # A line too short to be dropped needs no partner: its own place spreads it over all tasks.
             .select("_id", "_k1", "_k2", "_at", "_long",
                     F.when(F.col("_long"), F.xxhash64("_key")).otherwise(F.xxhash64("_k1", "_at")).alias("_h1"),
                     F.when(F.col("_long"), F.xxhash64(F.lit(1), "_key")).otherwise(F.xxhash64("_k2", "_at")).alias("_h2")))
    shared = (lines.where("_long").select("_h1", "_h2", "_id").distinct()
              .groupBy("_h1", "_h2").count().where(F.col("count") >= min_docs)
              .select("_h1", "_h2", F.lit(True).alias("_shared")))
    marked = hot_join(lines, shared, ["_h1", "_h2"], "_k2")
    flags = (marked.groupBy("_k1", "_k2")
             .agg(F.sort_array(F.collect_set(F.struct("_at", (F.col("_long") & F.col("_shared").isNotNull())
                                                       .alias("drop")))).getField("drop").alias("_drop"))
             .where(F.array_contains("_drop", True)))
    rows = docs.select(F.struct("*").alias("_row"), body.alias("_body"), keys[0].alias("_k1"), keys[1].alias("_k2"))
    whole = F.split("_body", "\n", -1)
    kept = F.array_join(F.zip_with(whole, "_drop",
                                   lambda line, drop: F.when(~drop, line)), "\n")
    out = rows.join(flags, ["_k1", "_k2"], "left")
    return out.select(*unpacked(docs, "_row", {"kept_text", "n_lines", "n_dropped"}),
                      F.when(F.col("_drop").isNull(), F.col("_body")).otherwise(kept).alias("kept_text"),
                      F.size(whole).cast("long").alias("n_lines"),
                      F.coalesce(F.size(F.filter("_drop", lambda x: x)), F.lit(0)).cast("long").alias("n_dropped"))
