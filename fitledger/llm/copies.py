"""Exact duplicates, found by a stream that keeps every text's digest.

Digests arrive as a stream and are merged into keyed state that never expires: a table in shared
storage, to which each batch adds what it brings for a digest.  That is the number of copies, the
identifier of the copy to keep and that copy's place in the stored arrivals.  Where a digest is hit
again, the full texts behind it are compared before they count as copies.  Texts are equal if they
are identical without white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.lines import WHITE_SPACE
from fitledger.llm.store import hot_join, new_folder, stored, unpacked


def without_white_space(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_chars, digest, keep_id, group_size, kept.

    Of equal texts the one with the most code points stays, then the one with the smallest id
    (null comes last), then one of the identical rows.  Null texts count as empty, and empty texts
    are equal to each other.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "copies")
    arrivals, held = f"{folder}/arrivals", f"{folder}/state"
    plain = without_white_space(F.col(text))
    (docs.select(F.col(doc_id).alias("doc_id"), F.char_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_chars"),
                 digest(plain).alias("digest"))
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(arrivals))
    arrived = spark.read.parquet(arrivals)

    def merged(rows: DataFrame) -> DataFrame:
        best = F.struct("n_chars", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("place"))
        return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best"))

    def keep(batch: DataFrame, _: int) -> None:
        merged(batch).write.mode("append").parquet(held)

    merged(arrived.limit(0)).write.parquet(held)
    source = spark.readStream.schema(arrived.schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    query = (source.parquet(arrivals).writeStream.foreachBatch(keep)
             .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    state = (spark.read.schema(merged(arrived).schema).parquet(held).groupBy("digest")
             .agg(F.sum("group_size").alias("group_size"), F.max("best").alias("best")))
    hits = state.where(F.col("group_size") > 1).select("digest")

    # The smallest and the largest text of a digest are equal exactly if all its texts are.
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), plain.alias("plain"), digest(plain).alias("digest"))
    # Copies are dealt out by their ids, so a task sends on only its own smallest and largest.
    unequal = stored(hot_join(texts.select("doc_id", "plain", "digest"), hits, ["digest"], "doc_id", "left_semi")
                     .groupBy("digest").agg(F.min("plain").alias("least"), F.max("plain").alias("most"))
                     .where(F.col("least") != F.col("most")).select("digest"), "unequal-texts")
    marked = hot_join(arrived, state, ["digest"], "place")
    return _known_copies(marked) if unequal.isEmpty() else _resolved(marked, texts, unequal)


def _known_copies(marked: DataFrame) -> DataFrame:
    return marked.select("doc_id", "n_chars", "digest", (-F.col("best.col3")).alias("keep_id"), "group_size",
                         (F.col("place") == -F.col("best.col4")).alias("kept"))


def _resolved(marked: DataFrame, texts: DataFrame, unequal: DataFrame) -> DataFrame:
    """The result; groups whose texts differ behind one digest are formed anew by the whole text."""
    sure = _known_copies(marked.join(unequal, "digest", "left_anti"))
    rows = texts.join(unequal, "digest", "left_semi").select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), "digest", "plain",
        F.monotonically_increasing_id().alias("place"))
    rows = rows.groupBy("plain", "digest").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                                             "doc_id", "place"))).alias("copies"))
    split = rows.select("digest", "copies", F.posexplode("copies").alias("at", "copy")).select(
        F.col("copy.doc_id").alias("doc_id"), (-F.col("copy.shorter")).alias("n_chars"), "digest",
        F.col("copies")[0]["doc_id"].alias("keep_id"), F.size("copies").cast("long").alias("group_size"), (F.col("at") == 0).alias("kept"))
    return sure.unionByName(split)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each different text.

    Rows meet the one that stays by digest, id and length together, so copies of a text don't share a task.
    """
    stay = find_copies(docs, doc_id=doc_id, text=text).where("kept").select(
        F.col("digest").alias("kept_digest"), F.col("doc_id").alias("kept_id"), F.col("n_chars").alias("kept_chars"))
    rows = docs.select(F.struct("*").alias("row"), sha256(without_white_space(F.col(text))).alias("digest"), F.col(doc_id).alias("id"),
                       F.char_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("chars"))
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("chars") == F.col("kept_chars"))
    return rows.join(stay, same).dropDuplicates(["digest"]).select(*unpacked(docs))
