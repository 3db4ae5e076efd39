"""The operators applied to a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitledger.llm import chat, copies, hmm, language, leaks, lines, mixing, passages, periods, similar, toxicity, urls
from fitledger.llm.urls import Rule

URL_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by its id; a null id is that of an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    out = lines.drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model that learnt from six folds of seven."""
    scored = hmm.score_texts(read(spark, folder, "documents"), fold(7) != 2)
    return scored.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    found = copies.find_copies(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    drawn = mixing.mix(read(spark, folder, "documents"))
    return drawn.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl keeps by their address alone."""
    judged = urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict", "soft")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted training examples of each conversation say when read back."""
    back = chat.read_back(chat.reply_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three folds of four."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(4) == 2)
    return language.identify(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def severity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    return toxicity.rate(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and of which items."""
    return leaks.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return similar.find_similar(read(spark, folder, "documents")).drop("row")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier document has too."""
    out = passages.drop_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_digest(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all its runs and of the text without their repeats."""
    out = periods.collapse_runs(docs.select("doc_id", "text"))
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("less")))
    lines_ = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = out.withColumns({"best": F.array_max(rank), "listed": F.array_join(lines_, "")})
    length, period = F.col("best.length"), -F.col("best.less")
    return out.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"), length.alias("length"),
                      period.alias("period"), F.call_function("div", length * 1000, period).alias("exponent_milli"),
                      F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
