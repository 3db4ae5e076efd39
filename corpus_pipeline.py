"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the documents that the stage before it kept and returns those it keeps.  The table
between two stages is written and read again, so a stage that fails starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitledger.llm import copies, jobs, language, leaks, mixing, similar
from fitledger.llm.store import stored


#: Languages of the mix; None takes every language that some documents are labelled with.
LANGUAGES: tuple[str, ...] | None = None


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages of the mix; a text without letters has none."""
    return language.keep_languages(docs, LANGUAGES)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each different text."""
    return copies.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return similar.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return leaks.drop_leaks(docs, jobs.read(spark, folder, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("languages", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
