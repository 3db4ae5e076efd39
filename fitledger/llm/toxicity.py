"""Toxicity as a severity grade, by cumulative-link ordinal regression.

All thresholds between the ordered grades share one weight for each feature; a text's expected
severity is the sum of its chances to pass them.  Features are words and word beginnings, counted
once for each text, so that inflected abuse is found and long texts are not at a disadvantage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import stored
from fitledger.llm.words import NON_WORD, Words

#: Labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 12_000
PREFIXES = (4, 5, 6)
_BITS = 22
#: A feature counts if it stands in so many texts, and its share among toxic texts differs from
#: that among others by so many standard errors.
_LEAST_TEXTS, _LEAST_Z = 4, 5.0


@dataclass
class Model:
    features: np.ndarray  # sorted
    weights: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different features, and their offsets; `keep` marks the features of interest."""
    words = Words(texts, NON_WORD)
    rows = words.rows()
    pairs = []
    for hashes in (words.hashes, *(words.prefixes(n) for n in PREFIXES)):
        feature = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
        of = rows
        if keep is not None:
            at = np.flatnonzero(keep[feature])
            feature, of = feature[at], rows[at]
        pairs.append((of << _BITS) | feature)
    pairs = np.unique(np.concatenate(pairs))
    return pairs & ((1 << _BITS) - 1), np.searchsorted(pairs >> _BITS, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def fit(features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, rounds: int = 300, decay: float = 0.02) -> Model:
    """Weights and thresholds for `grades` 0, 1, ... of texts with the given features."""
    rows = np.repeat(np.arange(len(grades)), np.diff(offsets))
    bad = grades > 0
    size = int(features.max(initial=0)) + 1
    among = np.bincount(features, bad[rows], size), np.bincount(features, ~bad[rows], size)
    n = max(bad.sum(), 1), max((~bad).sum(), 1)
    total = among[0] + among[1]
    mean = total / len(grades) if len(grades) else total
    spread = np.sqrt(mean * (1 - mean) * (1 / n[0] + 1 / n[1])) + 1e-9
    chosen = np.flatnonzero((total >= _LEAST_TEXTS) & (np.abs(among[0] / n[0] - among[1] / n[1]) > _LEAST_Z * spread))
    at = np.searchsorted(chosen, features)
    used = np.isin(features, chosen)
    at, rows = at[used], rows[used]
    weights = np.zeros(len(chosen))
    top = int(grades.max(initial=0))
    over = np.array([(grades >= k).mean() if len(grades) else 0.0 for k in range(1, max(top, 1) + 1)])
    thresholds = -np.log((over + 1e-3) / (1 - over + 1e-3))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(thresholds), np.zeros_like(thresholds)]
    every = np.arange(len(grades))
    for step in range(1, rounds + 1 if top else 1):
        line = np.bincount(rows, weights[at], len(grades))
        pass_ = np.column_stack([np.ones(len(grades)), 1 / (1 + np.exp(-(line[:, None] - thresholds))), np.zeros(len(grades))])
        upper, lower = pass_[every, grades], pass_[every, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(at, (1 - upper - lower)[rows], len(weights)) / len(grades) - decay / 100 * weights
        shift = np.bincount(grades + 1, lower * (1 - lower) / chance, top + 2) - np.bincount(grades, upper * (1 - upper) / chance, top + 2)
        for value, gradient, m, v in ((weights, slope, *state[:2]), (thresholds, shift[1:top + 1] / len(grades), *state[2:])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            value += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        thresholds.sort()
    return Model(chosen, weights, thresholds)


def graded(features: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 2 for toxic texts with more abuse in them than most, else 1.

    Abuse is measured by the features that hardly occur in texts that are not toxic.
    """
    rows = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    size = int(features.max(initial=0)) + 1
    bad, good = np.bincount(features, toxic[rows], size), np.bincount(features, ~toxic[rows], size)
    abuse = (bad >= _LEAST_TEXTS) & (bad / max(toxic.sum(), 1) > 50 * good / max((~toxic).sum(), 1))
    amount = _sums(abuse[features], offsets)
    usual = np.median(amount[toxic]) if toxic.any() else 0
    return toxic.astype(np.int64) * (1 + (amount > usual))


def predict(model: Model, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The chance of each text to reach each grade from 1 on."""
    if len(model.features) and len(features):
        at = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
        line = _sums(np.where(model.features[at] == features, model.weights[at], 0), offsets)
    else:
        line = np.zeros(len(offsets) - 1)
    return 1 / (1 + np.exp(-(line[:, None] - model.thresholds)))


def _telling_features(sample: DataFrame) -> np.ndarray:
    """The features (sorted) that stand in toxic texts clearly more or less often than in others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, offsets = text_features(batch.column(0))
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            found, at = np.unique(features, return_inverse=True)
            bad = np.bincount(at, toxic, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(bad), pa.array(np.bincount(at, minlength=len(found)) - bad)],
                                             ["feature", "bad", "good"])

    n = dict(sample.groupBy("toxic").count().collect())
    bad, good = max(n.get(True, 0), 1), max(n.get(False, 0), 1)
    mean = (F.col("bad") + F.col("good")) / (bad + good)
    spread = F.sqrt(F.greatest(mean * (1 - mean), F.lit(0.0)) * (1 / bad + 1 / good)) + 1e-9
    sums = sample.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    telling = (F.col("bad") + F.col("good") >= _LEAST_TEXTS) & (F.abs(F.col("bad") / bad - F.col("good") / good) > _LEAST_Z * spread)
    return np.sort(sums.where(telling).select("feature").toArrow()["feature"].to_numpy())


def rate(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, severity (expected grade, 0 to 2), grade (most passed thresholds) and toxic.

    `labels` has doc_id and toxic (0 or 1; null counts as no label).  Null and empty texts have no
    features and get the severity of a text that says nothing.  Without toxic labels nothing is toxic.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)

    sample = rows.join(F.broadcast(known), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"))
    sample = stored(sample.orderBy(F.xxhash64("text")).limit(SAMPLE_TEXTS), "labelled-texts")
    chosen = _telling_features(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(1 << _BITS, bool)
        keep[chosen] = True
        for batch in batches:
            features, offsets = text_features(batch.column(0), keep)
            features = np.searchsorted(chosen, features)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(features, pa.int32())),
                                              batch.column(1)], ["features", "toxic"])

    read_sample = sample.mapInArrow(read, "features array<int>, toxic boolean").toArrow()
    lists = read_sample["features"].combine_chunks()
    features, offsets = lists.values.to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64)
    toxic = read_sample["toxic"].to_numpy().astype(bool)
    model = fit(features, offsets, graded(features, offsets, toxic))
    model.features = chosen[model.features] if len(chosen) else chosen
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        keep = np.zeros(1 << _BITS, bool)
        keep[model.features] = True
        for batch in batches:
            chances = predict(model, *text_features(batch.column(1), keep))
            grade = (chances > 0.5).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                                             ["doc_id", "severity", "grade", "toxic"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, severity double, grade int, toxic boolean")
