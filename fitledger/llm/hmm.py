"""A hidden Markov language model.

Latent states emit word classes (words that end alike), and a class emits its words by their
counts in the training texts.  Baum-Welch trains the states: each task returns expected counts
for its texts, Spark adds them up, and the next round starts from the sums.  The scaled forward
recursion gives the exact likelihood of a text.

The word counts cover every training text and stay distributed.  Only the most frequent words,
`HEAD_WORDS` at most, are sent to the tasks; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import stored
from fitledger.llm.words import Words

STATES = 8
CLASSES = 2048
ROUNDS = 3
HEAD_WORDS = 250_000
#: Texts from which the states' first emissions are chosen.
SEED_TEXTS = 400
#: The end of a text is a word and a class of its own.
END = 0
_SUFFIX_BYTES = 3


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class x state


def class_sequences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of each text, and its classes with the end; row i's at offsets[i]:offsets[i + 1]."""
    words = Words(texts, suffix=_SUFFIX_BYTES)
    rows = len(words.offsets) - 1
    offsets = words.offsets + np.arange(rows + 1)
    classes = np.full(offsets[-1], END, np.uint16)
    classes[np.arange(len(words.hashes)) + words.rows()] = 1 + words.suffixes % np.uint64(CLASSES - 1)
    return words, classes, offsets


class Packed:
    """Sequences side by side, longest first: step t holds item t of every sequence that has one."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        self.active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]
        self.steps = np.concatenate([[0], np.cumsum(self.active)])
        step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        self.place = self.steps[step] + np.repeat(rank, lengths)

    def pack(self, items: np.ndarray) -> np.ndarray:
        out = np.empty_like(items)
        out[self.place] = items
        return out


def forward(model: Model, classes: np.ndarray, packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each item, and each item's probability given those before it."""
    alpha = model.emit[classes]
    scale = np.empty(len(classes), alpha.dtype)
    before = None
    for a, n in zip(packed.steps, packed.active, strict=False):
        now = alpha[a:a + n]
        now *= model.start if before is None else before[:n] @ model.move
        np.sum(now, 1, out=scale[a:a + n])
        now /= scale[a:a + n, None]
        before = now
    return alpha, scale


def log_likelihood(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of each row's class sequence."""
    packed = Packed(offsets)
    _, scale = forward(model, packed.pack(classes), packed)
    logs = np.log10(scale.astype(np.float64))[packed.place]
    return np.add.reduceat(logs, offsets[:-1]) if len(offsets) > 1 else np.zeros(0)


def expected_counts(model: Model, classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences (the E step)."""
    packed = Packed(offsets)
    classes = packed.pack(classes)
    alpha, scale = forward(model, classes, packed)
    states = len(model.start)
    weight = model.emit[classes] / scale[:, None]  # becomes emission x later evidence
    gamma = np.ones_like(alpha)
    moves = np.zeros((states, states))
    for t in range(len(packed.active) - 1, 0, -1):
        a, n, b = packed.steps[t], packed.active[t], packed.steps[t - 1]
        later = weight[a:a + n]
        later *= gamma[a:a + n]
        moves += alpha[b:b + n].T @ later
        gamma[b:b + n] = later @ model.move.T
    gamma *= alpha
    emissions = np.stack([np.bincount(classes, gamma[:, k], len(model.emit)) for k in range(states)], 1)
    return gamma[:packed.active[0] if len(packed.active) else 0].sum(0), moves * model.move, emissions


def _batches(offsets: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def _smoothed(start: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> Model:
    """Probabilities from counts, each with a little of the overall class distribution."""
    overall = emissions.sum(1) + 0.5
    overall /= overall.sum()
    emit = emissions + 50 * overall[:, None]
    return Model(((start + 1) / (start + 1).sum()).astype(np.float32),
                 ((moves + 1) / (moves + 1).sum(1, keepdims=True)).astype(np.float32),
                 (emit / emit.sum(0)).astype(np.float32))


def _first_model(texts: list[np.ndarray], totals: np.ndarray) -> Model:
    """States that start from texts as unlike each other as can be found in a small sample."""
    seen = np.stack([np.bincount(t, minlength=CLASSES) for t in texts]) if texts else np.ones((1, CLASSES))
    shape = np.sqrt(seen / seen.sum(1, keepdims=True))
    chosen = [int(np.argmax(seen.sum(1)))]
    while len(chosen) < STATES:
        chosen.append(int(np.argmin((shape @ shape[chosen].T).max(1) - 1e-3 * np.log(seen.sum(1)))))
    nearest = np.argmax(shape @ shape[chosen].T, 1)
    emissions = np.stack([seen[nearest == k].sum(0) + seen[c] for k, c in enumerate(chosen)], 1).astype(float)
    emissions += 0.2 * emissions.sum(0) * (totals / max(totals.sum(), 1))[:, None]
    return _smoothed(np.ones(STATES), np.eye(STATES) * 200, emissions)


def train(sequences: DataFrame, totals: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over `sequences` (binary column `classes`: 16-bit class numbers)."""
    sample = sequences.where(F.octet_length("classes") > 40).orderBy(F.xxhash64("classes")).limit(SEED_TEXTS)
    model = _first_model([np.frombuffer(r[0], np.uint16) for r in sample.collect()], totals)
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))]
            for batch in batches:
                rows = batch.column(0).cast(pa.large_binary())
                offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset:rows.offset + len(rows) + 1] // 2
                classes = np.frombuffer(rows.buffers()[2], np.uint16)
                for a, b in _batches(offsets):
                    part = classes[offsets[a]:offsets[b]]
                    for total, new in zip(sums, expected_counts(model, part, offsets[a:b + 1] - offsets[a]), strict=True):
                        total += new
            flat = np.concatenate([s.ravel() for s in sums])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

        sums = np.zeros(STATES * (1 + STATES + CLASSES))
        for at, n in sequences.mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
            sums[at] = n
        start, moves, emissions = np.split(sums, [STATES, STATES * (1 + STATES)])
        model = _smoothed(start, moves.reshape(STATES, STATES), emissions.reshape(CLASSES, STATES))
    return model


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash), class and count over the one column of `texts`; each text ends with word 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(0), suffix=_SUFFIX_BYTES)
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            classes = 1 + (words.suffixes[first] % np.uint64(CLASSES - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, np.uint64(0)).view(np.int64)), pa.array(np.append(classes, END)),
                 pa.array(np.append(n, len(batch)))], ["word", "class", "n"])

    return texts.mapInArrow(count, "word long, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def _head_count(vocabulary: DataFrame) -> int:
    """The count from which on there are at most `HEAD_WORDS` words, to the nearest eighth of a power of 2."""
    step = F.floor(F.log2("n") * 8)
    least, words = None, 0
    for _, n, count in sorted(vocabulary.groupBy(step).agg(F.count("n"), F.min("n")).collect(), reverse=True):
        words += n
        if words > HEAD_WORDS:
            break
        least = count
    return least or 1 << 62


def score_texts(docs: DataFrame, train_on: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, trained, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where `train_on` holds: all of them in every round of training,
    and its states' first emissions from a sample of `SEED_TEXTS` whole texts at most.  `score` is its log10 probability of
    the text with its end; `base_score` is that of single words by add-one counts.  Null texts
    count as empty: an end alone.  Repeated rows are scored each; with no training rows every
    word is unknown and the states stay as they began.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(train_on, F.lit(False)).alias("trained"),
                       F.col(text).cast("string").alias("text"))
    learnt = rows.where("trained").select("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, classes, offsets = class_sequences(batch.column(0))
            data = classes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([data[2 * a:2 * b] for a, b in zip(offsets, offsets[1:], strict=False)], pa.binary())], ["classes"])

    sequences = stored(learnt.mapInArrow(encode, "classes binary"), "class-sequences")
    vocabulary = stored(word_counts(learnt), "word-counts")
    totals, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, n, v in vocabulary.groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        totals[c], kinds[c] = n, v
    model = train(sequences, totals)

    head = vocabulary.where(F.col("n") >= _head_count(vocabulary)).select("word", "n").toArrow()
    order = np.argsort(head["word"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(
        (head["word"].to_numpy()[order], np.log10(head["n"].to_numpy()[order] + 1.0), np.log10(totals + kinds + 1), model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, class_logs, model = shared.value
        for batch in batches:
            words, classes, offsets = class_sequences(batch.column(2))
            local = np.concatenate([log_likelihood(model, classes[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                                    for a, b in _batches(offsets)])
            local -= np.add.reduceat(class_logs[classes], offsets[:-1])
            tokens = np.zeros(offsets[-1], np.int64)  # ends are word 0
            tokens[np.arange(len(words.hashes)) + words.rows()] = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            gains = np.where(found, logs[at], 0) if len(known) else np.zeros(len(tokens))
            rare = np.concatenate([[0], np.cumsum(~found)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets)),
                 pa.array(np.add.reduceat(found.astype(np.int64), offsets[:-1])),
                 pa.array(np.add.reduceat(gains, offsets[:-1])), pa.array(local),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(tokens[~found]))],
                ["doc_id", "trained", "n_tokens", "n_head", "head", "local", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = stored(rows.mapInArrow(score, f"doc_id {kind}, trained boolean, n_tokens long, n_head long, head double, "
                                          "local double, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
                   "text-scores")
    tail = (parts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("word").alias("times"))
            .join(vocabulary.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("n_tail"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("tail")))
    n, v = float(totals.sum()), float(kinds.sum())
    gain = F.col("head") + F.coalesce("tail", F.lit(0.0))
    return parts.join(tail, "row", "left").select(
        "doc_id", "trained", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
        (gain + F.col("local")).alias("score"))
