"""Benchmark passages in training documents, by latent semantic retrieval.

Benchmark passages are TF-IDF vectors with document frequencies from the whole corpus.  A
distributed randomised singular value decomposition of all passages of documents and benchmark gives a
latent space, in which words that go together lie close.  Windows of all documents are folded into it,
and those with a direction near a passage's are candidates: so are reworded copies.  Beside it, windows
that hold enough of a passage's own weighted words are candidates too, since a short copy hardly
turns a long window.  A candidate is a leak if the longest common subsequence covers most of
the passage and enough of its answer.

The benchmark is taken in blocks of `BLOCK` passages.  `BLOCKS` of them are searched in one scan of
all documents, so memory doesn't depend on the benchmark's size.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.llm.store import stored, without_keys
from fitledger.llm.words import NON_WORD, Words, chunks, utf8
from fitledger.operators.dense import dense_index

BLOCK, BLOCKS = 256, 8
#: Words of a passage at most (a longer item is several passages), of a step, and steps of a window.
PASSAGE, STEP, STEPS = 56, 16, 4
#: So many of the most frequent terms are counted by step and folded in together, which is faster.
FREQUENT = 512
#: Bytes of text looked at in one go, so that the sums for its windows stay in the processor's caches.
PIECE = 1 << 18
#: Dimensions of the latent space, further ones while it is fitted, and terms whose sums travel as one row.
RANK, SPARE, TERMS = 64, 16, 1024


@dataclass
class Passage:
    item: int  # the row of its text
    words: np.ndarray
    answer: np.ndarray


@dataclass
class Space:
    terms: np.ndarray  # sorted word hashes
    shares: np.ndarray  # term x passage: what a word adds to the share of the passage's weighted words
    axes: np.ndarray  # term x latent dimension, weighted by rarity
    frequent: np.ndarray  # the most frequent terms
    latent: np.ndarray  # passage x latent dimension, of length 1


def _passages(texts: list[str]) -> list[Passage]:
    """The answer is what follows the last question mark, or else the last sentence; each part has its own share of it."""
    whole = Words(pa.array(texts, pa.string()), NON_WORD)
    answers = Words(pa.array([re.split(r"\?\s|[.!]\s", t.rstrip())[-1] for t in texts], pa.string()), NON_WORD)
    asked = np.diff(whole.offsets) - np.diff(answers.offsets)  # words before the answer
    out = []
    for i in range(len(texts)):
        words = whole.hashes[whole.offsets[i]:whole.offsets[i + 1]]
        first, seen = 0, set()
        for part in np.array_split(words, -(-len(words) // PASSAGE)) if len(words) else []:
            answer = part[max(0, asked[i] - first):]
            first += len(part)
            if (same := (part.tobytes(), len(answer))) not in seen:  # an item may repeat itself
                seen.add(same)
                out.append(Passage(i, part, answer))
    return out


def _totals(place: np.ndarray, places: int, term: np.ndarray, frequent: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of `basis` over the terms at each place, how often each frequent term is there, and which terms are rarer.

    `place` ascends.  Frequent terms are counted first and multiplied once, which is faster.
    """
    column = np.full(len(basis), -1)
    column[frequent] = np.arange(len(frequent))
    column = column[term]
    often, counted = column >= 0, np.zeros((places, len(frequent)), np.float32)
    np.add.at(counted.reshape(-1), place[often] * len(frequent) + column[often], np.float32(1))
    totals = counted @ basis[frequent]
    if not often.all():
        found, begins = np.unique(place[~often], return_index=True)
        totals[found] += np.add.reduceat(basis[term[~often]], begins)
    return totals, counted, ~often


def _summed(texts: DataFrame, part: Callable[[Words], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of `part` over all texts, added up by the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for a, b in chunks(utf8(batch.column(0))[1], PIECE):
                total += part(Words(batch.column(0)[a:b], NON_WORD))
        first = range(0, shape[0], TERMS)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array([total[i:i + TERMS].tobytes() for i in first], pa.binary())], ["first", "sums"])

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s) for s in sorted(parts["sums"].to_pylist()))
        return pa.table({"first": parts["first"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    out, kind = np.zeros(shape), "first long, sums binary"
    # Each part sends a sum for every term, so there are no more parts than keep all cores busy.
    parts = texts.coalesce(4 * texts.sparkSession.sparkContext.defaultParallelism)
    for first, sums in parts.mapInArrow(add, kind).groupBy("first").applyInArrow(merge, kind).collect():
        out[first:first + TERMS] = np.frombuffer(sums).reshape(-1, shape[1])
    return out


def latent_axes(texts: DataFrame, terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """term x dimension: the main directions of the TF-IDF passages of `texts`, by randomised SVD.

    One pass multiplies a random sketch by the passages' matrix and its transpose.  The main directions
    follow from the sketch and that product (Nyström's method), so the matrix itself is never built.
    """
    width = min(RANK + SPARE, len(terms))
    sketch = np.random.default_rng(7).standard_normal((len(terms), width))
    weighted, frequent = (sketch * rarity[:, None]).astype(np.float32), np.argsort(rarity, kind="stable")[:FREQUENT]

    def spread(words: Words) -> np.ndarray:
        at, term = _known(terms, words.hashes)
        row = np.searchsorted(words.offsets, at, "right") - 1
        first = np.concatenate([[0], np.cumsum(-(-np.diff(words.offsets) // PASSAGE))])
        passage = first[row] + (at - words.offsets[row]) // PASSAGE
        along, counted, rarer = _totals(passage, first[-1], term, frequent, weighted)
        out = np.zeros(sketch.shape, np.float32)
        out[frequent] = counted.T @ along
        if rarer.any():
            term, passage = term[rarer], passage[rarer]
            order = np.argsort(term, kind="stable")
            found, begins = np.unique(term[order], return_index=True)
            out[found] = np.add.reduceat(along[passage[order]], begins)
        return out

    product = _summed(texts, spread, sketch.shape) * rarity[:, None]
    shift = 1e-6 * np.linalg.norm(product) + 1e-30  # keeps the root below defined where there are few directions
    product += shift * sketch
    inner = sketch.T @ product
    root = np.linalg.cholesky((inner + inner.T) / 2)
    axes, sizes, _ = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)
    return axes[:, :RANK][:, sizes[:RANK] ** 2 > 2 * shift]


def search_space(passages: list[Passage], terms: np.ndarray, rarity: np.ndarray, axes: np.ndarray) -> Space:
    """What windows are compared with: each passage's own direction, and its place in the latent space."""
    matrix = np.zeros((len(passages), len(terms)))
    for row, p in enumerate(passages):
        np.add.at(matrix[row], np.searchsorted(terms, p.words), 1.0)
    matrix *= rarity
    latent = matrix @ axes
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    shares = np.ascontiguousarray((matrix / (matrix ** 2).sum(1, keepdims=True)).T) * rarity[:, None]
    return Space(terms, shares.astype(np.float32), (axes * rarity[:, None]).astype(np.float32),
                 np.argsort(rarity, kind="stable")[:FREQUENT], latent.astype(np.float32))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of `a`."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _known(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and their terms."""
    gate = np.zeros(1 << 16, bool)
    gate[terms >> np.uint64(48)] = True
    at = np.flatnonzero(gate[hashes >> np.uint64(48)])
    term = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
    same = terms[term] == hashes[at]
    return at[same], term[same]


def _search(words: Words, space: Space, passages: list[Passage], near: float, alike: float, covered: float) -> Iterator[tuple[int, int, float, float]]:
    """(row, passage, cosine, share of the passage) of each leak in some texts."""
    at, term = _known(space.terms, words.hashes)
    if not len(at):
        return
    row = np.searchsorted(words.offsets, at, "right") - 1
    counts = np.diff(words.offsets)
    first = np.concatenate([[0], np.cumsum(-(-counts // STEP) + STEPS - 1)])  # room, so that no window spans two texts
    step = first[row] + (at - words.offsets[row]) // STEP
    steps = _totals(step, first[-1] + STEPS, term, space.frequent, space.shares)[0]
    pairs = steps[:-1] + steps[1:]
    shares = pairs[:-2] + pairs[2:]  # of windows of `STEPS` steps
    window, passage = np.divmod(np.flatnonzero(shares >= near / 2), len(passages))
    if not len(window):
        return
    full, of = np.unique(window, return_inverse=True)
    latent = np.array([space.axes[term[a:b]].sum(0) for a, b in np.searchsorted(step, [full, full + STEPS]).T])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    cosines = np.einsum("ij,ij->i", latent[of], space.latent[passage])
    for c in np.flatnonzero((shares[window, passage] >= near) | (cosines >= alike)):
        w, p = window[c], passage[c]
        i = int(np.searchsorted(first, w, "right")) - 1
        begin = words.offsets[i] + (w - first[i]) * STEP
        text = words.hashes[max(words.offsets[i], begin - STEP):min(words.offsets[i + 1], begin + (STEPS + 1) * STEP)]
        sought = passages[p]
        common = common_length(sought.words, text) / len(sought.words)
        if common >= covered and common_length(sought.answer, text) >= covered * len(sought.answer):
            yield i, int(p), float(cosines[c]), common


def _blocks(items: DataFrame, total: int) -> Iterator[tuple[list[Passage], pa.Array]]:
    """The passages of all items, `BLOCK` at a time, with the id of each one's item."""
    passages, ids = [], None
    for first in range(0, total, BLOCK):
        rows = items.where(F.col("number").between(first, first + BLOCK - 1)).orderBy("number").toArrow()
        new = _passages(rows["text"].to_pylist())
        new_ids = rows["item_id"].combine_chunks().take(pa.array([p.item for p in new], pa.int64()))
        passages, ids = passages + new, new_ids if ids is None else pa.concat_arrays([ids, new_ids])
        while len(passages) >= BLOCK or (passages and first + BLOCK >= total):
            yield passages[:BLOCK], ids[:BLOCK]
            passages, ids = passages[BLOCK:], ids[BLOCK:]


def find_leaks(docs: DataFrame, benchmark: DataFrame, near: float = 0.4, alike: float = 0.7, covered: float = 0.7,
               doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, item_id, cosine and share for each benchmark item of which a document holds a passage.

    Texts are compared with a passage where they hold `near` of its weighted words, or half of that
    and have a cosine of at least `alike` in the latent space.  They hold the passage if they have `covered` of its
    words in order.  The latent space is fitted on the benchmark and all documents, and all are searched
    in full, however long.  Documents without a passage do not appear; repeated rows appear once.  Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    items = stored(dense_index(items, ["text", "item_id"], "number", start=0), "benchmark")
    kinds = rows.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, share double"
    found = spark.createDataFrame([], schema)
    total = items.count()
    for blocks in itertools.batched(_blocks(items, total), BLOCKS):
        each = [np.unique(np.concatenate([p.words for p in passages])) for passages, _ in blocks]
        terms = np.unique(np.concatenate(each))
        rarity = _rarity(rows, terms)
        axes = latent_axes(rows.select("text").unionByName(items.select("text")), terms, rarity)
        places = [np.searchsorted(terms, own) for own in each]
        shared = spark.sparkContext.broadcast([(search_space(passages, own, rarity[at], axes[at]), passages, ids)
                                               for own, at, (passages, ids) in zip(each, places, blocks, strict=True)])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in chunks(utf8(batch.column(1))[1], PIECE):
                    words = Words(batch.column(1)[a:b], NON_WORD)
                    for space, passages, ids in shared.value:
                        leaks = list(_search(words, space, passages, near, alike, covered))
                        row, passage, cosine, share = zip(*leaks, strict=True) if leaks else [[]] * 4
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([a + r for r in row], pa.int64())), ids.take(pa.array(passage, pa.int64())),
                             pa.array(cosine, pa.float64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "cosine", "share"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.round(F.max("cosine"), 5).alias("cosine"), F.max("share").alias("share"))


def _rarity(rows: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term over all documents, above 0 even for those in every document."""
    shared = rows.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, sums = shared.value, np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for a, b in chunks(utf8(batch.column(0))[1], PIECE):
                words = Words(batch.column(0)[a:b], NON_WORD)
                at, term = _known(terms, words.hashes)
                row = np.searchsorted(words.offsets, at, "right") - 1
                found = np.sort(row * len(terms) + term)
                sums[:-1] += np.bincount(found[np.diff(found, prepend=-1) > 0] % len(terms), minlength=len(terms))
            sums[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["term", "n"])

    counts = np.zeros(len(terms) + 1)
    for term, n in rows.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 0.5))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage.

    Documents are judged by their texts alone, so null and shared ids do no harm.
    """
    key = F.xxhash64(text)
    leaks = find_leaks(docs.select(key.alias("doc_id"), F.col(text).alias("text")), benchmark, **options)
    return without_keys(docs, key, leaks.select("doc_id").distinct())
