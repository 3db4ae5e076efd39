"""Runs of words that repeat with a period, such as stuck generators and pasted lists leave behind.

A run of period q covers two places q words apart whose first is a multiple of q, so this grid of
places, n / q for each q, finds every run.  From each such pair the run extends as far as the words
on either side agree: the longest common extension.  A few words are compared until both places
reach a difference cover, a sampled set of places that any distance can be aligned to; from there
the answer is the least common prefix of neighbours in the sorted list of sampled suffixes, read
from a sparse table.  Most texts have no pair that gets so far, and none of their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger.llm.passages import split_words
from fitledger.llm.words import chunks, utf8

BLOCK_BYTES = 8 << 20
#: Pairs of places whose extensions are computed at a time.
PAIRS = 1 << 19
#: Every distance modulo 13 is a difference of two of these places.
CYCLE, COVER = 13, (0, 1, 3, 9)


class Extensions:
    """How far two places of an array agree, for many pairs at once."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(CYCLE, np.iinfo(np.int64).min)])  # agrees with no word
        self.aligned = np.zeros(CYCLE, np.int64)  # the cover's place from which a distance leads to another
        for a in COVER:
            for b in COVER:
                self.aligned[(b - a) % CYCLE] = a
        self._sort(len(words))

    def _sort(self, size: int) -> None:
        """Order the suffixes that start at the cover, and find what neighbours have in common."""
        places = np.flatnonzero(np.isin(np.arange(size + CYCLE) % CYCLE, COVER))
        places = places[places < size]
        order = np.lexsort([self.words[places + i] for i in reversed(range(CYCLE))])
        new = np.zeros(len(places), bool)
        for i in range(CYCLE):
            letter = self.words[places[order] + i]
            new[1:] |= letter[1:] != letter[:-1]
        # Ranks by the first 13, 26, 52 ... words; places past the end rank lowest.
        ranks, reach = [np.zeros(size + CYCLE, np.int64)], CYCLE
        ranks[0][places[order]] = np.cumsum(new) + 1
        while len(places) and ranks[-1].max() < len(places):
            after = places + reach
            pair = ranks[-1][places] * (len(places) + 2) + np.where(after < size, ranks[-1][np.minimum(after, size)], 0)
            order = np.argsort(pair)
            rank = np.zeros(size + CYCLE, np.int64)
            rank[places[order]] = np.cumsum(np.diff(pair[order], prepend=-1) != 0)
            ranks.append(rank)
            reach *= 2
        self.rank = np.zeros(size + CYCLE, np.int64)
        self.rank[places[order]] = np.arange(len(places))
        a, b = places[order][:-1], places[order][1:]
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            x, y = np.minimum(a + common, size), np.minimum(b + common, size)
            same = (ranks[level][x] == ranks[level][y]) & (ranks[level][x] > 0)
            common[same] += CYCLE << level
        common += self._compare(a + common, b + common, np.full(len(a), CYCLE))
        self.least = [common.astype(np.int32)]  # the sparse table: least values of 1, 2, 4 ... neighbours
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            row, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-half], row[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing words from `a` and `b` on, `most` at most, by looking at each."""
        found, open_, end = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.words) - 1
        for step in range(CYCLE):
            open_ = open_[most[open_] > step]
            open_ = open_[self.words[np.minimum(a[open_] + step, end)] == self.words[np.minimum(b[open_] + step, end)]]
            found[open_] += 1
        return found

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of agreeing words from `a` and from `b` on; `a` < `b`."""
        steps = (self.aligned[(b - a) % CYCLE] - a) % CYCLE
        found = self._compare(a, b, steps)
        far = np.flatnonzero((found == steps) & (b + steps < len(self.words) - CYCLE))
        if len(far):
            x, y = self.rank[a[far] + steps[far]], self.rank[b[far] + steps[far]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            for n in np.unique(level):
                at = np.flatnonzero(level == n)
                found[far[at]] += np.minimum(self.least[n][low[at]], self.least[n][high[at] - (1 << n)])
        return found


def _grid(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods q, i a multiple of q, where words i and i + q agree and so do those on one side."""
    places, periods, held = [], [], 0
    last = len(words) - 1
    for q in range(1, longest // 2 + 1):
        at = np.flatnonzero(words[:-q:q] == words[q::q][:len(words[:-q:q])]) * q
        if len(at):
            before = (at > 0) & (words[at - 1] == words[at + q - 1])
            after = (at + q < last) & (words[at + 1] == words[np.minimum(at + q + 1, last)])
            at = at[before | after]
            places.append(at)
            periods.append(np.full(len(at), q))
            held += len(at)
        if held >= PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], least: int = 12) -> np.ndarray:
    """All runs of some texts, given as arrays of word numbers: rows of text, start, length, period.

    Rows are in order of text, start and period.
    """
    def joined(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        # A value of its own after each text stops every extension.
        parts = [x for i in which for x in (texts[i], np.array([-1 - i]))]
        sizes = np.array([len(texts[i]) + 1 for i in which])
        return np.concatenate(parts), np.cumsum(sizes) - sizes, int(sizes.max()) - 1

    which = np.flatnonzero([len(t) >= least for t in texts])
    if len(which):  # texts in which six words in a row agree with those a period further
        words, starts, longest = joined(which)
        hit = np.zeros(len(which), bool)
        for at, period in _grid(words, longest):
            for side in (-1, 1):
                run, open_ = np.ones(len(at), np.int64), np.arange(len(at))
                for step in range(1, 6):
                    x = at[open_] + side * step
                    inside = (x >= 0) & (x + period[open_] < len(words))
                    open_, x = open_[inside], x[inside]
                    open_ = open_[words[x] == words[x + period[open_]]]
                    run[open_] += 1
                total = run if side == -1 else total + run - 1
            hit[np.searchsorted(starts, at[total >= min(6, least // 2)], "right") - 1] = True
        which = which[hit]
    if not len(which):
        return np.zeros((0, 4), np.int64)
    words, starts, longest = joined(which)
    forward, backward = Extensions(words), Extensions(words[::-1].copy())
    found = []
    for at, period in _grid(words, longest):
        start = at - backward.common(len(words) - at - period, len(words) - at)
        length = at + forward.common(at, at + period) + period - start
        keep = length >= np.maximum(least, 2 * period)
        run = np.stack([start[keep], length[keep], period[keep]], 1)
        found.append(run[np.append(True, (run[1:] != run[:-1]).any(1))[:len(run)]])  # most pairs of a run are neighbours
    runs = np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)
    smallest = np.ones(len(runs), bool)  # multiples of a run's period give the same stretch
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    start, length, period = runs[smallest].T
    text = np.searchsorted(starts, start, "right") - 1
    out = np.stack([which[text], start - starts[text], length, period], 1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 12, text: str = "text") -> DataFrame:
    """`docs` with `runs`, `n_words` and `collapsed_text`.

    A run is a stretch of at least `least` words, and of two periods, in which words one period
    apart are equal and which no neighbouring word continues; its period is the smallest one.
    `runs` lists start (from word 0), length and period, by start and then period.  In
    `collapsed_text` each run keeps its first period only, and words are joined by one space.
    Null, empty and blank texts have no words and no runs.  Every row is judged alone, so repeated
    rows have equal results; a very long text makes a block of its own.  Columns of `docs` pass
    through whatever their names, but for earlier columns with the names of the three new ones.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text).cast(pa.string())
            for a, b in chunks(utf8(texts)[1], BLOCK_BYTES):
                words = split_words(texts[a:b])
                # Hashes of this process are enough to tell words apart within a text.
                runs = find_runs([np.fromiter(map(hash, row), np.int64, len(row)) for row in words], least)
                bounds = np.searchsorted(runs[:, 0], np.arange(len(words) + 1))
                kept = []
                for row, x, y in zip(words, bounds, bounds[1:], strict=False):
                    if x < y:
                        _, start, length, period = runs[x:y].T
                        gone = np.cumsum(np.bincount(start + period, minlength=len(row) + 1) - np.bincount(start + length, minlength=len(row) + 1))
                        row = [row[i] for i in np.flatnonzero(gone[:len(row)] == 0)]
                    kept.append(b" ".join(row).decode())
                listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
                                                  pa.array([len(w) for w in words], pa.int64()), pa.array(kept, pa.string())],
                                                 ["row", *new])

    new = ["runs", "n_words", "collapsed_text"]
    rows = docs.select(F.struct("*").alias("row"))
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    kinds = (T.ArrayType(run), T.LongType(), T.StringType())
    out = rows.mapInArrow(judge, T.StructType([rows.schema["row"], *(T.StructField(c, t) for c, t in zip(new, kinds, strict=True))]))
    return out.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new], *new)
