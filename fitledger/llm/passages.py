"""Removal of passages that documents repeat from one another, word for word.

Every run of a fixed number of words is a window with a Rabin-Karp hash.  The documents of each
hash are compared in Spark; windows that an earlier document has too are joined to maximal
intervals of words, and those words are removed.

Hashes are first compared within each block of about 8 MB of text, so that a passage which stands
in very many documents costs one entry a block and not one a document.  What is left is grouped by
a second, independent hash into parts whose number grows with the text, which makes a false match
among N windows about N / 2**86 likely for each window (with parts of a few million).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger.llm.words import chunks, mix, utf8

#: Bytes of text whose windows are compared before they are sent anywhere.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose windows are compared in one part, on average.
PART_BYTES = 24 << 20
_NO_ID = np.iinfo(np.int64).max
_PACKED = ["part", "hashes", "counts", "names"]
_PACKED_SCHEMA = "part long, hashes binary, counts binary, names binary"


class _Hasher:
    """Rabin-Karp hashes of byte ranges, modulo 2**64, with a random value for each byte."""

    def __init__(self, seed: int):
        self.values = mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 20))
        self.base = int(self.values[0]) | 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            steps = np.full(len(data) + 1, self.base, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.inverses = np.cumprod(steps, dtype=np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """Each text's words, separated by space, tab, line feed, vertical tab, form feed or return."""
    return [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]


def windows(words: list[list[bytes]], length: int, *hashers: _Hasher) -> tuple[np.ndarray, ...]:
    """The row, the first word's number in the row and the hashes of each run of `length` words."""
    data = np.frombuffer(b"\n".join(b" ".join(row) for row in words), np.uint8)
    breaks = np.flatnonzero((data == 32) | (data == 10))
    starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    sizes = np.array([max(len(row), 1) for row in words])
    row = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = len(row) - length + 1
    whole = np.flatnonzero(row[:last] == row[length - 1:]) if last > 0 else np.zeros(0, np.int64)
    return row[whole], place[whole], *(h.ranges(data, starts[whole], ends[whole + length - 1]) for h in hashers)


def _segments(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hash, and whether a smaller id has the same hash, in that order."""
    order = np.argsort(hashes)
    if not len(order):
        return order, np.zeros(0, bool)
    first = _segments(hashes[order])
    least = np.minimum.reduceat(ids[order], first)
    return order, ids[order] > np.repeat(least, np.diff(np.append(first, len(order))))


def _packed(part: np.ndarray, row: np.ndarray, hashes: np.ndarray, *names: np.ndarray) -> list[tuple]:
    """One record for each part: its hashes row by row, how many each row has, and what the rows are called."""
    if not len(part):
        return []
    order = np.lexsort((row, part))
    part, row, hashes = part[order], row[order], hashes[order]
    of_row, of_part = _segments(part, row), _segments(part)
    counts = np.diff(np.append(of_row, len(row))).astype(np.int32)
    called, out = np.stack(names, 1), []
    for a, b in zip(of_part, np.append(of_part[1:], len(part)), strict=True):
        x, y = np.searchsorted(of_row, [a, b])
        out.append((int(part[a]), hashes[a:b].tobytes(), counts[x:y].tobytes(), called[row[of_row[x:y]]].tobytes()))
    return out


def _unpacked(table: pa.Table, names: int) -> tuple[np.ndarray, ...]:
    """The hashes of some records, and their rows' names beside each."""
    def column(name: str, kind: type) -> np.ndarray:  # without copying it
        found = pa.concat_arrays([pa.array([], pa.binary()), *table[name].chunks])
        bounds = np.frombuffer(found.buffers()[1], np.int32)[[found.offset, found.offset + len(found)]] if len(found) else (0, 0)
        return np.frombuffer(found.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[1]].view(kind)

    hashes, counts, called = column("hashes", np.uint64), column("counts", np.int32), column("names", np.int64)
    return hashes, *np.repeat(called.reshape(-1, names), counts, axis=0).T


def drop_repeated_passages(docs: DataFrame, length: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `kept_text`, `n_words` (before) and `n_removed`.

    A word goes if a window of `length` words covers it that also stands in a document with a
    smaller `doc_id` (an integer); windows are judged in the texts as given.  Rows with one id are
    the same document to each other, and a null id counts as the largest.  The kept words are
    joined by one space.  Null, empty and blank texts have no words and become empty; shorter texts
    than a window stay whole; a very long text is one row of a block of its own.  Columns of `docs`
    pass through whatever their names, but for earlier columns with the names of the three new ones.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = np.uint64(size // PART_BYTES + 1)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _Hasher(1), _Hasher(2)
        for batch in batches:
            offsets = utf8(batch.column(2))[1]
            for a, b in chunks(offsets, BLOCK_BYTES):
                found = []
                for x, y in chunks(offsets[a:b + 1]):  # hashed in smaller pieces, which keeps the sums small
                    row, _, *both = windows(split_words(batch.column(2)[a + x:a + y]), length, one, two)
                    found.append((row + x, *both))
                row, hashes, other = (np.concatenate(column) for column in zip(*found, strict=True))
                ids = batch.column(0)[a:b].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                keys = batch.column(1)[a:b].to_numpy()
                order, later = _later(hashes, ids[row])
                part, row, hashes = (other % parts)[order].astype(np.int64), row[order], hashes[order]
                once = np.zeros(len(row), bool)
                once[_segments(hashes, keys[row])] = True  # a window that a row, or its copy, holds again
                for settled, keep in ((True, later & once), (False, ~later & once)):
                    if found := _packed(part[keep], row[keep], hashes[keep], ids, keys):
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found, strict=True)), pa.array([settled] * len(found))],
                                                         [*_PACKED, "settled"])

    def compare_part(table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        hashes, ids, keys = _unpacked(table.filter(pa.array(~settled)), 2)
        order, later = _later(hashes, ids)
        known, _, owners = _unpacked(table.filter(pa.array(settled)), 2)
        hashes, keys = np.concatenate([hashes[order][later], known]), np.concatenate([keys[order][later], owners])
        order = np.lexsort((hashes, keys))
        order = order[_segments(keys[order], hashes[order])]
        called, row = np.unique(keys[order], return_inverse=True)
        found = _packed((keys[order].view(np.uint64) % parts).astype(np.int64), row, hashes[order], called)
        return pa.table(dict(zip(_PACKED, map(list, zip(*found, strict=True)), strict=True)) if found else {c: [] for c in _PACKED},
                        schema=pa.schema([("part", pa.int64()), *((c, pa.binary()) for c in _PACKED[1:])]))

    def gather(table: pa.Table) -> pa.Table:
        hashes, keys = _unpacked(table, 1)
        order = np.argsort(keys, kind="stable")
        first = _segments(keys[order])
        bounds = pa.array(np.append(first, len(order)), pa.int32())
        return pa.table({"key": keys[order][first], "found": pa.ListArray.from_arrays(bounds, pa.array(hashes[order].view(np.int64)))})

    named = docs.select(F.col(doc_id).cast("long").alias("id"), key.alias("key"), F.col(text).cast("string").alias("text"))
    compared = named.mapInArrow(compare_blocks, _PACKED_SCHEMA + ", settled boolean").groupBy("part").applyInArrow(compare_part, _PACKED_SCHEMA)
    # The results come back sorted by document: one row for each that repeats something.
    repeated = compared.groupBy("part").applyInArrow(gather, "key long, found array<long>")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(repeated, "key", "left").drop("key")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(1)
        for batch in batches:
            texts = batch.column(0).field(text).cast(pa.string())
            words, found = split_words(texts), batch.column(1)
            removed = [0] * len(words)
            kept = []
            for i, row in enumerate(words):
                if found[i].is_valid:
                    _, place, hashes = windows([row], length, hasher)
                    hit = place[np.isin(hashes, np.asarray(found[i].values).view(np.uint64))]
                    change = np.bincount(hit, minlength=len(row) + 1)[:len(row) + 1] - np.bincount(hit + length, minlength=len(row) + 1)
                    gone = np.cumsum(change)[:len(row)] > 0
                    removed[i] = int(gone.sum())
                    row = [row[at] for at in np.flatnonzero(~gone)]
                kept.append(b" ".join(row).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array([len(w) for w in words], pa.int64()),
                                              pa.array(removed, pa.int64())], ["row", "kept_text", "n_words", "n_removed"])

    new = ["kept_text", "n_words", "n_removed"]
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, t) for c, t in zip(new, (T.StringType(), T.LongType(), T.LongType()), strict=True))])
    out = rows.mapInArrow(remove, schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new], *new)
