"""Words of Arrow text columns as 64-bit hashes, found by array operations on the UTF-8 bytes.

A word is a run of bytes that are no separators; A-Z count as a-z.  Equal words have equal
hashes, and different words collide about once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character that is neither a letter nor a digit.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes looked at in one go; keeps the temporary arrays in the processor's caches.
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


np.seterr(over="ignore")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each row begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about `most` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


class Words:
    """The words of some rows: `hashes`, with row i's at `offsets[i]:offsets[i + 1]`.

    `suffix` asks for hashes of each word's last so many bytes, 8 at most; `starts` are its first 8.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES, suffix: int = 0):
        data, starts = utf8(texts)
        parts = [self._chunk(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], separators, suffix)
                 for a, b in chunks(starts)]
        none = np.zeros(0, np.uint64)
        self.hashes = np.concatenate([none, *(p[0] for p in parts)])
        self.starts = np.concatenate([none, *(p[2] for p in parts)])
        self.suffixes = np.concatenate([none, *(p[3] for p in parts)]) if suffix else none
        self.offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)]))]).astype(np.int64)

    @staticmethod
    def _chunk(data, starts, separators, suffix):
        inside = np.concatenate([[False], ~separators[data], [False]])
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        full = np.flatnonzero(starts[:-1] < starts[1:])  # a row's first and last bytes are borders too
        begins[starts[full]] = inside[starts[full] + 1]
        ends[starts[full + 1] - 1] = inside[starts[full + 1]]
        first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        counts = np.diff(np.searchsorted(first, starts))
        padded = np.zeros(len(data) + 16, np.uint8)
        padded[8:-8] = _LOWER[data]
        eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))  # the 8 bytes from each place on
        size = after - first
        start = eight[first + 8] & _LOW_BYTES[np.minimum(size, 8)]
        hashes = mix(start + size.astype(np.uint64))
        longer, done = np.flatnonzero(size > 8), 8
        while len(longer):
            left = np.minimum(size[longer] - done, 8)
            more = eight[first[longer] + 8 + done] & _LOW_BYTES[left]
            hashes[longer] = mix(hashes[longer] * np.uint64(0x9E3779B97F4A7C15) + more)
            done += 8
            longer = longer[size[longer] > done]
        tail = mix(eight[after] >> (np.uint64(64) - np.uint64(8) * np.minimum(size, suffix).astype(np.uint64))) if suffix else None
        return hashes, counts, start, tail

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def prefixes(self, n: int) -> np.ndarray:
        """Hashes of each word's first `n` bytes."""
        return mix((self.starts & _LOW_BYTES[n]) + np.uint64(n << 56))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each row's runs of `n` words and their offsets; a shorter row is one run."""
        counts = np.diff(self.offsets)
        runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], runs)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        run = np.zeros(len(self.hashes) + 1, np.uint64)
        for i in range(n):
            run = run * np.uint64(0x9E3779B97F4A7C15) + padded[i:len(run) + i]
        out = run[at]
        for row in np.flatnonzero((counts > 0) & (counts < n)):
            few = np.uint64(0)
            for word in self.hashes[self.offsets[row]:self.offsets[row + 1]]:
                few = np.multiply(few, np.uint64(0x9E3779B97F4A7C15)) + word
            out[offsets[row]] = few
        return mix(out), offsets
