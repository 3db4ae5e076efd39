"""Spelling variants: words one letter apart, found by scanning a sorted vocabulary.

The vocabulary is sorted, and a word is compared with ranges of it that share a prefix: the row of
the edit-distance matrix for a shared prefix is computed once for the whole range, three cells wide
because one edit is allowed, and a range is skipped as soon as its prefix alone needs more than
one.  Longest common prefixes of neighbours say where ranges split.

One edit leaves a long word's beginning or its end as it was.  The vocabulary is therefore sorted
twice, by the words and by the words read backwards, and only ranges that begin like the word
matter.  Spark cuts both lists into ranges of equal size, so that common beginnings don't gather in
one task; a word visits each range that may hold a variant of it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.lines import ascii_lower
from fitledger.llm.store import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words of one range of a sorted list, on average.
RANGE_WORDS = 50_000
#: Words compared with a range at a time.
QUERIES = 10_000
#: Letters that a word and its variant share at the beginning, or else at the end.
HEAD, TAIL = 3, 4


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """word, n: runs of Latin letters with A-Z lower-cased, of at least so many code points, and how often they occur."""
    found = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(found).alias("run")).groupBy("run").count()
    return words.groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


class SortedWords:
    """Sorted words as one array of code points, with the common prefixes of neighbours."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lcp = np.zeros(len(words), np.int64)  # with the word before
        same = np.arange(1, len(words))
        while len(same):
            depth = self.lcp[same]
            same = same[(self.letter(same, depth) == self.letter(same - 1, depth)) & (self.size[same] > depth)]
            self.lcp[same] += 1

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Letter number `at` of each word, 0 outside of it."""
        inside = (at >= 0) & (at < self.size[word])
        return np.where(inside, self.letters[np.where(inside, self.start[word] + at, 0)], 0)


def one_edit_pairs(queries: SortedWords, words: SortedWords, head: int) -> tuple[np.ndarray, np.ndarray]:
    """All (query, word) at an edit distance of exactly one that share their first `head` letters.

    Each state is a query, a range of `words` with a common prefix, and the distances between that
    prefix and the query's beginnings that are one letter shorter, equally long and one longer.
    """
    # Ranges of words with one head, and the queries of each head.
    border = np.append(np.flatnonzero(words.lcp < head), len(words.size))
    heads = _heads(words, border[:-1], head)
    of = {h: i for i, h in enumerate(heads)}
    group = np.array([of.get(h, -1) for h in _heads(queries, np.arange(len(queries.size)), head)], np.int64)
    query = np.flatnonzero(group >= 0)
    low, high = border[group[query]], border[group[query] + 1]
    less, equal, more = (np.full(len(query), v, np.int8) for v in (1, 0, 1))
    depth, found = head, []
    while len(query):
        # Cut each range where the next letter changes.
        cuts = np.flatnonzero(words.lcp == depth)
        first, last = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high)
        times = last - first + 1
        state = np.repeat(np.arange(len(query)), times)
        nth = np.arange(len(state)) - np.repeat(np.cumsum(times) - times, times)
        inner = np.append(cuts, 0)
        begin = np.where(nth == 0, low[state], inner[np.minimum(first[state] + nth - 1, len(cuts))])
        end = np.where(nth == times[state] - 1, high[state], inner[np.minimum(first[state] + nth, len(cuts))])
        query, low, high, less, equal, more = query[state], begin, end, less[state], equal[state], more[state]
        # Words that end here are complete.
        over = words.size[low] == depth
        gap = queries.size[query] - depth
        distance = np.where(gap == -1, less, np.where(gap == 0, equal, np.where(gap == 1, more, 2)))
        hit = over & (distance == 1)
        found.append((query[hit], low[hit]))
        query, low, high, less, equal, more = (x[~over] for x in (query, low, high, less, equal, more))
        # The next row of the matrix, three cells wide.
        letter, left = words.letter(low, np.full(len(low), depth)), queries.size[query]
        differs = [letter != queries.letter(query, np.full(len(query), depth + k)) for k in (-1, 0, 1)]
        next_less = np.minimum(less + differs[0], equal + 1)
        next_equal = np.minimum(np.minimum(equal + differs[1], more + 1), next_less + 1)
        next_more = np.minimum(more + differs[2], next_equal + 1)
        depth += 1
        next_less[left < depth - 1], next_equal[left < depth], next_more[left < depth + 1] = 2, 2, 2
        alive = np.minimum(np.minimum(next_less, next_equal), next_more) <= 1
        query, low, high = query[alive], low[alive], high[alive]
        less, equal, more = (np.minimum(x[alive], 2).astype(np.int8) for x in (next_less, next_equal, next_more))
    return np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)]), np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])


def _heads(words: SortedWords, which: np.ndarray, head: int) -> list[bytes]:
    letters = np.stack([words.letter(which, np.full(len(which), i)) for i in range(head)], 1).astype(np.uint32)
    return [row.tobytes() for row in letters]


def may_hold(prefix: str, word: str) -> bool:
    """Whether one edit at most turns some beginning of `word` into `prefix`."""
    at = next((i for i, (a, b) in enumerate(zip(prefix, word, strict=False)) if a != b), min(len(prefix), len(word)))
    rest = prefix[at:]
    return (not rest or word.startswith(rest[1:], at + 1) or word.startswith(rest, at + 1) or word.startswith(rest[1:], at))


def _common(a: str, b: str) -> str:
    return a[:next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, best: for each word of `vocabulary` (word, n) with variants one edit away, how many, and the commonest.

    `best` is a struct (n, word); of equally common variants it is the first in code-point order.
    Words have at least seven code points and stand in one row each.
    """
    lists = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    lists = lists.withColumn("key", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    ranges = int(vocabulary.count() * 2 // RANGE_WORDS + 1)
    ranged = stored(lists.repartitionByRange(ranges, "backwards", "key").withColumn("range", F.spark_partition_id()), "sorted-words")
    # One row for each range: 40,000 for a vocabulary of a thousand million words.
    limits = sorted((r.backwards, r.first, r.last, r.range) for r in ranged.groupBy("backwards", "range").agg(
        F.min("key").alias("first"), F.max("key").alias("last")).collect())
    sides = {side: [(a, b, _common(a, b), r) for s, a, b, r in limits if s == side] for side in (False, True)}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = {side: [x[0] for x in found] for side, found in sides.items()}
        lasts = {side: [x[1] for x in found] for side, found in sides.items()}
        for batch in batches:
            row, other = [], []
            for i, (side, key, own) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("backwards", "key", "range")), strict=True)):
                head = key[:TAIL if side else HEAD]
                low, high = bisect_left(lasts[side], head), bisect_right(firsts[side], head + "\U0010ffff")
                for _, _, prefix, target in sides[side][low:high]:
                    if target != own and may_hold(prefix, key):
                        row.append(i)
                        other.append(target)
            mine = batch.select(["backwards", "key", "n"])
            for rows, targets, listed in ((mine, batch.column("range"), True), (mine.take(pa.array(row, pa.int64())), pa.array(other, pa.int32()), False)):
                yield pa.RecordBatch.from_arrays([*rows.columns, targets.cast(pa.int32()), pa.array([listed] * len(rows), pa.bool_())],
                                                 ["backwards", "key", "n", "range", "listed"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        backwards = table["backwards"][0].as_py()
        keys, listed = table["key"].to_pylist(), np.flatnonzero(table["listed"].to_numpy())
        step = -1 if backwards else 1
        words = SortedWords([keys[i] for i in listed])
        names, counts = pa.array([keys[i][::step] for i in listed], pa.string()), table["n"].to_numpy()[listed]
        order = np.empty(len(listed), np.int64)
        order[pc.sort_indices(names).to_numpy()] = np.arange(len(listed))
        out = []
        for at in range(0, len(keys), QUERIES):
            asked = SortedWords(keys[at:at + QUERIES])
            query, word = one_edit_pairs(asked, words, TAIL if backwards else HEAD)
            if backwards:  # pairs with equal beginnings are found in the other list
                ends = [asked.letter(query, asked.size[query] - 1 - i) == words.letter(word, words.size[word] - 1 - i) for i in range(HEAD)]
                new = ~np.logical_and.reduce(ends)
                query, word = query[new], word[new]
            best = np.lexsort((order[word], -counts[word], query))
            query, word = query[best], word[best]
            first = np.flatnonzero(np.diff(query, prepend=-1))
            out.append(pa.table({"word": pa.array([keys[at + i][::step] for i in query[first]], pa.string()),
                                 "n_near": np.diff(np.append(first, len(query))), "best_n": counts[word[first]], "best": names.take(pa.array(word[first]))}))
        return pa.concat_tables(out)

    visits = ranged.select("backwards", "key", "n", "range").mapInArrow(visit, "backwards boolean, key string, n long, range int, listed boolean")
    found = visits.groupBy("backwards", "range").applyInArrow(compare, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.struct((-F.col("b.less")).alias("n"), F.col("b.word").alias("word")).alias("best"))


def group_variants(docs: DataFrame, ratio: int = 10, min_length: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """Per word of all texts: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters (see `count_words`); `min_length` is seven at least.  `form` is
    the commonest word one inserted, deleted or replaced code point away, if that is at least
    `ratio` times as common (`form_n` against `n`), else null; ties go to the first in code-point
    order.  `root` is reached by going from form to form; a word without a form is its own.
    Null and empty texts, and an empty table, give no words; repeated rows count each time; a text
    or a word may be of any length.
    """
    if min_length < HEAD + TAIL or ratio < 2:
        raise ValueError(f"words need at least {HEAD + TAIL} letters, and the ratio is 2 at least")
    words = stored(count_words(docs, min_length, min_count, text), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    fits: Column = F.col("best.n") >= F.col("n") * ratio
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(fits, F.col("best.word")).alias("form"), F.when(fits, F.col("best.n")).alias("form_n")), "forms")
    # A form is `ratio` times as common as its word, so a path has few steps; each join doubles those taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most, steps = formed.agg(F.max("n")).first()[0] or 1, 1
    while ratio ** steps <= most:
        roots = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
