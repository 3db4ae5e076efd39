"""Language identification by cross-parsing.

The words of all labelled texts are counted.  For each language a suffix automaton holds all substrings
of its most frequent words.  A new text is read through each automaton in phrases, each as long as the
automaton knows it.  The language that needs the fewest phrases for the text's letters wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitledger.llm.store import unpacked
from fitledger.llm.words import chunks, utf8

#: Letters and word borders of a language's automaton, at most.  It has under twice as many states, and
#: their numbers leave one bit of 16 free.
LETTERS = 16_000
#: Words of a language that may find room in them.
WORDS = LETTERS // 4
#: A longer run of letters counts as several words, as in languages written without spaces.
_WORD = r"\p{L}{1,64}"
#: Letters are numbered by frequency; the rarer ones share the last numbers.
_OWN, _CODES, _PAD = 46, 64, 63
#: A text is parsed in pieces of this many letters, all at once; then phrases are carried over their ends.
_PIECE = 256
#: Bytes of text whose words are counted in one go: the more, the fewer counts leave a task.
_COUNTED = 1 << 24
#: Parts into which the words of a language are dealt by hash.
_DEALS = 64
_NEW = np.uint16(1 << 15)


def automaton(codes: list[int]) -> np.ndarray:
    """Transitions (state x code) of the text's suffix automaton, flat.

    Where the text has no such continuation, the entry is that of the first state, marked `_NEW`.
    """
    link, length, moves = [-1], [0], [{}]
    last = 0
    for c in codes:
        now, last_state = len(link), last
        link.append(0)
        length.append(length[last] + 1)
        moves.append({})
        while last_state >= 0 and c not in moves[last_state]:
            moves[last_state][c] = now
            last_state = link[last_state]
        if last_state >= 0:
            known = moves[last_state][c]
            if length[known] == length[last_state] + 1:
                link[now] = known
            else:
                twin = len(link)
                link.append(link[known])
                length.append(length[last_state] + 1)
                moves.append(dict(moves[known]))
                while last_state >= 0 and moves[last_state].get(c) == known:
                    moves[last_state][c] = twin
                    last_state = link[last_state]
                link[known] = link[now] = twin
        last = now
    first = np.zeros(_CODES, np.uint16)
    for c, to in moves[0].items():
        first[c] = to
    table = np.tile(first | _NEW, (len(moves), 1))
    for state, known in enumerate(moves):
        for c, to in known.items():
            table[state, c] = to
    table[:, _PAD] = np.arange(len(moves))
    return table.ravel()


def letter_codes(known: str) -> np.ndarray:
    """A code for each code point; 0 for all that are no letters."""
    frequent = {c: i + 1 for i, (c, _) in enumerate(Counter(x for x in known.lower() if x.isalpha()).most_common(_OWN))}
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            low = letter.lower()[0]
            codes[point] = frequent.get(low) or _OWN + 1 + ord(low) % (_PAD - _OWN - 1)
    return codes


def encode(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts with one 0 between words, offsets of the texts, and their letters."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends]).astype(np.int64)
    found = codes[points]
    letter = found > 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    begins = starts[:-1][starts[:-1] < len(points)]
    keep[begins] = letter[begins]
    count = lambda what: np.concatenate([[0], np.cumsum(what)])[starts]
    return found[keep], count(keep), np.diff(count(letter))


def count_phrases(codes: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each text needs.

    All pieces are first read as if a phrase began with them.  Then each is read again from where the one
    before it really ended, until both readings are in the same state; from there on they agree.
    """
    lengths = np.diff(offsets)
    pieces = -(-lengths // _PIECE)
    first = np.concatenate([[0], np.cumsum(pieces)])
    grid = np.full((_PIECE, first[-1]), _PAD, np.uint8)
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    grid[at % _PIECE, np.repeat(first[:-1], lengths) + at // _PIECE] = codes
    state = np.zeros(first[-1], np.int64)
    path = np.empty(grid.shape, np.uint16)
    for column, to in zip(grid, path, strict=True):
        to[:] = table[state * _CODES + column]
        state = (to & ~_NEW).astype(np.int64)
    inner = np.ones(first[-1] + 1, bool)  # pieces that go on with a text
    inner[first] = False
    again = np.flatnonzero(inner)
    while len(again):
        state = (path[-1, again - 1] & ~_NEW).astype(np.int64)
        for column, old in zip(grid, path, strict=True):
            to = table[state * _CODES + column[again]]
            differs = ((to ^ old[again]) & ~_NEW) > 0
            old[again] = to
            again, state = again[differs], (to[differs] & ~_NEW).astype(np.int64)
            if not len(again):
                break
        again = again[inner[again + 1]] + 1  # these ended elsewhere than before
    sums = np.concatenate([[0], np.cumsum((path >> 15).sum(0, dtype=np.int64))])
    return sums[first[1:]] - sums[first[:-1]] + (lengths > 0)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, part, n: how often each part between white space is in some texts of a language."""
    for batch in batches:
        for a, b in chunks(utf8(batch.column(1))[1], _COUNTED):
            langs, texts = batch.column(0)[a:b], pc.utf8_lower(batch.column(1)[a:b])
            for lang in langs.unique():
                found = pc.ascii_split_whitespace(texts.filter(pc.equal(langs, lang))).flatten().value_counts()
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), found.field("values"), found.field("counts")], ["lang", "part", "n"])


def _frequent_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words found most often in all texts of each language, the most frequent first."""
    parts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_count_parts, "lang string, part string, n long")
    words = parts.select("lang", "n", F.explode(F.regexp_extract_all("part", F.lit(_WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("deal", F.pmod(F.xxhash64("word"), F.lit(_DEALS)))

    def first(rows: DataFrame, most: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("n"), F.xxhash64("word"), "word")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # No task ranks all words of a language.  Each deal may send on eight times what it is likely to hold of the result.
    best = first(first(counts, 8 * WORDS // _DEALS, "lang", "deal"), WORDS, "lang")
    found: dict[str, list[str]] = {}
    for lang, _, word in sorted(best.select("lang", "rank", "word").collect()):
        found.setdefault(lang, []).append(word)
    return found


def _learn(words: list[str], codes: np.ndarray) -> np.ndarray:
    """The automaton of as many words as `LETTERS` have room for."""
    found = encode([" ".join(words) + " "], codes)[0][:LETTERS]
    return automaton(found[:np.flatnonzero(found == 0)[-1] + 1].tolist())


def identify(docs: DataFrame, train_on: Column, lang: str = "lang", text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score (0 to 1: how many fewer phrases than the next language).

    Languages are learnt from all rows where `train_on` holds and `lang` is not null: words are counted in
    their whole texts, and the most frequent ones of each language, with `LETTERS` letters together, are
    what a text is compared with.  Every text is then read whole, however long, and a prediction sees
    nothing else.  A text without letters (null, empty) is `und` with score 0, as is every text when
    nothing is labelled.  Ties go to the first language by name.  Columns named as results are replaced.
    """
    words = _frequent_words(docs.where(train_on).select(F.col(lang).alias("lang"), F.col(text).alias("text")))
    codes = letter_codes("".join(w for known in words.values() for w in known))
    tables = [_learn(known, codes) for known in words.values()]
    shared = docs.sparkSession.sparkContext.broadcast((codes, tables))
    names = np.array([*words, "und"], object)

    def predict(column: pa.Array) -> pa.Array:
        codes, tables = shared.value
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for a, b in chunks(utf8(column)[1]):
            found, offsets, letters = encode(pc.fill_null(column[a:b], "").to_pylist(), codes)
            phrases = np.array([count_phrases(found, offsets, t) for t in tables] or [letters * 0])
            ranked = np.sort(phrases, 0)
            none = (letters == 0) | (len(tables) == 0)
            best.append(np.where(none, len(tables), np.argmin(phrases, 0)))
            clear = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(tables) > 1 else np.ones(b - a)
            score.append(np.where(none, 0.0, clear))
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
                                          ["lang_pred", "score"])

    guess = F.arrow_udf(predict, "lang_pred string, score double")
    guessed = docs.select(F.struct("*").alias("row"), guess(F.col(text)).alias("guess"))
    return guessed.select(*unpacked(docs, without={"lang_pred", "score"}), "guess.lang_pred", "guess.score")


def keep_languages(docs: DataFrame, languages: Collection[str] | None = None, least_score: float = 0.0,
                   lang: str = "lang", text: str = "text") -> DataFrame:
    """`docs` in one of `languages` (None: in any that can be told), told apart with `least_score` or more.

    Judged by text alone: a wrong label saves no document.  Texts without letters go.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    wanted = F.col("lang_pred") != "und" if languages is None else F.col("lang_pred").isin(*languages)
    return identify(rows, F.lit(True)).where(wanted & (F.col("score") >= least_score)).select(*unpacked(docs))
