"""Repeated passages, spelling variants and periodic runs against brute force, on small rows made here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitledger.llm import passages, periods, spelling

WORDS = re.compile("[^\x20\x09-\x0D]+")


def rows_of(odd) -> list[tuple]:
    return [(r.doc_id, r.text) for r in odd.collect()]


def brute_passages(rows, length):
    first: dict = {}
    order = lambda i: float("inf") if i is None else i
    texts = [(i, WORDS.findall(text or "")) for i, text in rows]
    for i, words in texts:
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            first[window] = min(first.get(window, float("inf")), order(i))
    for i, words in texts:
        gone = {at + k for at in range(len(words) - length + 1) if first[tuple(words[at:at + length])] < order(i) for k in range(length)}
        yield i, " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)


@pytest.mark.parametrize("size", [passages.PART_BYTES, 300])
def test_repeated_passages(spark, odd, monkeypatch, size):
    monkeypatch.setattr(passages, "PART_BYTES", size)
    monkeypatch.setattr(passages, "BLOCK_BYTES", size)
    rng = random.Random(1)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    made = [(rng.choice([100 + i, None]), "\n ".join(" ".join(rng.choice(shared)) + f" own{i}" * rng.randint(0, 9) for _ in range(3))) for i in range(60)]
    rows = rows_of(odd) + made + [(90, made[0][1]), (91, "é É e" * 20), (92, "é É e" * 20)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, key int").repartition(5)
    out = passages.drop_repeated_passages(df, length=6)
    assert out.columns == ["doc_id", "text", "row", "key", "kept_text", "n_words", "n_removed"]
    got = Counter((r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in out.collect())
    assert got == Counter(brute_passages(rows, 6))


def test_tables_without_rows_or_texts(spark, odd, empty):
    assert passages.drop_repeated_passages(empty).count() == 0
    assert periods.collapse_runs(empty).count() == 0
    assert spelling.group_variants(empty).count() == 0
    clash = odd.selectExpr("doc_id", "text", "n as runs", "n as word", "digest as row")
    assert periods.collapse_runs(clash).count() == odd.count() == passages.drop_repeated_passages(clash).count()
    assert [r.word for r in spelling.group_variants(clash).collect()] == ["epsilon"]  # the only long word in two rows


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("size", [spelling.RANGE_WORDS, 20])
def test_spelling_variants(spark, odd, monkeypatch, size):
    monkeypatch.setattr(spelling, "RANGE_WORDS", size)
    monkeypatch.setattr(spelling, "QUERIES", 30)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 9))) for _ in range(15)]
    for _ in range(150):  # words that differ from others in one letter, or two
        word, at = rng.choice(words), rng.randrange(6)
        words.append(word[:at] + rng.choice(["", "a", "bé", word[at] + "c"]) + word[at + 1:])
    texts = [", ".join(word.replace("a", rng.choice("aA")) for word in rng.choices(words, [3 ** (i % 9) for i in range(len(words))], k=80)) for _ in range(60)]
    texts.append("kettenwort " * 300 + "kettenwor " * 20 + "kettenwo " * 2)  # a form of a form
    rows = [(None, t) for t in texts] + rows_of(odd)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = {w: k for w, k in Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= 7).items() if k >= 2}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in close.items() if vs}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = {tuple(r) for r in spelling.group_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(w, form.get(w), root(w), k, len(close[w]), n.get(form.get(w))) for w, k in n.items()}
    assert len(form) > 10 and any(root(w) != f for w, f in form.items())


def test_variants_need_long_words_and_a_ratio(odd):
    with pytest.raises(ValueError, match="letters"):
        spelling.group_variants(odd, min_length=5)
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_variants(odd, ratio=1)


def brute_runs(words, least=12):
    found: dict = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(least, 2 * q):
                found.setdefault((start, at + q - start), q)
            at += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            n, kinds = rng.randint(0, 90), rng.choice([1, 2, 2, 3, 50])
            text = [rng.randrange(kinds) for _ in range(n)]
            if n > 5 and rng.random() < 0.5:
                period, start = rng.randint(1, n // 2), rng.choice([0, n // 3])
                text = [text[i % period] if i > start else text[i] for i in range(n)]
            texts.append(np.array(text, np.int64))
        runs = periods.find_runs(texts)
        assert [[(s, q, n) for t, s, n, q in runs.tolist() if t == i] for i in range(len(texts))] == [brute_runs(t.tolist()) for t in texts]


def test_collapsed_runs(spark, odd):
    rng = random.Random(4)
    made = [(i, " ".join(["start", *rng.choices("abcd", k=rng.randint(1, 9)) * rng.randint(1, 9), "end"])) for i in range(50)]
    rows = [r for r in rows_of(odd) if len(r[1] or "") < 1000] + made
    want = Counter()
    for i, text in rows:
        words = WORDS.findall(text or "")
        runs = brute_runs(words)
        gone = {at for start, q, length in runs for at in range(start + q, start + length)}
        want[i, tuple((s, n, q) for s, q, n in runs), " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    got = periods.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed_text) for r in got) == want
    long = periods.collapse_runs(odd).where("doc_id = 6").first()
    assert (long.runs, long.collapsed_text) == ([(0, 30_000, 1)], "word")
