"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitledger.llm import chat, copies, hmm, jobs, language, leaks, lines, mixing, similar, toxicity, urls

SPACE = " \t\n\x0b\x0c\r"
SYLLABLES = {"en": "th er on an re he in ed", "de": "sch ung keit ein ver zu ich ge"}


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def invented(rng: random.Random, n: int, lang: str = "en") -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n)]


def brute_lines(rows, least):
    docs = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(SPACE))
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    out = []
    for i, text in rows:
        kept = [x for x in (text or "").split("\n") if not key(x) or len(docs[key(x)]) < least]
        n = len((text or "").split("\n"))
        out.append((i, "\n".join(kept), n, n - len(kept)))
    return out


def test_shared_lines(spark, odd):
    rng = random.Random(1)
    made = [(100 + i, "\n".join(rng.choices(["Menu", " menu\t", "É", "é", "", "only " + str(i), "rare"], k=6))) for i in range(40)]
    rows = made + [(r.doc_id, r.text) for r in odd.collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    got = lines.drop_shared_lines(df, min_docs=5).select("doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == Counter(brute_lines(rows, 5))


@pytest.mark.parametrize("digest", [copies.sha256, lambda text: F.encode((F.length(text) % 3).cast("string"), "utf-8")],
                         ids=["sha256", "digests that collide"])
def test_exact_copies(spark, odd, digest):
    rows = [(r.doc_id, r.text) for r in odd.collect()] + [(20, "a b"), (21, "ab "), (22, "a  b"), (23, "abc"), (24, "abd")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = copies.find_copies(df, digest=digest, files_per_batch=1).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(f"[{SPACE}]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    want = Counter()
    for members in groups.values():
        best = min(members)
        want.update((None if m[1] else m[2], None if best[1] else best[2], len(members)) for m in members)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) == copies.drop_copies(df).count()


def test_near_duplicates_match_brute_force(spark, odd):
    rng = random.Random(2)
    texts = [invented(rng, 80) for _ in range(12)]
    for base in list(texts):
        for changes in (1, 2, 5, 12):
            new = list(base)
            for at in rng.sample(range(80), changes):
                new[at] = "changed" + str(rng.random())
            texts.append(new)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, " ".join(texts[0]))]
    got = {r.doc_id: r for r in similar.find_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(76)} for i, w in ((i, t.split()) for i, t in rows)}
    links = Counter()
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            assert got[a].class_id == got[b].class_id
            if rows[0][1] == "" or sets[a] != sets[b]:
                links[a] += b != 900
                links[b] += a != 900
    assert all(got[i].n_links == links[i] for i in sets if i != 900)
    assert sum(r.kept for r in got.values()) == len({r.class_id for r in got.values()})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 5)
    rng = random.Random(3)
    base = invented(rng, 200)
    rows = [(i, " ".join([*base[:i], "new" + str(i), *base[i + 1:]])) for i in range(23)]
    got = similar.find_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 22)}


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(invented(rng, 30, lang)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 60)
    assert got.where("doc_id >= 60 and lang_pred = lang").count() >= 58


def test_automaton_knows_all_substrings_and_no_others():
    text = [1, 2, 1, 1, 3, 2, 1]
    table = language.automaton(text)
    found = {tuple(text[a:b]) for a in range(8) for b in range(a + 1, 8)}
    for n in range(1, 5):
        for word in itertools.product([1, 2, 3], repeat=n):
            phrases = language.count_phrases(np.array(word, np.uint8), np.array([0, n]), table)[0]
            assert (phrases == 1) == (word in found)


def test_phrases_go_on_over_pieces():
    rng = np.random.default_rng(12)
    table = language.automaton(rng.integers(1, 4, 400).tolist())
    texts = [rng.integers(1, 5, n) for n in (0, 1, 255, 256, 257, 3000)] + [np.full(2000, 2), np.tile([1, 2, 3], 500)]
    moves, want = table.reshape(-1, 64), []
    for text in texts:
        state, phrases = 0, int(len(text) > 0)
        for code in text:
            to = int(moves[state, code])
            state, phrases = to & 0x7FFF, phrases + (to >> 15)
        want.append(phrases)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    assert language.count_phrases(np.concatenate(texts).astype(np.uint8), offsets, table).tolist() == want


def test_chosen_languages_stay_whatever_their_label(spark):
    rng = random.Random(13)
    syllables = SYLLABLES | {"fr": "eau que oi ment les des qui", "es": "cion ado los por ar ella"}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(40)), lang) for i, lang in enumerate([*syllables] * 30)]
    rows += [(500, rows[0][1], "fr"), (501, rows[1][1], None), (502, "12 34", "en"), (503, None, "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_languages(df, ["en", "es"]).collect()}
    assert kept == {i for i, _, lang in rows[:120] if lang in ("en", "es")} | {500}
    assert language.keep_languages(df).count() == 122
    assert language.keep_languages(df, least_score=1.0).count() == 0


def test_languages_with_only_long_texts_are_not_learnt(spark):
    rng = random.Random(14)
    rows = [(1, " ".join(invented(rng, 50)), "en"), (2, " ".join(invented(rng, 9000, "de")), "de")]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "en", 2: "de"}


def test_languages_are_learnt_from_every_labelled_text(spark):
    # Made-up words: each text has one of its own, found again only in the unlabelled ones.
    rng = random.Random(15)
    own = {lang: ["".join(rng.choices(letters, k=12)) for _ in range(300)] for lang, letters in {"aa": "abcdefgh", "bb": "abcdefgh"}.items()}
    rows = [(i, f"{word} lorem {word}", lang) for lang, words in own.items() for i, word in enumerate(words)]
    rows += [(1000 + i, word, None) for words in own.values() for i, word in enumerate(words)]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).where("lang is null")
    wanted = {word: lang for lang, words in own.items() for word in words}
    assert {r.text: r.lang_pred for r in got.collect()} == wanted


def test_likelihood_is_exact_and_base_score_matches_counts(spark):
    rng = np.random.default_rng(5)
    model = hmm.Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[0.5, 0.1], [0.2, 0.6], [0.3, 0.3]]))
    texts = [rng.integers(0, 3, n) for n in (1, 4, 6)]
    got = hmm.log_likelihood(model, np.concatenate(texts), np.array([0, 1, 5, 11]))
    for text, score in zip(texts, got, strict=True):
        total = 0.0
        for states in itertools.product([0, 1], repeat=len(text)):
            p = model.start[states[0]] * model.emit[text[0], states[0]]
            for a, b, c in zip(states, states[1:], text[1:], strict=False):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        assert score == pytest.approx(math.log10(total))
    rows = [(i, " ".join(invented(random.Random(i), 20))) for i in range(30)] + [(50, None), (51, "never-seen")]
    out = {r.doc_id: r for r in hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 25).collect()}
    counts = Counter(w for i, t in rows if i < 25 for w in [*(t or "").split(), 0])
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").split(), 0]
        assert out[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)


def test_states_start_from_whole_texts(spark):
    text = np.repeat(np.array([3, 4], np.uint16), [25_000, 5_000])
    sequences = spark.createDataFrame([(bytearray(text.tobytes()),)], "classes binary")
    totals = np.bincount(text, minlength=hmm.CLASSES)
    emit = hmm.train(sequences, totals, rounds=0).emit
    assert emit[4] / emit[3] == pytest.approx(0.2, rel=0.01)


def test_severity_orders_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        n = (i % 3) * 2  # made-up abuse: none, some, much
        rows.append((i, " ".join(rng.sample([*invented(rng, 40), *rng.sample(["vilea", "vileb", "vilec", "viled", "vilee"], n)], 40 + n))))
        labels.append((i, int(n > 0)))
    got = toxicity.rate(spark.createDataFrame(rows, "doc_id long, text string"),
                        spark.createDataFrame(labels[:450], "doc_id long, toxic int")).collect()
    late = [r for r in got if r.doc_id >= 450]
    assert sum(r.toxic == (r.doc_id % 3 > 0) for r in late) >= 0.97 * len(late)
    mean = [np.mean([r.severity for r in late if r.doc_id % 3 == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix(df)
    got = drawn.collect()
    again = mixing.mix(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) < 0.02 * t for s, t in target.items())


def test_mix_meets_targets_of_small_sources(spark):
    rng = random.Random(15)
    rows = [(i, "w " * rng.randint(100, 600), f"s{i % 40:02}") for i in range(400)]  # ten documents each
    taken, target = Counter(), {}
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) < 0.02 * t for s, t in target.items())


def test_pivoting_keeps_the_words_of_a_group():
    rng = np.random.default_rng(16)
    n = 500
    for bucket in range(5):
        open_, size = rng.random(n), rng.integers(0, 1000, n)
        table = pa.table({"doc_id": np.arange(n), "source": ["a"] * n, "size": size, "tie": np.arange(n), "copies": np.zeros(n, np.int64),
                          "open": open_, "level": [0] * n, "bucket": [bucket] * n, "whole": [False] * n, "target": [0.0] * n})
        out = mixing._pivot(table)
        left, copies = out["open"].to_numpy(), out["copies"].to_numpy()
        assert (left > 0).sum() <= 1 and set(copies) <= {0, 1}
        # Documents without words count as one.
        assert out["size"].to_numpy() @ (left + copies) == pytest.approx(size @ open_, abs=int((size == 0).sum()) + 1)


def test_long_answers_are_checked_in_parts(spark):
    rng = random.Random(17)
    vocabulary = ["".join(invented(rng, 3)) for _ in range(3000)]
    question, answer = rng.sample(vocabulary, 30), rng.sample(vocabulary, 80)
    parts = leaks._passages([" ".join(question) + "? " + " ".join(answer)])
    assert [len(p.answer) for p in parts] == [25, 55]  # 110 words in two parts
    rows = [(1, " ".join(question + answer)), (2, " ".join(question + rng.sample(vocabulary, 80))), (3, " ".join(answer[25:]))]
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame([(7, " ".join(question) + "? " + " ".join(answer))], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == {1, 3}


def test_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    items = [(i, " ".join(invented(rng, 30)) + ". " + " ".join(invented(rng, 6))) for i in range(20)]
    rows = []
    for i in range(100):
        words = invented(rng, 150)
        if i < 40:
            passage = items[i % 20][1].split()
            if i >= 20:  # reworded
                passage[3], passage[20] = "other", "words"
            words[i:i] = passage
        rows.append((i, " ".join(words)))
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i % 20) for i in range(40)}


def brute_leaks(rows, items):
    """(row, item) where the longest common subsequence has 70% of the item's words."""
    plain = lambda text: text.replace(".", "").split()
    bags = [(k, plain(item), Counter(plain(item))) for k, item in items]
    out = set()
    for i, text in rows:
        words, held = plain(text), Counter(plain(text))
        for k, passage, bag in bags:
            least = 0.7 * len(passage)
            if sum(min(n, held[w]) for w, n in bag.items()) < least:
                continue
            best = [0] * (len(words) + 1)
            for a in passage:
                new = [0]
                for at, b in enumerate(words):
                    new.append(best[at] + 1 if a == b else max(new[at], best[at + 1]))
                best = new
            if best[-1] >= least:
                out.add((i, k))
    return out


def test_reworded_copies_are_found_in_the_latent_space(spark):
    rng = random.Random(14)
    often = ["".join(invented(rng, 2)) + str(i) for i in range(15)]
    items, rows = [], []
    for i in range(20):
        rare = [f"rare{i}x{j}" for j in range(5)]
        items.append((i, " ".join([*rare, *often])))
        rows.append((i, " ".join([*rare[:2], "three", "other", "words", *often])))
    rows += [(100 + i, " ".join(rng.sample(often, 15) + invented(rng, 40))) for i in range(200)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {alike: {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark, alike=alike, covered=0.8).collect()} for alike in (2.0, 0.5)}
    assert not found[2.0] and found[0.5] == {(i, i) for i in range(20)}


def test_latent_axes_hold_what_the_exact_decomposition_does(spark):
    rng, draw = random.Random(15), np.random.default_rng(15)
    topics = [[f"t{k}w{j}" for j in range(40)] for k in range(10)]
    texts = [" ".join(rng.choices(topics[i % 10], k=leaks.PASSAGE)) for i in range(300)]
    rows = [leaks.Words(pa.array([t]), leaks.NON_WORD).hashes for t in texts]
    terms = np.unique(np.concatenate(rows))
    rarity = draw.uniform(0.5, 2, len(terms))
    matrix = np.array([np.bincount(np.searchsorted(terms, r), minlength=len(terms)) * rarity for r in rows])
    axes = leaks.latent_axes(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), terms, rarity)
    assert axes.shape == (len(terms), leaks.RANK) and np.allclose(axes.T @ axes, np.eye(leaks.RANK))
    exact = (np.linalg.svd(matrix, compute_uv=False)[:leaks.RANK] ** 2).sum()
    assert ((matrix @ axes) ** 2).sum() > 0.9 * exact


def test_latent_space_is_fitted_on_every_document(spark, monkeypatch):
    fitted, fit = [], leaks.latent_axes
    monkeypatch.setattr(leaks, "latent_axes", lambda texts, *rest: fitted.append(texts.distinct().count()) or fit(texts, *rest))
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('some words of document ', id) AS text")
    benchmark = spark.createDataFrame([(1, "which words are in document 7? some words of document 7")], "item_id long, text string")
    leaks.find_leaks(docs, benchmark).count()
    assert fitted == [5001]


def test_copies_of_short_items_among_many_match_brute_force(spark):
    rng = random.Random(9)
    vocabulary = ["".join(invented(rng, 3)) for _ in range(1500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=40 if i < 150 else 7)) + ". " + " ".join(rng.choices(vocabulary, k=3))) for i in range(250)]
    rows = []
    for i in range(500):
        words, passage = rng.choices(vocabulary, k=60), items[i % 250][1].split()
        if i >= 250:  # reworded
            passage[2] = "other"
        words[i % 50:i % 50] = passage
        rows.append((i, " ".join(words)))
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = brute_leaks(rows, items)
    assert len(want) == 500
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_passage_in_a_third_of_all_documents_is_found(spark):
    rng = random.Random(10)
    items = [(i, " ".join(invented(rng, 12)) + ". " + " ".join(invented(rng, 3))) for i in range(100)]
    rows = []
    for i in range(300):
        words = invented(rng, 60)
        words[20:20] = items[1 + i % 99][1].split()
        if i % 3 == 0:
            words[20:20] = items[0][1].split()
        rows.append((i, " ".join(words)))
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = brute_leaks(rows, items)
    assert sum(k == 0 for _, k in want) >= 100
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_urls(spark):
    cases = {"http://A.Example.com/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com": ("notexample.com", "", None, "allow"), "ftp://x.org/free-porn": ("x.org", "/free-porn", None, "block"),
             "http://x.org/pornography": ("x.org", "/pornography", None, "allow"), "http://x.org/casino": ("x.org", "/casino", None, "allow"),
             "http://x.org/casino/casino": ("x.org", "/casino/casino", None, "allow"), "http://x.org/casino/poker": ("x.org", "/casino/poker", None, "block"),
             None: ("", "", None, "allow"), "no address": ("", "", None, "allow")}
    df = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(df, jobs.URL_RULES).collect()}
    assert got == cases


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own marks.
    rows = [(1, 2, "assistant", "b </turn>\n### assistant: \\"), (1, 1, "user", "a"), (1, 3, "user", None), (1, 4, "assistant", "c\n\n#"),
            (1, 5, "we: ird", "</turn>"), (2, 1, None, ""), (None, 1, "assistant", "x"), (None, 1, "assistant", "x")]
    back = {r.conv_id: r for r in chat.read_back(chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (1, 2, None):
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert [(t.role, t.text) for t in back[conv].turns] == [t[1:] for t in turns]
        assert back[conv].loss_text == "".join(t[2] for t in turns if t[1] == "assistant")


@pytest.mark.parametrize("run", [
    lambda d: lines.drop_shared_lines(d), lambda d: copies.find_copies(d), lambda d: similar.find_similar(d), copies.drop_copies,
    similar.drop_similar, lambda d: hmm.score_texts(d, F.col("doc_id") > 0), lambda d: language.identify(d, F.lit(True)), mixing.mix,
    mixing.mixed_documents, lambda d: leaks.find_leaks(d, d, item_id="doc_id"), lambda d: leaks.drop_leaks(d, d.limit(0), item_id="doc_id"),
    lambda d: toxicity.rate(d, d.select("doc_id", F.lit(1).alias("toxic"))), lambda d: urls.judge_urls(d, url="text"),
], ids=["lines", "copies", "similar", "drop_copies", "drop_similar", "hmm", "language", "mix", "mixed", "leaks", "drop_leaks", "toxicity", "urls"])
def test_odd_rows_and_empty_tables(odd, empty, run, request):
    n = run(odd).count()
    if request.node.callspec.id in {"lines", "copies", "similar", "hmm", "language", "mix", "toxicity", "urls"}:
        assert n == odd.count()
    assert run(empty).count() == 0


def test_columns_of_any_name_pass_through(odd):
    names = ["_row", "_copy", "_copies", "_tie", "_drop", "_k1", "_k2", "_id", "_n", "_digest", "_gone", "_doc", "_leak", "_guess", "row", "key"]
    df = odd.select("doc_id", "text", "lang", "source", *[F.lit(name).alias(name) for name in names])
    for run in (lines.drop_shared_lines, copies.drop_copies, similar.drop_similar, mixing.mixed_documents, language.keep_languages,
                lambda d: language.identify(d, F.lit(True)), lambda d: leaks.drop_leaks(d, d.limit(0), item_id="doc_id")):
        rows = run(df).collect()
        assert rows and all(r[name] == name for r in rows for name in names)


def test_digest_of_whole_texts(spark, odd):
    got = copies.find_copies(odd).where("doc_id = 6").first()
    assert bytes(got.digest).hex() == hashlib.sha256(b"word" * 30_000).hexdigest()
