"""Every stage of the corpus pipeline on small folders of odd, planted and missing rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from fitledger.llm import leaks

DOCS = "doc_id long, text string, lang string, source string"


def made_text(rng: random.Random, n: int = 60) -> list[str]:
    return ["".join(rng.choices(["ka", "lo", "mi", "ter", "su", "ven"], k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark of ten made-up passages."""
    rng = random.Random(1)
    out = str(tmp_path_factory.mktemp("corpus"))
    items = [(i, " ".join(made_text(rng, 30)) + ". " + " ".join(made_text(rng, 5))) for i in range(10)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, odd, empty, folder, stage):
    out = stage(spark, odd, folder)
    assert out.columns == odd.columns
    assert {tuple(r) for r in out.collect()} <= {tuple(r) for r in odd.collect()}
    assert stage(spark, empty, folder).count() == 0


def test_filters_judge_documents_without_an_id_by_their_texts(spark, folder):
    rng = random.Random(2)
    plain = [made_text(rng) for _ in range(30)]
    near = [*plain[0][:-1], "changed"]
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text.split()
    texts = [" ".join(t) for t in [*plain, near, plain[5][:30] + leak + plain[5][30:]]]
    for ids in ([None] * len(texts), [7] * len(texts)):
        docs = spark.createDataFrame([(i, t, "en", "a") for i, t in zip(ids, texts, strict=True)], DOCS)
        clean = Counter(r.text for r in corpus_pipeline.without_benchmark(spark, docs, folder).collect())
        assert clean == Counter(texts[:-1])
        different = {r.text for r in corpus_pipeline.distinct_contents(spark, docs, folder).collect()}
        assert len(different) == len(texts) - 1
        assert len(different & {texts[0], texts[30]}) == 1


def test_benchmark_stage_learns_from_every_document(spark, folder, monkeypatch):
    fitted, fit = [], leaks.latent_axes
    monkeypatch.setattr(leaks, "latent_axes", lambda texts, *rest: fitted.append(texts.distinct().count()) or fit(texts, *rest))
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('some words of document ', id) AS text", "'en' AS lang", "'web' AS source")
    assert corpus_pipeline.without_benchmark(spark, docs, folder).count() == 5000
    assert fitted == [5010]  # with the ten passages
