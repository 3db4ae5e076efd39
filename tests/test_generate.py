"""Properties of the seeded generators and the exact sampler on the small dataset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitledger.plans import generate, quality
from fitledger.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


def test_gen_clients(t):
    rows = generate.gen_clients(t, n=120, seed=5).collect()
    phones = [r.phone for r in rows]
    existing = {r.phone for r in t.client.select("phone").collect()}
    assert len(rows) == 120 and len(set(phones)) == 120 and not set(phones) & existing
    assert all(p.startswith("+47") and len(p) == 11 and p[3:].isdigit() for p in phones)
    trainers = {r.trainer_id for r in t.trainer.collect()}
    countries = {r.country_name for r in t.country.collect()}
    for r in rows:
        assert r.trainer_id in trainers and r.country_name in countries
        assert 18 <= r.age <= 67 and r.gender in ("M", "F") and all(v is not None for v in r)


def test_same_seed_same_rows_whatever_the_split(spark, t):
    a = generate.gen_packages(t, n=30, seed=3).collect()
    split = t.replace(client=t.client.repartition(5))
    b = generate.gen_packages(split, n=30, seed=3).collect()
    c = generate.gen_packages(t, n=30, seed=4).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_gen_progress_ranges_and_ids(t):
    rows = generate.gen_progress(t, n=50, seed=1, as_of=dt.date(2025, 1, 1)).collect()
    top = t.progress.agg(F.max("progress_id")).first()[0]
    assert sorted(r.progress_id for r in rows) == list(range(top + 1, top + 51))
    assert len({r.client_phone for r in rows}) == 50
    for r in rows:
        assert dt.datetime(2024, 1, 3) <= r.date_progress < dt.datetime(2025, 1, 2)
        assert 50 <= r.weight_client <= 100


def test_gen_schedule(t):
    rows = generate.gen_schedule(t, days=12, seed=2, as_of=dt.datetime(2025, 1, 1)).collect()
    assert sorted(r.day for r in rows) == [dt.date(2025, 1, 1) + dt.timedelta(days=g) for g in range(1, 13)]
    for r in rows:
        start = dt.datetime.combine(r.day, dt.time())
        assert start <= r.start_at <= start + dt.timedelta(hours=9)
        assert start + dt.timedelta(hours=1) <= r.finish_at <= start + dt.timedelta(hours=10)
        assert r.is_available and r.location in generate.LOCATIONS


def test_bookings_sessions_and_payments_are_distinct_and_valid(t):
    slots = generate.gen_slot_bookings(t, n=40, seed=1).collect()
    assert len(slots) == 40 and len({r.schedule_id for r in slots}) == 40
    pairs = generate.gen_pair_bookings(t, n=60, seed=1).collect()
    assert len(pairs) == 60 and len({(r.schedule_id, r.client_phone) for r in pairs}) == 60
    sess = generate.gen_sessions(t, n=70, seed=1).collect()
    owner = {r.package_id: r.client_phone for r in t.prepaid_package.collect()}
    booked = {r.slot_id: r.client_phone for r in t.schedule_client.collect()}
    assert len(sess) == 70 and len({(r.slot_id, r.package_id) for r in sess}) == 70
    assert all(owner[r.package_id] == booked[r.slot_id] for r in sess)
    pays = generate.gen_payments(t, n=80, seed=1).collect()
    assert len({(r.package_id, r.discount_id) for r in pays}) == 80
    assert all(owner[r.package_id] == r.client_phone for r in pays)


def test_gen_news_unique_triples(t):
    rows = generate.gen_news(t, n=100, seed=8, as_of=dt.date(2025, 1, 1)).collect()
    assert len({(r.trainer_id, r.title, r.date_news) for r in rows}) == len(rows) <= 100
    assert all(r.text_news.startswith("News about " + r.title + " - ") for r in rows)


def test_gen_reviews_balanced(t):
    rows = generate.gen_reviews(t, n=23, seed=2).collect()
    reviewed = {r.client_phone for r in t.review.collect()}
    assert len(rows) == 23 and not {r.client_phone for r in rows} & reviewed
    counts = [sum(1 for r in rows if r.rating == k) for k in range(1, 6)]
    assert sorted(counts) == [4, 4, 5, 5, 5]


def test_backfill_is_idempotent(t):
    new = generate.backfill_packages(t, seed=1)
    assert new.count() > 0
    after = t.replace(prepaid_package=t.prepaid_package.unionByName(new))
    assert generate.backfill_packages(after, seed=1).count() == 0


def test_sample_rows_exact_and_seeded(t):
    distinct = t.schedule_client.dropDuplicates(["slot_id"])
    a = generate.sample_rows(t, n=250, seed=1).collect()
    b = generate.sample_rows(t, n=250, seed=1).collect()
    c = generate.sample_rows(t, n=250, seed=2).collect()
    assert len(a) == 250 and len({r.slot_id for r in a}) == 250
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert set(a) <= set(distinct.collect())
    assert generate.sample_rows(t, n=10 ** 7, seed=1).count() == distinct.count()


def test_seed_dataset_is_clean(spark, t, scratch):
    from fitledger.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, f"{scratch}/seed")
    counts = {r.table_name: r.row_count for r in generate.load_seed_dataset(t, store).collect()}
    assert counts["client"] == 100 and counts["schedule_trainer"] == 30 and counts["payment"] == 50
    loaded = Tables.of(spark, {name: store.read(name) for name in counts})
    report = quality.integrity_report(loaded).where(
        (F.col("n_violations") > 0) & (F.col("rule") != "unique")).collect()
    assert report == []
