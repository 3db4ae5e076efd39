"""Offers and reassignments: their rules hold on random tables, whatever the order of rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from frames import tables
from fitledger import jobs
from fitledger.operators.matching import deal, level_shares
from fitledger.plans import matching
from fitledger.sources.snapshots import SnapshotStore

AS_OF = dt.date(2026, 1, 1)


def random_business(rng: random.Random) -> dict[str, list[dict]]:
    day = lambda: AS_OF + dt.timedelta(days=rng.randint(-5, 20))
    slots = [{"schedule_id": i, "trainer_id": rng.choice([1, 1, 1, 2, 3]), "day": day(), "is_available": rng.choice([True, True, True, False, None])}
             for i in range(25)]
    phones = [f"c{i}" for i in range(120)]
    clients = [{"phone": p, "trainer_id": rng.choice([1, 1, 1, 1, 2, 3, 9, None])} for p in phones]
    clients += [{"phone": p, "trainer_id": rng.choice([1, 2, 3])} for p in rng.sample(phones, 30)]
    packages = [{"package_id": i, "client_phone": rng.choice([*phones, None]), "number_sessions": rng.choice([None, 0, 1, 2, 5]),
                 "valid": rng.choice([None, day(), day(), day()])} for i in range(200)]
    bookings = [{"slot_id": i, "schedule_id": rng.choice([0, 1, 2, 3, rng.randrange(25)]), "client_phone": rng.choice([*phones[:20], "guest", None]),
                 "status": rng.choice(["Confirmed", "Cancelled", None])} for i in range(60)]
    sessions = [{"session_id": i, "package_id": rng.randrange(200), "status": rng.choice(["Completed", "Planned", "Cancelled"])} for i in range(150)]
    return {"schedule_trainer": slots, "client": clients, "prepaid_package": packages, "schedule_client": bookings + bookings[:10],
            "training_session": sessions, "trainer": [{"trainer_id": i} for i in (1, 2, 3, 4)]}


@pytest.mark.parametrize("seed", range(4))
def test_every_offer_fits_and_nobody_waits_beside_a_free_place(spark, seed):
    rows = random_business(random.Random(seed))
    t = tables(spark, **rows)
    got = matching.offer_free_places(t).collect()
    day = {s["schedule_id"]: s["day"] for s in rows["schedule_trainer"]}
    live = {(b["slot_id"], b["schedule_id"], b["client_phone"]) for b in rows["schedule_client"] if b["status"] != "Cancelled"}
    taken = Counter(s for _, s, _ in live)
    free = {s["schedule_id"]: max(10 - taken[s["schedule_id"]], 0) for s in rows["schedule_trainer"] if s["is_available"] and s["day"] >= AS_OF}
    trainer = {s["schedule_id"]: s["trainer_id"] for s in rows["schedule_trainer"]}
    used = Counter(s["package_id"] for s in rows["training_session"] if s["status"] in ("Completed", "Planned"))
    owned = defaultdict(dict)
    for p in rows["prepaid_package"]:
        if p["valid"] and (p["number_sessions"] or 0) > used[p["package_id"]]:
            owned[p["client_phone"]][p["package_id"]] = p["valid"]
    busy = {c for _, s, c in live if day[s] >= AS_OF}
    named = defaultdict(set)
    for c in rows["client"]:
        named[c["phone"]].add(c["trainer_id"])
    assert len({r.client_phone for r in got}) == len(got) > 20
    for r in got:
        assert r.client_phone not in busy and trainer[r.schedule_id] in named[r.client_phone]
        assert owned[r.client_phone][r.package_id] >= day[r.schedule_id]
        free[r.schedule_id] -= 1
    assert min(free.values()) >= 0
    for phone in set(named) - busy - {r.client_phone for r in got}:
        assert not [s for s, n in free.items() if n > 0 and trainer[s] in named[phone] and any(v >= day[s] for v in owned[phone].values())]
    mixed = {k: random.Random(9).sample(v, len(v)) for k, v in rows.items()}
    assert sorted(matching.offer_free_places(tables(spark, **mixed)).collect()) == sorted(got)


def test_loads_come_out_even(spark, scratch):
    ahead = [{"schedule_id": i, "trainer_id": i, "day": AS_OF} for i in (1, 2, 3, 5)] + [{"schedule_id": 9, "trainer_id": 4, "day": dt.date(2025, 1, 1)}]
    clients = [{"phone": f"a{i}", "trainer_id": 1, "age": 30} for i in range(20)] + [{"phone": f"b{i}", "trainer_id": 2} for i in range(3)]
    clients += [{"phone": f"w{i:02}", "trainer_id": t} for i in range(18) for t in (4, None, 77)] + [{"phone": "w00", "trainer_id": 3}]
    rows = {"trainer": [{"trainer_id": i} for i in (1, 2, 3, 4)], "schedule_trainer": ahead, "client": clients}
    t = tables(spark, **rows)
    got = {r.phone: r.new_trainer_id for r in matching.reassign_clients(t).collect()}
    assert set(got) == {f"w{i:02}" for i in range(1, 18)}  # w00 names trainer 3, who works
    load = Counter({1: 20, 2: 3, 3: 1}) + Counter(got.values())
    assert load[1] == 20 and abs(load[2] - load[3]) <= 1
    rows["client"] = clients[::-1]
    again = matching.reassign_clients(tables(spark, **rows))
    assert {r.phone: r.new_trainer_id for r in again.collect()} == got
    new = matching.with_new_trainers(t, again).collect()
    assert len(new) == len(clients) and all(r.trainer_id == got[r.phone] for r in new if r.phone in got)
    assert matching.reassign_clients(tables(spark, **(rows | {"trainer": []}))).count() == 0


def test_large_shares_are_dealt_in_full(spark):
    loads = spark.createDataFrame([(1, 0), (2, 12_000)], "id long, load long")
    shares = level_shares(loads, "id", "load", 25_001)
    assert {r.id: r.share for r in shares.collect()} == {1: 18_501, 2: 6_500}
    given = deal(spark.range(25_001).withColumnRenamed("id", "item"), "item", shares, "id")
    assert {r.id: r["count"] for r in given.groupBy("id").count().collect()} == {1: 18_501, 2: 6_500}
    assert given.select("item").distinct().count() == 25_001


def test_reassigning_writes_a_client_snapshot(spark, data_dir, scratch):
    root, out = f"{data_dir}/odd", f"{scratch}/reassigned"
    given = {r.phone: r.new_trainer_id for r in jobs.reassign_clients(spark, root, out).collect()}
    old, new = spark.read.parquet(f"{root}/client.parquet"), SnapshotStore(spark, out).read("client")
    assert given and new.count() == old.count()
    kept = [c for c in old.columns if c != "trainer_id"]
    assert new.select(kept).exceptAll(old.select(kept)).isEmpty()
    assert all(r.trainer_id == given[r.phone] for r in new.collect() if r.phone in given)
