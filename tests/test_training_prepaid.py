"""Worked examples of the weigh-in, measurement, place and money reports."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from frames import tables, ts
from fitledger.operators.asof import next_mark
from fitledger.plans import places, prepaid, reconcile, training
from fitledger.sources.snapshots import SnapshotStore

day = dt.date.fromisoformat


def slots(*days: str) -> list[dict]:
    return [{"schedule_id": i, "trainer_id": 1, "day": day(d[:10]), "start_at": ts(d), "finish_at": ts(d), "is_available": True}
            for i, d in enumerate(days, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_next_mark_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    at = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(hours=6 * rng.randint(0, 60))
    group = lambda: rng.choice(["busy"] * 8 + ["a", "b"])
    events = [(group(), at(), i) for i in range(200)]
    marks = [(group(), at(), i) for i in range(60)]
    got = next_mark(spark.createDataFrame(events, "g string, at timestamp_ntz, e long"),
                    spark.createDataFrame(marks, "g string, at timestamp_ntz, m long"), "g", "at", "m").collect()
    want = {e: min(((t, m) for h, t, m in marks if h == g and t >= when), default=(None, None))[1] for g, when, e in events}
    assert {r.e: r.m for r in got} == want and len(got) == 200


def test_sessions_count_in_one_gap_only(spark):
    weigh = [{"progress_id": i, "client_phone": "A", "date_progress": ts(d), "weight_client": D(w)} for i, d, w in [
        (1, "2025-01-01 08:00", "80"), (2, "2025-01-03 10:00", "79.5"), (3, "2025-01-03 10:00", "81"), (4, "2025-02-01 00:00", "999.99"), (5, "2025-03-01 00:00", "70")]]
    t = tables(spark, progress=weigh, schedule_trainer=slots("2025-01-01 08:00", "2025-01-03 10:00", "2025-01-03 11:00", "2025-04-01 00:00"),
               schedule_client=[{"slot_id": i, "schedule_id": i, "client_phone": "A"} for i in (1, 2, 3, 4)] * 2,
               training_session=[{"session_id": i, "slot_id": i, "schedule_id": i, "status": "Completed", "duration": None if i == 3 else D("45")} for i in (1, 2, 3, 4)])
    got = {r.progress_id: (r.weight_change, r.sessions, r.minutes) for r in training.training_effect(t).collect()}
    assert got == {2: (D("-0.50"), 1, D("45.00")), 3: (D("1.50"), 0, D("0.00")), 5: (D("-11.00"), 1, D("0.00"))}


def test_measurements_in_free_text(spark):
    texts = {1: "W84 H101.5", 2: "Waist: 83cm; waist 70", 3: "hips :99 cm, w 1234, arm 30.25", 4: "nothing", 5: None, 6: "w :: 80 Brüst 90"}
    t = tables(spark, progress=[{"progress_id": i, "client_phone": "A" if i < 6 else None, "date_progress": ts(f"2025-01-0{i} 00:00"), "measurements_client": x}
                                for i, x in texts.items()])
    got = {(r.progress_id, r.body_part): (r.cm, r.change_cm) for r in training.body_measurements(t).collect()}
    assert got == {(1, "waist"): (D("84.0"), None), (1, "hips"): (D("101.5"), None), (2, "waist"): (D("83.0"), D("-1.0")),
                   (3, "hips"): (D("99.0"), D("-2.5")), (6, "brüst"): (D("90.0"), None)}


def test_deferred_revenue_over_gaps_and_expiry(spark):
    pay = lambda i, package, when: {"payment_id": i, "package_id": package, "date_payment": ts(when), "status": "Completed"}
    t = tables(spark, prepaid_package=[{"package_id": 1, "number_sessions": 3, "price_package": D("100"), "valid": day("2025-04-15")},
                                       {"package_id": 2, "number_sessions": 0, "price_package": D("50")}],
               payment=[pay(1, 1, "2025-01-10 00:00"), pay(1, 1, "2025-01-10 00:00"), pay(2, 1, "2025-03-31 23:00"), pay(3, 2, "2025-05-01 00:00")],
               schedule_trainer=slots("2024-12-01 00:00", "2025-03-01 00:00", "2025-06-01 00:00"),
               training_session=[{"session_id": i, "schedule_id": i, "package_id": 1, "status": "Completed"} for i in (1, 2, 3)])
    got = [(r.month.month, r.received, r.earned, r.deferred) for r in prepaid.deferred_revenue(t).orderBy("month").collect()]
    assert got == [(1, D("100.00"), D("33.33"), D("66.67")), (2, D("100.00"), D("33.33"), D("66.67")), (3, D("200.00"), D("133.33"), D("66.67")),
                   (4, D("200.00"), D("200.00"), D("0.00")), (5, D("250.00"), D("200.00"), D("50.00"))]
    assert prepaid.deferred_revenue(t.replace(payment=t.payment.limit(0))).count() == 0


def test_renewals(spark):
    pay = [{"payment_id": i, "package_id": i, "date_payment": ts(d), "status": "Completed"} for i, d in
           [(1, "2025-01-01 09:00"), (2, "2025-03-01 09:00"), (3, "2025-03-01 07:00"), (4, "2025-12-20 00:00")]]
    package = lambda i, n, valid: {"package_id": i, "client_phone": "A", "number_sessions": n, "valid": valid and day(valid)}
    t = tables(spark, payment=pay, schedule_trainer=slots("2025-02-01 00:00", "2025-02-20 00:00", "2025-02-20 12:00"),
               prepaid_package=[package(1, 3, "2025-06-01"), package(2, 9, None), package(3, 1, "2025-04-01"), package(4, None, "2025-12-31"), package(5, 1, "2025-01-01")],
               training_session=[{"session_id": i, "schedule_id": i, "package_id": 1, "status": "Planned"} for i in (1, 2, 3)]
               + [{"session_id": 9, "schedule_id": 1, "package_id": 2, "status": "Completed"}])
    got = {r.package_id: (r.ended_on, r.next_package_id, r.renewed) for r in prepaid.client_package_renewal(t).collect()}
    # Package 2 has too few sessions to run out; 2 and 3 were bought on one day; 4 ended less than 14 days ago.
    assert got == {1: (day("2025-02-20"), 2, True), 2: (None, 3, None), 3: (day("2025-04-01"), 4, False), 4: (day("2025-12-31"), None, None)}
    assert prepaid.client_package_renewal(t).where(F.col("package_id") == 5).isEmpty()


def test_people_at_a_place_over_midnight(spark):
    slot = lambda i, place, start, end: {"schedule_id": i, "trainer_id": 1, "day": day(start[:10]), "location": place, "start_at": ts(start), "finish_at": ts(end)}
    t = tables(spark, schedule_trainer=[
        slot(1, "\u00a0Gym A ", "2025-01-01 22:00", "2025-01-02 01:00"), slot(2, "gym a", "2025-01-02 01:00", "2025-01-02 02:00"),
        slot(3, "GYM A", "2025-01-01 23:00", "2025-01-01 23:30"), slot(4, "gym a", "2025-01-05 10:00", "2025-01-05 09:00"),
        slot(5, " ", "2025-01-01 10:00", "2025-01-01 11:00"), slot(6, "gym a", "2025-01-03 10:00", "2025-01-03 11:00")],
        schedule_client=[{"slot_id": i, "schedule_id": i, "client_phone": "A"} for i in range(1, 6)] * 2
        + [{"slot_id": 9, "schedule_id": 3}, {"slot_id": 10, "schedule_id": 6, "status": "Cancelled"}])
    got = [(r.place, r.from_at, r.to_at, r.people) for r in places.place_occupancy(t).orderBy("from_at").collect()]
    assert got == [("gym a", ts("2025-01-01 22:00"), ts("2025-01-01 23:00"), 1), ("gym a", ts("2025-01-01 23:00"), ts("2025-01-01 23:30"), 3),
                   ("gym a", ts("2025-01-01 23:30"), ts("2025-01-02 02:00"), 1)]


def test_entries_find_their_payment_or_stay_visible(spark, scratch):
    # Made-up bank references.
    entries = [(1, 1, "30", None), (2, 1, "-10", "payment 2"), (3, None, "20", "PT0001, thanks"), (4, None, "5", "1 or 2"), (5, None, "7", "2 (invoice 777)"),
               (6, None, "9", None), (7, 99, "11", "payment 1"), (8, None, None, "1"), (9, None, "3", "1 and 1"), (10, None, "1", "12345678901234567890123")]
    df = spark.createDataFrame([(i, p, a and D(a), r) for i, p, a, r in entries + entries[:3]], "entry_id long, payment_id long, amount decimal(12,2), reference string")
    t = tables(spark, prepaid_package=[{"package_id": 1, "price_package": D("100.10")}], discount=[{"discount_id": 1, "discount_value": D("5")}],
               payment=2 * [{"payment_id": 1, "package_id": 1, "discount_id": 1, "status": "Completed"}] + [{"payment_id": 2, "package_id": 8}]).replace(money_entry=df)
    store = SnapshotStore(spark, f"{scratch}/reconcile")
    got = {r.payment_id: (r.due, r.received, r.refunded, r.open_amount) for r in reconcile.reconcile_payments(t, store).collect()}
    assert got == {1: (D("95.10"), D("53.00"), D("10.00"), D("42.10")), 2: (None, D("7.00"), D("0.00"), None)}
    assert {r.entry_id for r in store.read("unmatched_entries").collect()} == {4, 6, 7, 10}
