"""Timetables, package allocation and forecasts against exhaustive search, a plain queue and the average week."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from frames import tables
from fitledger import jobs
from fitledger.plans import planning, prepaid

DAY = dt.date(2025, 3, 1)


def _overlap(a: dict, b: dict) -> bool:
    return max(a["start_at"], b["start_at"]) < min(a["finish_at"], b["finish_at"])


def test_timetable_loses_as_little_as_any_choice(spark):
    rng = random.Random(5)
    hour = lambda h: dt.datetime(2025, 3, 1, 20) + dt.timedelta(hours=h)  # some slots cross midnight
    slots = []
    for i in range(44):
        start = rng.randint(0, 14)
        slots.append({"schedule_id": i, "trainer_id": i % 4, "day": DAY, "start_at": hour(start), "finish_at": hour(start + rng.choice([0, 1, 2, 3, 5]))})
    bookings = [{"slot_id": i, "schedule_id": rng.choice([*range(44), None]), "client_phone": "c", "status": rng.choice(["Cancelled", "Pending", None])}
                for i in range(80)]
    rows = {"schedule_trainer": slots, "schedule_client": bookings + bookings[:20]}
    got = planning.conflict_free_timetable(tables(spark, **rows)).collect()
    live = Counter(b["schedule_id"] for b in bookings if b["status"] != "Cancelled")
    assert all(r.live_bookings == live[r.schedule_id] and r.trainer_id == r.schedule_id % 4 for r in got)
    gone = {r.schedule_id for r in got}
    for trainer in range(4):
        own = [s for s in slots if s["trainer_id"] == trainer and s["finish_at"] > s["start_at"]]
        clashes = [(a["schedule_id"], b["schedule_id"]) for a, b in itertools.combinations(own, 2) if _overlap(a, b)]
        best = min((sum(live[i] for i in c), len(c)) for n in range(len(own) + 1)
                   for c in map(set, itertools.combinations([s["schedule_id"] for s in own], n)) if all(a in c or b in c for a, b in clashes))
        dropped = {s["schedule_id"] for s in own} & gone
        assert all(a in dropped or b in dropped for a, b in clashes) and (sum(live[i] for i in dropped), len(dropped)) == best
    assert gone <= {s["schedule_id"] for s in slots if s["finish_at"] > s["start_at"]}
    mixed = {k: random.Random(9).sample(v, len(v)) for k, v in rows.items()}
    assert sorted(planning.conflict_free_timetable(tables(spark, **mixed)).collect()) == sorted(got)


def _queue(sessions: list, packages: list) -> dict:
    """The package of each (day, session_id, client), taken one by one."""
    left, paid = {p["package_id"]: p["number_sessions"] or 0 for p in packages}, {}
    for day, session, client in sorted(sessions):
        fits = [((p["valid"] or dt.date.max, p["valid"] is None), p["package_id"]) for p in packages
                if p["client_phone"] == client and left[p["package_id"]] > 0 and (p["valid"] is None or p["valid"] >= day)]
        paid[session] = min(fits)[1] if fits else None
        if fits:
            left[paid[session]] -= 1
    return paid


@pytest.mark.parametrize("seed", range(2))
def test_packages_pay_as_a_queue_would(spark, seed):
    rng = random.Random(seed)
    day = lambda: DAY + dt.timedelta(days=rng.randint(0, 9))
    slots = [{"schedule_id": i, "trainer_id": 1, "day": day()} for i in range(30)]
    bookings = [{"slot_id": i, "schedule_id": 0, "client_phone": rng.choice(["a", "a", "a", "b", "c", None])} for i in range(60)]
    sessions = [{"session_id": i, "slot_id": rng.choice([*range(60), None]), "schedule_id": rng.choice([*range(30), 99]),
                 "status": rng.choice(["Planned", "Completed", "Cancelled"])} for i in range(150)]
    packages = [{"package_id": i, "client_phone": rng.choice(["a", "a", "b", "d", None]), "number_sessions": rng.choice([None, 0, 1, 4, 2_000_000_000 * (i == 3)]),
                 "valid": rng.choice([None, day(), day(), day(), dt.date.max])} for i in range(25)]
    got = prepaid.allocate_sessions(tables(spark, schedule_trainer=slots, schedule_client=bookings + bookings[:9], training_session=sessions,
                                           prepaid_package=packages)).collect()
    on, of = {s["schedule_id"]: s["day"] for s in slots}, {b["slot_id"]: b["client_phone"] for b in bookings}
    asked = [(on[s["schedule_id"]], s["session_id"], of[s["slot_id"]]) for s in sessions
             if s["status"] != "Cancelled" and s["schedule_id"] in on and of.get(s["slot_id"])]
    assert sorted((r.day, r.session_id, r.client_phone) for r in got) == sorted(asked)
    assert {r.session_id: r.package_id for r in got} == _queue(asked, packages)


def _weeks(per_week: dict[int, list[int]], start: dt.date) -> dict[str, list[dict]]:
    """One slot a week and trainer, with so many bookings."""
    slots, bookings = [], []
    for trainer, counts in per_week.items():
        for week, n in enumerate(counts):
            slots.append({"schedule_id": len(slots), "trainer_id": trainer, "day": start + dt.timedelta(weeks=week, days=3)})
            bookings += [{"slot_id": len(bookings) + i, "schedule_id": slots[-1]["schedule_id"]} for i in range(n)]
    return {"schedule_trainer": slots, "schedule_client": bookings}


def test_forecast_follows_a_change_of_level(spark):
    start, ahead = dt.date(2025, 6, 30) - dt.timedelta(weeks=80), 26
    rows = _weeks({1: [2] * 40 + [9] * 66, 2: [0] * 40 + [4] * 66, 3: [0] * 80 + [5] * 26}, start)
    got = planning.booking_forecast(tables(spark, **rows)).collect()
    assert Counter(r.trainer_id for r in got) == {1: ahead, 2: ahead}  # trainer 3 has no history
    assert {r.week for r in got} == {dt.date(2025, 6, 30) + dt.timedelta(weeks=i) for i in range(ahead)}
    expected = {r.trainer_id: r.expected_bookings for r in got}
    assert 8 < expected[1] <= 9 and 3.5 < expected[2] <= 4  # the average weeks are 5.5 and 2
    assert planning.booking_forecast(tables(spark)).count() == 0
    short = planning.booking_forecast(tables(spark, **_weeks({1: [1, 3]}, dt.date(2025, 6, 16)))).collect()
    assert len(short) == ahead and short[0].expected_bookings == 2.0


def test_forecast_is_no_worse_than_the_average_week(spark, data_dir):
    root, monday = f"{data_dir}/sf0.01", dt.date(2025, 6, 30)
    live = (spark.read.parquet(f"{root}/schedule_client.parquet").where("status is null or status != 'Cancelled'").distinct()
            .join(spark.read.parquet(f"{root}/schedule_trainer.parquet"), "schedule_id").select("trainer_id", "day").collect())
    week = lambda day: day - dt.timedelta(days=day.weekday())
    true, before = Counter((r.trainer_id, week(r.day)) for r in live), Counter(r.trainer_id for r in live if r.day < monday)
    n = (monday - min(week(r.day) for r in live)).days // 7
    got = jobs.booking_forecast(spark, root).collect()
    assert len(got) == 26 * len(before)
    error = sum(abs(true[r.trainer_id, r.week] - r.expected_bookings) for r in got)
    assert error <= 1.05 * sum(abs(true[r.trainer_id, r.week] - before[r.trainer_id] / n) for r in got)
