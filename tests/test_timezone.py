"""Results do not depend on the session time zone: all event times are zone-free."""

from __future__ import annotations

import datetime as dt

import pytest

from fitledger import jobs
from fitledger.plans import generate
from fitledger.sources.tables import Tables

JOBS = ["payment_history", "next_session", "daily_revenue_running_total", "monthly_revenue",
        "trainer_workload", "weight_trend", "overlapping_trainer_slots", "session_streaks"]


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def use(name):
        spark.conf.set("spark.sql.session.timeZone", name)

    yield use
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_any_zone(spark, data_dir, zone, name):
    root = f"{data_dir}/sf0.001"
    zone("UTC")
    utc = sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=repr)
    zone("Pacific/Kiritimati")
    far = sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=repr)
    assert utc == far


def test_generated_times_in_any_zone(spark, data_dir, zone):
    t = Tables(spark, f"{data_dir}/sf0.001")
    zone("UTC")
    a = generate.gen_schedule(t, days=5, seed=1, as_of=dt.datetime(2025, 1, 1)).collect()
    zone("America/Los_Angeles")
    b = generate.gen_schedule(t, days=5, seed=1, as_of=dt.datetime(2025, 1, 1)).collect()
    assert sorted(a) == sorted(b)
