"""Planning trainers' weeks: which of their overlapping slots to drop, and how many bookings to expect."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitledger.sources.tables import Tables
from fitledger.sources.workdir import ensure_checkpoint_dir

#: Weeks after which a booking counts half in a forecast; None lets all weeks count the same.
HALF_LIVES = (None, 52, 26, 13)


def _bookings(t: Tables) -> DataFrame:
    """schedule_id, live_bookings of each slot that has any; redelivered copies count once."""
    live = F.col("schedule_id").isNotNull() & (F.col("status").isNull() | (F.col("status") != "Cancelled"))
    return t.schedule_client.where(live).dropDuplicates(["slot_id"]).groupBy("schedule_id").agg(F.count(F.lit(1)).alias("live_bookings"))


def _latest(rows: DataFrame, value: Column, name: str, last: int) -> DataFrame:
    """Add `name`: the largest `value` of the trainer's rows so far, up to the current one (`last` 0) or the one before (-1).

    It is found within each day and carried from day to day, so a busy trainer's rows don't share a task.
    """
    rows = rows.withColumns({"__value": value, "__day": F.to_date("start_at")})
    earlier = Window.partitionBy("trainer_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("trainer_id", "__day").agg(F.max("__value").alias("__most"))
    days = days.select("trainer_id", "__day", F.max("__most").over(earlier).alias("__carried"))
    today = Window.partitionBy("trainer_id", "__day").orderBy("start_at", "schedule_id").rowsBetween(Window.unboundedPreceding, last)
    return (rows.withColumn("__today", F.max("__value").over(today)).join(days, ["trainer_id", "__day"])
            .withColumn(name, F.greatest("__today", "__carried")).drop("__value", "__day", "__today", "__carried"))


def best_slots(starts: list[int], ends: list[int], worth: list[int]) -> set[int]:
    """The places of slots that don't overlap and are worth most together; of those sets, one with the most slots."""
    order = sorted(range(len(ends)), key=lambda i: (ends[i], starts[i], i))
    best, choice = [(0, 0)], []  # (worth, slots) of the first slots by end
    for n, i in enumerate(order):
        low, high = 0, n  # how many slots end by the start of this one
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if ends[order[middle]] <= starts[i] else (low, middle)
        with_it = (best[low][0] + worth[i], best[low][1] + 1)
        choice.append(low if with_it > best[-1] else None)
        best.append(max(with_it, best[-1]))
    kept, n = set(), len(order)
    while n:
        before = choice[n - 1]
        if before is not None:
            kept.add(order[n - 1])
        n = n - 1 if before is None else before
    return kept


def conflict_free_timetable(t: Tables) -> DataFrame:
    """schedule_id, trainer_id, live_bookings of the slots to drop, so that no trainer's slots overlap.

    As few live bookings as possible are lost, and then as few slots dropped.  Slots that hang
    together by overlaps are decided together; each such chain is one group, however busy the
    trainer is.  Slots that end by their start take no time and stay.
    """
    slots = t.schedule_trainer.where("finish_at > start_at").select("schedule_id", "trainer_id", "start_at", "finish_at")
    slots = _latest(slots, F.col("finish_at"), "busy_until", -1)
    begins = F.col("busy_until").isNull() | (F.col("busy_until") <= F.col("start_at"))
    chained = _latest(slots, F.when(begins, F.col("start_at")), "chain", 0)
    several = chained.where(~begins).select("trainer_id", "chain").distinct()
    chained = (chained.join(several, ["trainer_id", "chain"], "left_semi").join(_bookings(t), "schedule_id", "left")
               .select("schedule_id", "trainer_id", "chain", F.coalesce("live_bookings", F.lit(0)).alias("live_bookings"), "start_at", "finish_at"))

    def drop(chain: pa.Table) -> pa.Table:
        chain = chain.sort_by("schedule_id")
        starts, ends = (chain[c].cast(pa.int64()).to_pylist() for c in ("start_at", "finish_at"))
        kept = best_slots(starts, ends, chain["live_bookings"].to_pylist())
        gone = [i for i in range(len(chain)) if i not in kept]
        return chain.select(["schedule_id", "trainer_id", "live_bookings"]).take(pa.array(gone, pa.int64()))

    return chained.groupBy("trainer_id", "chain").applyInArrow(drop, "schedule_id bigint, trainer_id bigint, live_bookings bigint")


def _expected(weeks: DataFrame, first: dt.date, day: dt.date) -> DataFrame:
    """trainer_id and one forecast per half-life, in columns e0, e1, ..., from the weeks before `day`."""
    ages = range(1, (day - first).days // 7 + 1)
    age = F.datediff(F.lit(day), "week") / 7
    weight = lambda half, a: F.lit(1.0) if half is None else F.pow(F.lit(0.5), a / half)
    total = lambda half: float(len(ages)) if half is None else sum(0.5 ** (a / half) for a in ages)
    # Rounded, so that the order in which Spark adds up doesn't show.
    return weeks.where(F.col("week") < F.lit(day)).groupBy("trainer_id").agg(
        *[F.round(F.sum(F.col("n") * weight(half, age)) / total(half), 6).alias(f"e{i}") for i, half in enumerate(HALF_LIVES)])


def booking_forecast(t: Tables, from_day: dt.date = dt.date(2025, 6, 30), weeks: int = 26) -> DataFrame:
    """trainer_id, week, expected_bookings for each of the `weeks` weeks from `from_day`, a Monday.

    The forecast is the trainer's average week, in which older weeks count less.  How much less is
    learnt: each half-life forecasts the last `weeks` weeks of history from those before, and the one
    with the smallest absolute errors is taken.  A short history takes the plain average.
    """
    if from_day.weekday():
        raise ValueError(f"{from_day} is not a Monday")
    ensure_checkpoint_dir(t.schedule_trainer.sparkSession)
    slots = t.schedule_trainer.where(F.col("day") < F.lit(from_day)).select("schedule_id", "trainer_id", F.to_date(F.date_trunc("week", "day")).alias("week"))
    history = slots.join(_bookings(t), "schedule_id").groupBy("trainer_id", "week").agg(F.sum("live_bookings").alias("n")).checkpoint()
    first, choice = history.agg(F.min("week")).first()[0] or from_day, 0
    cut = from_day - dt.timedelta(weeks=weeks)
    if first < cut:
        known = _expected(history, first, cut)
        held = history.where(F.col("week") >= F.lit(cut)).select("trainer_id", "week", "n")
        # Weeks without a booking have no row: their error is the forecast itself.
        errors = [F.round(F.sum(F.when(F.col("n").isNull(), 0).otherwise(F.abs(F.col("n") - F.col(e)) - F.col(e))), 3).alias(e)
                  for e in known.columns[1:]]
        beside = known.join(held, "trainer_id", "left").agg(*errors).first()
        alone = known.agg(*[F.round(F.sum(e) * weeks, 3).alias(e) for e in known.columns[1:]]).first()
        choice = min(range(len(HALF_LIVES)), key=lambda i: beside[i] + alone[i])
    ahead = F.explode(F.array(*[F.lit(from_day + dt.timedelta(weeks=i)) for i in range(weeks)]))
    return _expected(history, first, from_day).select("trainer_id", ahead.alias("week"), F.col(f"e{choice}").alias("expected_bookings"))
