"""Who trains with whom: free places for clients with unused sessions, new trainers for clients without one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.operators.matching import deal, level_shares, match_by_deadline
from fitledger.plans.packages import USED
from fitledger.sources.tables import Tables

PLACES = 10


def _live_from(t: Tables, as_of: dt.date) -> DataFrame:
    """schedule_id, client_phone of live bookings for slots from `as_of` on; redelivered copies count once."""
    ahead = t.schedule_trainer.where(F.col("day") >= F.lit(as_of)).select("schedule_id")
    live = F.col("status").isNull() | (F.col("status") != "Cancelled")
    return (t.schedule_client.where(live).join(ahead, "schedule_id").dropDuplicates(["slot_id"])
            .select("schedule_id", "client_phone"))


def free_places(t: Tables, live: DataFrame, as_of: dt.date) -> DataFrame:
    """trainer_id, day, schedule_id, place: one row for each free place in an open slot."""
    taken = live.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("taken"))
    slots = t.schedule_trainer.where(F.col("is_available") & (F.col("day") >= F.lit(as_of)))
    free = slots.join(taken, "schedule_id", "left").withColumn("free", F.lit(PLACES) - F.coalesce("taken", F.lit(0)))
    return free.where("free > 0").select("trainer_id", "day", "schedule_id", F.explode(F.sequence(F.lit(1), F.col("free").cast("int"))).alias("place"))


def sessions_left(t: Tables, as_of: dt.date) -> DataFrame:
    """client_phone, package_id, valid: each owner's longest valid package with sessions left."""
    used = (t.training_session.where(F.col("status").isin(*USED) & F.col("package_id").isNotNull())
            .groupBy("package_id").agg(F.count(F.lit(1)).alias("used")))
    left = (t.prepaid_package.where(F.col("client_phone").isNotNull() & (F.col("valid") >= F.lit(as_of)))
            .join(used, "package_id", "left").where(F.col("number_sessions") > F.coalesce("used", F.lit(0))))
    best = F.max(F.struct("valid", (-F.col("package_id")).alias("less"))).alias("b")
    return left.groupBy("client_phone").agg(best).select("client_phone", (-F.col("b.less")).alias("package_id"), "b.valid")


def offer_free_places(t: Tables, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Offer each client with unused sessions and nothing booked ahead a free place with their trainer.

    Returns client_phone, schedule_id, package_id: at most one offer per client.  Slots take ten
    live bookings.  The package is valid on the slot's day.  No client goes without an offer while
    a slot of theirs has a place left.  A client whose rows name several trainers is offered a
    place with the first by id that has one, so there are as many rounds as one client has
    trainers, and each leaves only clients who are still without an offer.
    """
    live = _live_from(t, as_of)
    places = free_places(t, live, as_of)
    waiting = (t.client.where("trainer_id is not null").select(F.col("phone").alias("client_phone"), "trainer_id").distinct()
               .join(live.select("client_phone").distinct(), "client_phone", "left_anti").join(sessions_left(t, as_of), "client_phone")
               .withColumn("choice", F.row_number().over(Window.partitionBy("client_phone").orderBy("trainer_id"))))
    offers: list[DataFrame] = []
    for choice in range(1, (waiting.agg(F.max("choice")).first()[0] or 1) + 1):
        asking, free = waiting.where(F.col("choice") == choice), places
        for made in offers:
            asking = asking.join(made, "client_phone", "left_anti")
            free = free.join(made, ["schedule_id", "place"], "left_anti")
        offers.append(match_by_deadline(asking, free, "trainer_id", "valid", "day", "client_phone", ["schedule_id", "place"])
                      .select("client_phone", "schedule_id", "package_id", "place").checkpoint())
    return reduce(DataFrame.unionByName, offers).drop("place")


def reassign_clients(t: Tables, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """phone, new_trainer_id for each client none of whose rows names a working trainer.

    A trainer works if listed and holding a slot on or after `as_of`.  The clients are spread so
    that no trainer who receives one ends up with more than one client above the smallest load.
    Clients and trainers are taken in order of phone and id, so the result depends on the rows
    alone.  Without a working trainer nobody is reassigned.
    """
    ahead = t.schedule_trainer.where(F.col("day") >= F.lit(as_of)).select("trainer_id").distinct()
    working = t.trainer.select("trainer_id").join(ahead, "trainer_id", "left_semi").distinct()
    named = t.client.where("phone is not null").select("phone", "trainer_id").distinct()
    served = named.join(working, "trainer_id", "left_semi")
    waiting = named.select("phone").distinct().join(served, "phone", "left_anti").checkpoint()
    loads = (working.join(served.groupBy("trainer_id").agg(F.count(F.lit(1)).alias("load")), "trainer_id", "left")
             .select("trainer_id", F.coalesce("load", F.lit(0)).alias("load")))
    shares = level_shares(loads, "trainer_id", "load", waiting.count())
    return deal(waiting, "phone", shares, "trainer_id").withColumnRenamed("trainer_id", "new_trainer_id")


def with_new_trainers(t: Tables, assigned: DataFrame) -> DataFrame:
    """The client table with the new trainer on every row of a reassigned phone."""
    return (t.client.join(assigned, "phone", "left")
            .withColumn("trainer_id", F.coalesce("new_trainer_id", "trainer_id")).select(*t.client.columns))
