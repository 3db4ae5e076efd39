"""How many people are at each training place at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.operators.ordered import neighbor_values
from fitledger.sources.tables import Tables


def place_occupancy(t: Tables) -> DataFrame:
    """Per place and stretch of time: the number of people, while it stays the same and above 0.

    A live booking is one person from the slot's start up to its finish.  Arrivals and departures of
    one moment are added up first, so a moment at which the number stays the same ends no stretch.
    There are few places, so the running number is built per place and day and carried over from
    day to day, which keeps a busy place out of a single task.
    """
    live = F.col("status").isNull() | (F.col("status") != "Cancelled")
    booked = (t.schedule_client.where(F.col("schedule_id").isNotNull() & live).dropDuplicates(["slot_id"])
              .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n")))
    place = F.lower(F.regexp_replace("location", r"(?U)^\s+|\s+$", ""))
    slots = t.schedule_trainer.where("finish_at > start_at").select("schedule_id", place.alias("place"), "start_at", "finish_at").where("place != ''")
    moves = F.array(F.struct(F.col("start_at").alias("at"), F.col("n").alias("change")), F.struct(F.col("finish_at").alias("at"), (-F.col("n")).alias("change")))
    changes = (slots.join(booked, "schedule_id").select("place", F.inline(moves)).groupBy("place", "at").agg(F.sum("change").alias("change"))
               .where("change != 0").withColumn("day", F.to_date("at")))
    before = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("place", "day").agg(F.sum("change").alias("sum")).select("place", "day", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("held"))
    today = F.sum("change").over(Window.partitionBy("place", "day").orderBy("at"))
    people = changes.withColumn("today", today).join(days, ["place", "day"]).select("place", "at", (F.col("held") + F.col("today")).alias("people"))
    return (neighbor_values(people, "place", "at", "at", F.to_date("at"), ["at"], "next", "next_").where("people > 0")
            .select("place", F.col("at").alias("from_at"), F.col("next_at").alias("to_at"), "people"))


# Reference SQL (DuckDB).
PLACE_OCCUPANCY_SQL = r"""
WITH b AS (SELECT schedule_id, count(*) AS n FROM (SELECT DISTINCT * FROM schedule_client) WHERE status IS NULL OR status <> 'Cancelled' GROUP BY 1),
s AS (SELECT lower(regexp_replace(location, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS place, start_at, finish_at, n
      FROM schedule_trainer JOIN b USING (schedule_id) WHERE finish_at > start_at),
c AS (SELECT place, moment, sum(d) AS d FROM (SELECT place, start_at AS moment, n AS d FROM s UNION ALL SELECT place, finish_at, -n FROM s)
      WHERE place <> '' GROUP BY 1, 2 HAVING sum(d) <> 0),
r AS (SELECT place, moment AS from_at, lead(moment) OVER w AS to_at, (sum(d) OVER w)::BIGINT AS people FROM c WINDOW w AS (PARTITION BY place ORDER BY moment))
SELECT * FROM r WHERE people > 0
"""
