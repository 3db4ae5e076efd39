"""Handing out limited places to those who want one, as distributed counting instead of a queue.

Within a group, askers who can wait longest are served last and places are given from the earliest
on.  How many askers of each deadline succeed follows from running totals of places and askers per
day, so windows hold one row per group and day, and neither askers nor places of a busy group ever
meet in one task: both are numbered across the cluster and joined by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.operators.dense import dense_index


def match_by_deadline(askers: DataFrame, places: DataFrame, group: str, deadline: str, day: str,
                      asker: str, place: list[str]) -> DataFrame:
    """Give askers a place of their group on a day not after their deadline; one row per match.

    As many askers as possible get a place, and one who gets none could only have had places that
    are taken.  `asker` and `place` order askers and places of one day, which makes the result
    independent of row order.
    """
    a = dense_index(askers, [group, deadline, asker], "__a", start=0)
    p = dense_index(places, [group, day, *place], "__p", start=0)
    demand = a.groupBy(group, F.col(deadline).alias("__day")).agg(F.min("__a").alias("__first"), F.count(F.lit(1)).alias("__asked"))
    supply = p.groupBy(group, F.col(day).alias("__day")).agg(F.min("__p").alias("__origin"), F.count(F.lit(1)).alias("__free"))
    days = demand.join(supply, [group, "__day"], "full")
    whole, so_far = Window.partitionBy(group), Window.partitionBy(group).orderBy("__day")
    asked, free = (F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far) for c in ("__asked", "__free"))
    days = days.withColumns({"__asked_by": asked, "__free_by": free, "__origin": F.min("__origin").over(whole)})
    # Served up to a day: all askers so far, less those for whom places ran out on some day before.
    short = F.min(F.col("__free_by") - F.col("__asked_by")).over(so_far)
    days = days.withColumn("__served", F.col("__asked_by") + F.least(F.lit(0), short))
    days = days.withColumn("__before", F.coalesce(F.lag("__served").over(so_far), F.lit(0)))
    turns = days.where("__asked is not null and __served > __before").select(
        group, F.col("__day").alias(deadline), "__first", (F.col("__served") - F.col("__before")).alias("__turns"),
        (F.col("__origin") + F.col("__before")).alias("__from"))
    nth = F.col("__a") - F.col("__first")
    served = a.join(turns, [group, deadline]).where(nth < F.col("__turns")).withColumn("__p", F.col("__from") + nth)
    return served.select(*askers.columns, "__p").join(p.drop(group), "__p").drop("__p")


def level_shares(loads: DataFrame, key: str, load: str, n: int) -> DataFrame:
    """(key, share): how many of `n` new items each holder takes so that loads come out even.

    The lowest loads are filled up to a common level, as water fills a vessel; of those at that
    level the first by `key` take one more.  The level follows from the counts of equal loads,
    whose number grows with the square root of all items at most.
    """
    up_to = Window.partitionBy(F.lit(0)).orderBy("__load")
    heights = (loads.groupBy(F.col(load).alias("__load")).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__holders", F.sum("__n").over(up_to))
               .withColumn("__cost", F.col("__load") * F.col("__holders") - F.sum(F.col("__load") * F.col("__n")).over(up_to)))
    top = heights.where(F.col("__cost") <= n).orderBy(F.col("__load").desc()).select("__load", "__holders", "__cost").first()
    if top is None or n == 0:
        return loads.select(key, F.lit(0).cast("bigint").alias("share")).limit(0)
    more, extra = divmod(n - top["__cost"], top["__holders"])
    level = top["__load"] + more
    low = dense_index(loads.where(F.col(load) <= level), [key], "__i", start=0)
    share = F.lit(level) - F.col(load) + (F.col("__i") < extra).cast("bigint")
    return low.select(key, share.cast("bigint").alias("share")).where("share > 0")


def deal(items: DataFrame, item: str, shares: DataFrame, key: str) -> DataFrame:
    """(item, key): each distinct `item` given to one holder, who gets as many as its `share`."""
    step = 10_000  # a large share is unrolled in pieces
    pieces = shares.withColumn("__from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("share") - 1, F.lit(step).cast("bigint"))))
    turns = (pieces.repartition(key, "__from")
             .select(key, F.explode(F.sequence(F.col("__from"), F.least(F.col("share"), F.col("__from") + step) - 1)).alias("__turn")))
    turns = dense_index(turns, [key, "__turn"], "__i")
    return dense_index(items.select(item), [item], "__i").join(turns, "__i").select(item, key)
