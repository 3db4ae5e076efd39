"""As-of join: each event's next mark at or after it, without one task per group.

A window over a whole group would put a busy client into one task.  Events and marks are windowed
per (group, day) instead; an event after its day's last mark takes the first mark of the next day
that has one, found in a second window over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_mark(events: DataFrame, marks: DataFrame, group: str, at: str, mark: str) -> DataFrame:
    """`events` with `mark`: that of the earliest row of `marks` in the same `group` not before `at`.

    Both frames have columns `group` and `at` (a timestamp), neither NULL; marks of one time are
    taken in order of `mark`.  Events with no mark at or after them get NULL.
    """
    day = F.to_date(at).alias("__day")
    keys = [group, "__day"]
    event = events.select(group, at, day, F.struct(*events.columns).alias("__event"))
    goal = marks.select(group, at, day, F.col(mark).alias("__mark"))
    lines = event.unionByName(goal, allowMissingColumns=True)
    rest_of_day = Window.partitionBy(*keys).orderBy(at, F.col("__mark").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    same_day = lines.withColumn("__same", F.first("__mark", ignorenulls=True).over(rest_of_day)).where(F.col("__event").isNotNull())
    days = lines.groupBy(*keys).agg(F.min_by("__mark", F.when(F.col("__mark").isNotNull(), F.struct(at, "__mark"))).alias("__first"))
    later = Window.partitionBy(group).orderBy("__day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select(*keys, F.first("__first", ignorenulls=True).over(later).alias("__later"))
    return same_day.join(days, keys).select("__event.*", F.coalesce("__same", "__later").alias(mark))
