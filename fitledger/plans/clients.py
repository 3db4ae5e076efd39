"""Client activity and progress: inactivity, weekly streaks, weight trends,
monthly weigh-ins, reviews per trainer and trainer posting activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger.functions import money
from fitledger.plans.sessions import bookings
from fitledger.sources.tables import Tables

MIN_WEIGHT = 20
MAX_WEIGHT = 400


def completed_session_days(t: Tables) -> DataFrame:
    """(client_phone, day, session_id) of completed sessions.

    The client is the booking's phone (non-NULL, exact text); the day is that
    of the session's own schedule slot.
    """
    s = (t.training_session.where(F.col("status") == "Completed")
         .select("session_id", "slot_id", "schedule_id"))
    b = bookings(t).where(F.col("client_phone").isNotNull()).select("slot_id", "client_phone")
    st = t.schedule_trainer.select("schedule_id", "day")
    return s.join(b, "slot_id").join(st, "schedule_id").select("client_phone", "day", "session_id")


def client_inactivity(t: Tables, as_of: dt.date = dt.date(2026, 1, 1), days: int = 60) -> DataFrame:
    """Clients whose latest completed session lies more than `days` days before `as_of`."""
    last = (completed_session_days(t).groupBy("client_phone")
            .agg(F.max("day").alias("last_session_day")))
    known = t.client.select(F.col("phone").alias("client_phone"))
    gap = F.datediff(F.lit(as_of), F.col("last_session_day"))
    return (last.join(known, "client_phone", "left_semi").where(gap > days)
            .select(F.col("client_phone").alias("phone"), "last_session_day",
                    gap.alias("days_inactive")))


def session_streaks(t: Tables) -> DataFrame:
    """Each client's runs of consecutive Monday-to-Sunday weeks with a completed session.

    Work is on distinct (client, week) pairs, at most one per calendar week,
    so the per-client window stays small however many sessions a client has.
    Consecutive weeks share the value week_number - row_number (gaps and islands).
    """
    weeks = (completed_session_days(t)
             .select("client_phone", F.date_trunc("week", F.col("day")).cast("date").alias("week"))
             .distinct())
    week_no = F.floor(F.datediff(F.col("week"), F.lit(dt.date(1970, 1, 5))) / 7)
    w = Window.partitionBy("client_phone").orderBy("week")
    island = weeks.withColumn("__g", week_no - F.row_number().over(w))
    return island.groupBy("client_phone", "__g").agg(
        F.min("week").alias("streak_start"),
        F.max("week").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    ).drop("__g")


def valid_progress(t: Tables) -> DataFrame:
    """Progress rows with a phone, a time and a plausible weight (20 to 400 kg)."""
    return t.progress.where(
        F.col("client_phone").isNotNull() & F.col("date_progress").isNotNull()
        & F.col("weight_client").between(MIN_WEIGHT, MAX_WEIGHT))


def progress_trend(t: Tables) -> DataFrame:
    """Per client: first and last weight, the change and the number of measurements.

    First and last are min / max of a (time, id, weight) struct, which is a
    plain partial aggregation: no window and no per-client sort.
    """
    p = valid_progress(t)
    rec = F.struct("date_progress", "progress_id", "weight_client")
    agg = p.groupBy("client_phone").agg(
        F.min(rec).alias("f"), F.max(rec).alias("l"), F.count(F.lit(1)).alias("measurements"))
    return agg.select(
        "client_phone",
        F.col("f.date_progress").alias("first_date"), F.col("f.weight_client").alias("first_weight"),
        F.col("l.date_progress").alias("last_date"), F.col("l.weight_client").alias("last_weight"),
        (F.col("l.weight_client") - F.col("f.weight_client")).cast(T.DecimalType(6, 2)).alias("weight_change"),
        "measurements",
    )


def _days(col: str) -> F.Column:
    """Fractional days since 2000-01-01 of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01 00:00:00', {col})") / 86_400_000_000.0


def weight_trend(t: Tables) -> DataFrame:
    """Per client with two or more distinct times: least-squares weight change per week.

    `regr_slope` is a mergeable aggregate (running means and co-moments), so
    each task folds its rows before the shuffle.
    """
    p = valid_progress(t).withColumn("__d", _days("date_progress"))
    agg = p.groupBy("client_phone").agg(
        F.regr_slope(F.col("weight_client").cast("double"), F.col("__d")).alias("__b"),
        F.count(F.lit(1)).alias("measurements"),
        (F.max("__d") - F.min("__d")).alias("span_days"),
        F.min("date_progress").alias("__lo"), F.max("date_progress").alias("__hi"),
    )
    return (agg.where(F.col("__lo") < F.col("__hi"))
            .select("client_phone", (F.col("__b") * 7).alias("slope_kg_per_week"),
                    "measurements", "span_days"))


def progress_monthly(t: Tables) -> DataFrame:
    """Per client and month: weigh-ins and the average, lowest and highest weight."""
    p = valid_progress(t)
    return p.groupBy("client_phone", F.trunc(F.to_date("date_progress"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("measurements"),
        money.exact_mean(F.col("weight_client"), T.DecimalType(7, 2)).alias("avg_weight"),
        F.min("weight_client").alias("min_weight"),
        F.max("weight_client").alias("max_weight"),
    )


def review_summary_by_trainer(t: Tables) -> DataFrame:
    """Per trainer: reviews by their clients, how many are rated, and the mean rating."""
    r = t.review.distinct()
    trainers = t.client.select(F.col("phone").alias("client_phone"), "trainer_id").distinct()
    return r.join(trainers, "client_phone").groupBy("trainer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        money.exact_mean(F.col("rating"), T.DecimalType(6, 2)).alias("avg_rating"),
    )


def trainer_rating_trend(t: Tables) -> DataFrame:
    """Per trainer and month of review: reviews by their clients, rated ones and mean rating.

    Shows whether a trainer's service quality changes over time.  Reviews are
    assigned as in `review_summary_by_trainer`; the month is that of created_at
    (NULL dates form their own month).
    """
    r = t.review.distinct()
    trainers = t.client.select(F.col("phone").alias("client_phone"), "trainer_id").distinct()
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return r.join(trainers, "client_phone").groupBy("trainer_id", month).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        money.exact_mean(F.col("rating"), T.DecimalType(6, 2)).alias("avg_rating"),
    )


def trainer_retention(t: Tables, days: int = 30) -> DataFrame:
    """Per trainer: completed sessions after which the client books again within `days` days.

    A completed session is one with status exactly 'Completed' whose booking is
    known; the client is the booking's phone and the day and trainer are those
    of the session's own schedule slot.  The client comes back when one of their
    live bookings (status not exactly 'Cancelled') is for a slot on a later day
    no more than `days` days after.  The next booking day is found per client
    over distinct (client, day) rows, so even the busiest client's window holds
    one row per calendar day.
    """
    s = (t.training_session.where(F.col("status") == "Completed")
         .select("session_id", "slot_id", "schedule_id"))
    b = bookings(t).where(F.col("client_phone").isNotNull())
    st = t.schedule_trainer.select("schedule_id", "day", "trainer_id")
    done = (s.join(b.select("slot_id", "client_phone"), "slot_id").join(st, "schedule_id")
            .select("session_id", "client_phone", "day", "trainer_id"))
    live = (b.where(F.col("status").isNull() | (F.col("status") != "Cancelled"))
            .join(st.select("schedule_id", "day"), "schedule_id")
            .select("client_phone", "day", F.lit(True).alias("__booked")))
    marks = (live.unionByName(done.select("client_phone", "day", F.lit(False).alias("__booked")))
             .groupBy("client_phone", "day").agg(F.max("__booked").alias("__booked")))
    later = Window.partitionBy("client_phone").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    nxt = marks.withColumn("__next", F.min(F.when(F.col("__booked"), F.col("day"))).over(later))
    back = F.datediff(F.col("__next"), F.col("day")) <= days
    j = done.join(nxt.select("client_phone", "day", "__next"), ["client_phone", "day"])
    agg = j.groupBy("trainer_id").agg(
        F.count(F.lit(1)).alias("completed_sessions"),
        F.count(F.when(back, 1)).alias("returned_sessions"))
    return agg.withColumn("retention_pct",
                          money.percent(F.col("returned_sessions"), F.col("completed_sessions")))


def news_activity(t: Tables) -> DataFrame:
    """Posts, characters and reposts per trainer, month and channel."""
    n = t.news.select("trainer_id", "title", "date_news", "source", "text_news")
    triple = ["trainer_id", "title", "date_news"]
    repeated = (n.where(F.col("trainer_id").isNotNull() & F.col("title").isNotNull()
                        & F.col("date_news").isNotNull())
                .groupBy(*triple).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") >= 2).drop("__n").withColumn("__rep", F.lit(1)))
    j = n.join(repeated, triple, "left")
    return j.groupBy("trainer_id", F.trunc(F.to_date("date_news"), "month").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(F.length("text_news")), F.lit(0)).cast("bigint").alias("characters"),
        F.count("__rep").alias("reposts"),
    )


# Reference SQL (DuckDB).
_CSD = """(SELECT b.client_phone, st.day, s.session_id
   FROM training_session s
   JOIN (SELECT DISTINCT slot_id, client_phone FROM schedule_client) b ON b.slot_id = s.slot_id
   JOIN schedule_trainer st ON st.schedule_id = s.schedule_id
   WHERE s.status = 'Completed' AND b.client_phone IS NOT NULL)"""

CLIENT_INACTIVITY_SQL = f"""
SELECT client_phone AS phone, max(day) AS last_session_day,
       (DATE '2026-01-01' - max(day))::INTEGER AS days_inactive
FROM {_CSD} c WHERE client_phone IN (SELECT phone FROM client)
GROUP BY 1 HAVING DATE '2026-01-01' - max(day) > 60
"""

SESSION_STREAKS_SQL = f"""
WITH w AS (SELECT DISTINCT client_phone, date_trunc('week', day)::DATE AS week FROM {_CSD} c),
g AS (SELECT *, (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY client_phone ORDER BY week) AS g FROM w)
SELECT client_phone, min(week) AS streak_start, max(week) AS streak_end, count(*)::INTEGER AS weeks
FROM g GROUP BY client_phone, g
"""

_VP = """(SELECT * FROM progress WHERE client_phone IS NOT NULL AND date_progress IS NOT NULL
   AND weight_client BETWEEN 20 AND 400)"""

PROGRESS_TREND_SQL = f"""
SELECT client_phone,
       arg_min(date_progress, (date_progress, progress_id)) AS first_date,
       arg_min(weight_client, (date_progress, progress_id)) AS first_weight,
       arg_max(date_progress, (date_progress, progress_id)) AS last_date,
       arg_max(weight_client, (date_progress, progress_id)) AS last_weight,
       (arg_max(weight_client, (date_progress, progress_id))
        - arg_min(weight_client, (date_progress, progress_id)))::DECIMAL(6,2) AS weight_change,
       count(*) AS measurements
FROM {_VP} p GROUP BY client_phone
"""

WEIGHT_TREND_SQL = f"""
WITH p AS (SELECT client_phone, weight_client::DOUBLE AS w,
                  epoch_us(date_progress - TIMESTAMP '2000-01-01') / 86400000000.0 AS d, date_progress
           FROM {_VP} v)
SELECT client_phone, regr_slope(w, d) * 7 AS slope_kg_per_week, count(*) AS measurements,
       max(d) - min(d) AS span_days
FROM p GROUP BY client_phone HAVING min(date_progress) < max(date_progress)
"""

PROGRESS_MONTHLY_SQL = f"""
SELECT client_phone, date_trunc('month', date_progress)::DATE AS month, count(*) AS measurements,
       ((2 * sum(weight_client * 100)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(7,2) AS avg_weight,
       min(weight_client) AS min_weight, max(weight_client) AS max_weight
FROM {_VP} p GROUP BY 1, 2
"""

REVIEW_SUMMARY_BY_TRAINER_SQL = """
SELECT c.trainer_id, count(*) AS reviews, count(r.rating) AS rated,
       CASE WHEN count(r.rating) > 0 THEN
         ((2 * sum(r.rating * 100)::HUGEINT + count(r.rating)) // (2 * count(r.rating)) * 0.01)::DECIMAL(6,2)
       END AS avg_rating
FROM (SELECT DISTINCT * FROM review) r
JOIN (SELECT DISTINCT phone, trainer_id FROM client) c ON c.phone = r.client_phone
GROUP BY c.trainer_id
"""

TRAINER_RATING_TREND_SQL = """
SELECT c.trainer_id, date_trunc('month', r.created_at)::DATE AS month, count(*) AS reviews,
       count(r.rating) AS rated,
       CASE WHEN count(r.rating) > 0 THEN
         ((2 * sum(r.rating * 100)::HUGEINT + count(r.rating)) // (2 * count(r.rating)) * 0.01)::DECIMAL(6,2)
       END AS avg_rating
FROM (SELECT DISTINCT * FROM review) r
JOIN (SELECT DISTINCT phone, trainer_id FROM client) c ON c.phone = r.client_phone
GROUP BY 1, 2
"""

TRAINER_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT slot_id, schedule_id, client_phone, status FROM schedule_client
           WHERE client_phone IS NOT NULL),
done AS (SELECT s.session_id, b.client_phone, st.day, st.trainer_id
         FROM training_session s JOIN b ON b.slot_id = s.slot_id
         JOIN schedule_trainer st ON st.schedule_id = s.schedule_id
         WHERE s.status = 'Completed'),
live AS (SELECT DISTINCT b.client_phone, st.day FROM b JOIN schedule_trainer st ON st.schedule_id = b.schedule_id
         WHERE b.status IS NULL OR b.status <> 'Cancelled'),
r AS (SELECT d.trainer_id, EXISTS (SELECT 1 FROM live l WHERE l.client_phone = d.client_phone
                                   AND l.day > d.day AND l.day <= d.day + 30) AS back
      FROM done d)
SELECT trainer_id, count(*) AS completed_sessions, count(*) FILTER (WHERE back) AS returned_sessions,
       ((2 * count(*) FILTER (WHERE back) * 10000 + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(9,2)
         AS retention_pct
FROM r GROUP BY trainer_id
"""

NEWS_ACTIVITY_SQL = """
WITH rep AS (SELECT trainer_id, title, date_news FROM news
             WHERE trainer_id IS NOT NULL AND title IS NOT NULL AND date_news IS NOT NULL
             GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT n.trainer_id, date_trunc('month', n.date_news)::DATE AS month, n.source, count(*) AS posts,
       coalesce(sum(length(n.text_news)), 0)::BIGINT AS characters,
       count(rep.trainer_id) AS reposts
FROM news n LEFT JOIN rep ON rep.trainer_id = n.trainer_id AND rep.title = n.title AND rep.date_news = n.date_news
GROUP BY 1, 2, 3
"""
