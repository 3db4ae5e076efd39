"""Trainer schedule reports: workload, utilization, class headcounts,
overlapping slots, bookings that disagree with their sessions, cancellations.

Bookings of one slot can be very many (drop-in group classes), so booking
facts are always reduced per schedule_id (partial aggregation) before they
meet the slot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.functions.places import place_type
from fitledger.operators.intervals import overlapping_pairs
from fitledger.plans.sessions import bookings
from fitledger.sources.tables import Tables


def _live(status):
    """A booking is live unless its status is exactly 'Cancelled' (NULL is live)."""
    return status.isNull() | (status != "Cancelled")


def booked_slots(t: Tables) -> DataFrame:
    """schedule_id of every slot holding at least one live booking."""
    return (t.schedule_client.where(F.col("schedule_id").isNotNull() & _live(F.col("status")))
            .select("schedule_id").distinct().withColumn("booked", F.lit(True)))


def _seconds(start, finish):
    return F.expr(f"timestampdiff(SECOND, {start}, {finish})")


def trainer_workload(t: Tables) -> DataFrame:
    """Per trainer and month: slots, available and booked slots, sessions and scheduled seconds."""
    st = t.schedule_trainer.select("schedule_id", "trainer_id", "day", "start_at", "finish_at",
                                   "is_available")
    sess = (t.training_session.where(F.col("schedule_id").isNotNull())
            .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n_sessions")))
    j = st.join(booked_slots(t), "schedule_id", "left").join(sess, "schedule_id", "left")
    secs = F.when(F.col("finish_at") > F.col("start_at"), _seconds("start_at", "finish_at")).otherwise(0)
    return j.groupBy("trainer_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("is_available"), 1)).alias("available_slots"),
        F.count(F.when(F.col("booked"), 1)).alias("booked_slots"),
        F.coalesce(F.sum("n_sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.sum(secs).cast("bigint").alias("scheduled_seconds"),
    )


def slot_utilization(t: Tables) -> DataFrame:
    """Share of available slots with a live booking, per place type and month."""
    st = (t.schedule_trainer.where(F.col("is_available"))
          .select("schedule_id", place_type(F.col("location")).alias("place_type"),
                  F.trunc("day", "month").alias("month")))
    j = st.join(booked_slots(t), "schedule_id", "left")
    agg = j.groupBy("place_type", "month").agg(
        F.count(F.lit(1)).alias("available_slots"),
        F.count(F.when(F.col("booked"), 1)).alias("booked_slots"),
    )
    return agg.withColumn("utilization_pct", money.percent(F.col("booked_slots"), F.col("available_slots")))


def slot_headcount(t: Tables) -> DataFrame:
    """Per booked schedule slot: bookings by status and distinct clients.

    Bookings are shuffled once, by slot and client: copies, which are
    identical, and the counts per client both need no other order.  Only those
    counts move again.  Bookings without a phone are spread by their own id, so
    a crowded drop-in class is not one task.
    """
    who = F.coalesce("client_phone", F.concat(F.lit("booking "), F.col("slot_id").cast("string")), F.lit("booking"))
    b = (t.schedule_client.where(F.col("schedule_id").isNotNull()).withColumn("who", who)
         .repartition("schedule_id", "who").dropDuplicates(["schedule_id", "who", "slot_id"]))
    st = F.col("status")
    per_client = b.groupBy("schedule_id", "who").agg(
        F.max("client_phone").alias("client_phone"),
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(st == "Confirmed", 1)).alias("confirmed"),
        F.count(F.when(st == "Pending", 1)).alias("pending"),
        F.count(F.when(st == "Cancelled", 1)).alias("cancelled"),
        F.count(F.when(st.isNull() | ~st.isin("Confirmed", "Pending", "Cancelled"), 1)).alias("other_status"),
    )
    counts = ["bookings", "confirmed", "pending", "cancelled", "other_status"]
    return per_client.groupBy("schedule_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.count("client_phone").alias("clients"),
    )


def overlapping_trainer_slots(t: Tables) -> DataFrame:
    """Pairs of one trainer's slots whose half-open time ranges overlap, with the shared seconds."""
    st = t.schedule_trainer.select("schedule_id", "trainer_id", "start_at", "finish_at")
    pairs = overlapping_pairs(st, "trainer_id", "schedule_id", "start_at", "finish_at")
    return pairs.select(
        "trainer_id", F.col("id_a").alias("schedule_id_a"), F.col("id_b").alias("schedule_id_b"),
        _seconds("overlap_start", "overlap_end").cast("bigint").alias("overlap_seconds"))


def session_slot_mismatch(t: Tables) -> DataFrame:
    """Sessions whose own schedule differs from their booking's schedule."""
    s = t.training_session.where(F.col("schedule_id").isNotNull()).select(
        "session_id", "slot_id", F.col("schedule_id").alias("session_schedule_id"))
    b = (t.schedule_client.where(F.col("schedule_id").isNotNull())
         .select("slot_id", F.col("schedule_id").alias("booking_schedule_id")).distinct())
    return (s.join(b, "slot_id").where(F.col("session_schedule_id") != F.col("booking_schedule_id"))
            .select("session_id", "slot_id", "session_schedule_id", "booking_schedule_id"))


def cancellation_rate_by_client(t: Tables) -> DataFrame:
    """Per booking phone: bookings, cancellations and the cancellation rate."""
    b = t.schedule_client.where(F.col("client_phone").isNotNull()).dropDuplicates(["slot_id"])
    agg = b.groupBy("client_phone").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).alias("cancelled"),
    )
    return agg.withColumn("cancel_rate_pct", money.percent(F.col("cancelled"), F.col("bookings")))


def approx_top_booked_clients(t: Tables, share: float = 0.01) -> DataFrame:
    """Clients holding at least `share` of all distinct bookings, with their booking counts.

    Counting per phone is a partial aggregation, so the busiest phone is
    combined inside each task before the shuffle; the counts are exact, which
    is within any stated error, and only clients above the threshold leave
    the aggregation.  The total is a scalar subquery over the same bookings.
    """
    b = bookings(t)
    total = b.agg(F.count(F.lit(1))).scalar()
    per = (b.where(F.col("client_phone").isNotNull())
           .groupBy("client_phone").agg(F.count(F.lit(1)).alias("approx_bookings")))
    return per.where(F.col("approx_bookings") >= F.lit(share) * total)


# Reference SQL (DuckDB).
_BOOKED = """(SELECT DISTINCT schedule_id, TRUE AS booked FROM schedule_client
   WHERE schedule_id IS NOT NULL AND (status IS NULL OR status <> 'Cancelled'))"""

TRAINER_WORKLOAD_SQL = f"""
SELECT st.trainer_id, date_trunc('month', st.day)::DATE AS month, count(*) AS slots,
       count(*) FILTER (WHERE st.is_available) AS available_slots,
       count(*) FILTER (WHERE b.booked) AS booked_slots,
       coalesce(sum(s.n), 0)::BIGINT AS sessions,
       sum(CASE WHEN st.finish_at > st.start_at THEN date_diff('second', st.start_at, st.finish_at) ELSE 0 END)::BIGINT
         AS scheduled_seconds
FROM schedule_trainer st LEFT JOIN {_BOOKED} b USING (schedule_id)
LEFT JOIN (SELECT schedule_id, count(*) AS n FROM training_session GROUP BY 1) s USING (schedule_id)
GROUP BY 1, 2
"""

SLOT_HEADCOUNT_SQL = """
SELECT schedule_id, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'Confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'Pending') AS pending,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Confirmed', 'Pending', 'Cancelled')) AS other_status,
       count(DISTINCT client_phone) AS clients
FROM (SELECT DISTINCT * FROM schedule_client) b WHERE schedule_id IS NOT NULL GROUP BY 1
"""

OVERLAPPING_TRAINER_SLOTS_SQL = """
SELECT a.trainer_id, a.schedule_id AS schedule_id_a, b.schedule_id AS schedule_id_b,
       date_diff('second', greatest(a.start_at, b.start_at), least(a.finish_at, b.finish_at))::BIGINT
         AS overlap_seconds
FROM schedule_trainer a JOIN schedule_trainer b
  ON a.trainer_id = b.trainer_id AND a.schedule_id < b.schedule_id
 AND greatest(a.start_at, b.start_at) < least(a.finish_at, b.finish_at)
WHERE a.finish_at > a.start_at AND b.finish_at > b.start_at
"""

SESSION_SLOT_MISMATCH_SQL = """
SELECT s.session_id, s.slot_id, s.schedule_id AS session_schedule_id, b.schedule_id AS booking_schedule_id
FROM training_session s JOIN (SELECT DISTINCT slot_id, schedule_id FROM schedule_client) b ON b.slot_id = s.slot_id
WHERE s.schedule_id IS NOT NULL AND b.schedule_id IS NOT NULL AND s.schedule_id <> b.schedule_id
"""

CANCELLATION_RATE_BY_CLIENT_SQL = """
WITH a AS (SELECT client_phone, count(*) AS bookings, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
           FROM (SELECT DISTINCT * FROM schedule_client) b WHERE client_phone IS NOT NULL GROUP BY 1)
SELECT client_phone, bookings, cancelled,
       ((2 * cancelled * 10000 + bookings) // (2 * bookings) * 0.01)::DECIMAL(9,2) AS cancel_rate_pct
FROM a
"""
