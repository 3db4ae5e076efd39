"""Money and time left in prepaid packages: deferred revenue by month, renewals, and which package pays for a session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.functions.sqltext import round_ratio
from fitledger.operators.matching import match_by_deadline
from fitledger.operators.ordered import neighbor_values
from fitledger.plans.packages import USED
from fitledger.plans.payments import COMPLETED_PAYMENTS_SQL, completed_payments
from fitledger.sources.tables import Tables
from fitledger.sources.workdir import ensure_checkpoint_dir


def _session_days(t: Tables, *statuses: str) -> DataFrame:
    """package_id, day, held: sessions of a package per day of their own schedule's slot."""
    s = t.training_session.where(F.col("package_id").isNotNull() & F.col("status").isin(*statuses)).select("package_id", "schedule_id")
    return (s.join(t.schedule_trainer.select("schedule_id", "day"), "schedule_id")
            .groupBy("package_id", "day").agg(F.count(F.lit(1)).alias("held")))


def deferred_revenue(t: Tables) -> DataFrame:
    """Per month end: money received for packages, the part earned by sessions or expiry, and the rest.

    A package earns its money in step with its completed sessions, and all of it once it expires.
    Its balance changes only in months with a payment, a session or its expiry.  Each such month
    gives one change of the two totals, and the report is the running sum of the changes, so no
    package is repeated for months in which nothing happens to it.
    """
    month = lambda day: F.trunc(day, "month").alias("month")
    paid = (completed_payments(t).where("date_payment is not null and net_amount is not null")
            .groupBy("package_id", month(F.to_date("date_payment"))).agg(F.sum("net_amount").cast(money.TOTAL).alias("paid")))
    held = _session_days(t, "Completed").groupBy("package_id", month("day")).agg(F.sum("held").alias("held"))
    package = t.prepaid_package.select("package_id", "number_sessions", "valid")
    events = (paid.unionByName(held, allowMissingColumns=True)
              .unionByName(package.where("valid is not null").select("package_id", month("valid")), allowMissingColumns=True)
              .groupBy("package_id", "month").agg(F.sum("paid").alias("paid"), F.sum("held").alias("held")))
    by_month = Window.partitionBy("package_id").orderBy("month")
    events = events.join(package, "package_id").withColumns({
        "received": F.coalesce(F.sum("paid").over(by_month), F.lit(0)).cast(money.TOTAL),
        "done": F.coalesce(F.sum("held").over(by_month), F.lit(0))})
    part = F.when(F.col("number_sessions") >= 1, money.rounded_ratio(
        F.col("received") * F.least("done", "number_sessions"), F.col("number_sessions"))).otherwise(F.lit(0))
    events = events.withColumn("earned", F.when(F.col("valid") <= F.last_day("month"), F.col("received")).otherwise(part).cast(money.TOTAL))
    change = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0))).alias(c)
    changes = events.select("month", change("received"), change("earned")).groupBy("month").agg(F.sum("received").alias("r"), F.sum("earned").alias("e"))
    span = paid.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    # One row for each month of the calendar, so a window over all of them is small.
    so_far = Window.partitionBy(F.lit(0)).orderBy("month")
    totals = months.join(changes, "month", "left").select(
        "month", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast(money.TOTAL).alias(name) for c, name in (("r", "received"), ("e", "earned"))])
    return totals.withColumn("deferred", (F.col("received") - F.col("earned")).cast(money.TOTAL))


def client_package_renewal(t: Tables, as_of: dt.date = dt.date(2026, 1, 1), days: int = 14) -> DataFrame:
    """Per bought package: when it ended, the owner's next package and whether that came in time.

    A package is bought on the day of its first completed payment and ends when its last session is
    planned or held, or when it expires.  `renewed` is NULL while `days` days after its end have
    not passed.  The day of the last session comes from running counts per package and day, so a
    package with very many sessions is one row per day.
    """
    bought = (t.payment.where("status = 'Completed' and date_payment is not null and package_id is not null")
              .groupBy("package_id").agg(F.min(F.to_date("date_payment")).alias("bought_on")))
    so_far = F.sum("held").over(Window.partitionBy("package_id").orderBy("day"))
    package = t.prepaid_package.where("client_phone is not null").select("package_id", "client_phone", "number_sessions", "valid")
    out = (_session_days(t, *USED).withColumn("done", so_far).join(package.select("package_id", "number_sessions"), "package_id")
           .where("number_sessions >= 1 and done >= number_sessions").groupBy("package_id").agg(F.min("day").alias("ran_out")))
    owned = (package.join(bought, "package_id").join(out, "package_id", "left")
             .select("package_id", "client_phone", "bought_on", F.least("ran_out", "valid").alias("ended_on")))
    both = neighbor_values(owned, "client_phone", "bought_on", "package_id", F.col("bought_on"), ["package_id", "bought_on"], "next", "next_")
    limit = F.date_add("ended_on", days)
    renewed = (F.when(F.col("ended_on").isNull(), F.lit(None)).when(F.col("next_bought_on") <= limit, F.lit(True))
               .when(limit < F.lit(as_of), F.lit(False)))
    return both.select("package_id", "client_phone", "bought_on", "ended_on", "next_package_id", "next_bought_on", renewed.cast("boolean").alias("renewed"))


def allocate_sessions(t: Tables) -> DataFrame:
    """session_id, client_phone, day, package_id: the package of the client that pays for each session, if one can.

    Sessions are served by day, then id, each from the package that expires first, which leaves as
    few unpaid as any allocation can.  Every session that a package has left asks for one to pay, up
    to its last valid day, so the queue is matched by number and no client is a single task.  A
    package asks for no more sessions than its owner has.
    """
    ensure_checkpoint_dir(t.schedule_client.sparkSession)
    booked = t.schedule_client.where("client_phone is not null").dropDuplicates(["slot_id"]).select("slot_id", "client_phone")
    sessions = (t.training_session.where(F.col("status").isin(*USED)).select("session_id", "slot_id", "schedule_id")
                .join(booked, "slot_id").join(t.schedule_trainer.select("schedule_id", "day"), "schedule_id")
                .select("session_id", "client_phone", "day").checkpoint())
    wanted = sessions.groupBy("client_phone").agg(F.count(F.lit(1)).alias("wanted"))
    never = 2**31 - 1  # later than any date
    left = (t.prepaid_package.where("number_sessions >= 1").join(wanted, "client_phone")
            .select("client_phone", "package_id", F.coalesce(F.unix_date("valid"), F.lit(never)).alias("until"),
                    F.explode(F.sequence(F.lit(1), F.least("number_sessions", "wanted").cast("int"))).alias("nth")))
    paid = match_by_deadline(left, sessions.select("client_phone", "session_id", F.unix_date("day").alias("on")),
                             "client_phone", "until", "on", "package_id", ["session_id"])
    return sessions.join(paid.select("session_id", "package_id"), "session_id", "left")


# Reference SQL (DuckDB), which states each package's balance at every month end.
DEFERRED_REVENUE_SQL = f"""
WITH pay AS (SELECT package_id, date_payment, net_amount FROM ({COMPLETED_PAYMENTS_SQL}) c
             WHERE date_payment IS NOT NULL AND net_amount IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(date_payment)), date_trunc('month', max(date_payment)),
                                         INTERVAL 1 MONTH))::DATE AS month FROM pay),
ends AS (SELECT month, (month + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS last FROM months),
rec AS (SELECT month, last, package_id, sum(net_amount) AS received FROM ends JOIN pay ON date_payment::DATE <= last GROUP BY ALL),
done AS (SELECT s.package_id, st.day FROM training_session s JOIN schedule_trainer st USING (schedule_id) WHERE s.status = 'Completed'),
cnt AS (SELECT r.month, r.package_id, count(d.day) AS n FROM rec r LEFT JOIN done d ON d.package_id = r.package_id AND d.day <= r.last GROUP BY ALL),
bal AS (SELECT r.month, r.received, CASE WHEN k.valid <= r.last THEN r.received
          WHEN k.number_sessions >= 1 THEN {round_ratio("r.received * least(c.n, k.number_sessions)", "k.number_sessions")}
          ELSE 0 END AS earned
        FROM rec r JOIN cnt c USING (month, package_id) JOIN prepaid_package k USING (package_id))
SELECT month, sum(received)::DECIMAL(38,2) AS received, sum(earned)::DECIMAL(38,2) AS earned,
       (sum(received) - sum(earned))::DECIMAL(38,2) AS deferred
FROM bal GROUP BY month
"""

CLIENT_PACKAGE_RENEWAL_SQL = """
WITH b AS (SELECT package_id, min(date_payment)::DATE AS bought_on FROM payment
           WHERE status = 'Completed' AND date_payment IS NOT NULL GROUP BY 1),
s AS (SELECT s.package_id, st.day, row_number() OVER (PARTITION BY s.package_id ORDER BY st.day) AS nth
      FROM training_session s JOIN schedule_trainer st USING (schedule_id) WHERE s.status IN ('Planned', 'Completed')),
p AS (SELECT k.package_id, k.client_phone, b.bought_on, least(s.day, k.valid) AS ended_on
      FROM prepaid_package k JOIN b USING (package_id)
      LEFT JOIN s ON s.package_id = k.package_id AND s.nth = k.number_sessions WHERE k.client_phone IS NOT NULL),
n AS (SELECT *, lead(package_id) OVER w AS next_package_id, lead(bought_on) OVER w AS next_bought_on
      FROM p WINDOW w AS (PARTITION BY client_phone ORDER BY bought_on, package_id))
SELECT *, CASE WHEN ended_on IS NULL THEN NULL WHEN next_bought_on <= ended_on + 14 THEN true
               WHEN ended_on + 14 < DATE '2026-01-01' THEN false END AS renewed
FROM n
"""
