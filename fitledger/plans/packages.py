"""Prepaid package usage: sessions used against each package, expiry, overuse,
unpaid use, and the delay from payment to first session.

Sessions are first aggregated per package_id (a map-side partial aggregation)
and only then joined to packages, so each join sees one row per package.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger.functions import money
from fitledger.functions.sqltext import round_ratio
from fitledger.plans.payments import COMPLETED_PAYMENTS_SQL, completed_payments
from fitledger.sources.tables import Tables

USED = ("Completed", "Planned")


def _status_counts(t: Tables) -> DataFrame:
    s = t.training_session.where(F.col("package_id").isNotNull())
    st = F.col("status")
    return s.groupBy("package_id").agg(
        F.count(F.when(st == "Completed", 1)).alias("completed"),
        F.count(F.when(st == "Planned", 1)).alias("planned"),
        F.count(F.when(st == "Cancelled", 1)).alias("cancelled"),
    )


def _used_counts(t: Tables) -> DataFrame:
    s = t.training_session.where(F.col("package_id").isNotNull() & F.col("status").isin(*USED))
    return s.groupBy("package_id").agg(F.count(F.lit(1)).alias("used"))


def package_usage(t: Tables) -> DataFrame:
    """Per package: sessions bought, completed, planned, cancelled and remaining."""
    pk = t.prepaid_package.select("package_id", "number_sessions")
    j = pk.join(_status_counts(t), "package_id", "left")
    c, p, x = (F.coalesce(F.col(n), F.lit(0)) for n in ("completed", "planned", "cancelled"))
    return j.select(
        "package_id", "number_sessions",
        c.alias("completed"), p.alias("planned"), x.alias("cancelled"),
        (F.col("number_sessions").cast("bigint") - c - p).alias("remaining"),
    )


def expiring_packages(t: Tables, as_of: dt.date = dt.date(2026, 1, 1), days: int = 30) -> DataFrame:
    """Packages whose last valid day is within `days` of `as_of` with sessions still unused."""
    start = F.lit(as_of)
    pk = (t.prepaid_package
          .where(F.col("valid").between(start, F.date_add(start, days))
                 & F.col("number_sessions").isNotNull())
          .select("package_id", "client_phone", "valid", "number_sessions"))
    j = pk.join(_used_counts(t), "package_id", "left")
    remaining = F.col("number_sessions").cast("bigint") - F.coalesce(F.col("used"), F.lit(0))
    return (j.withColumn("remaining", remaining).where(F.col("remaining") > 0)
            .select("package_id", "client_phone", "valid", "remaining",
                    F.datediff(F.col("valid"), start).alias("days_left")))


def sessions_beyond_package(t: Tables) -> DataFrame:
    """Packages with more planned or completed sessions than sessions bought."""
    pk = t.prepaid_package.where(F.col("number_sessions").isNotNull()).select("package_id", "number_sessions")
    j = pk.join(_used_counts(t), "package_id")
    return (j.where(F.col("used") > F.col("number_sessions"))
            .select("package_id", "number_sessions", "used",
                    (F.col("used") - F.col("number_sessions")).alias("excess")))


def unpaid_packages(t: Tables) -> DataFrame:
    """Packages used by planned or completed sessions but with no completed payment."""
    paid = (t.payment.where(F.col("status") == "Completed").select("package_id")
            .where(F.col("package_id").isNotNull()).distinct())
    pk = t.prepaid_package.select("package_id", "client_phone", "price_package")
    used = _used_counts(t).withColumnRenamed("used", "used_sessions")
    return (pk.join(used, "package_id").join(paid, "package_id", "left_anti")
            .select("package_id", "client_phone", "price_package", "used_sessions"))


def time_to_first_session(t: Tables) -> DataFrame:
    """Days from a package's first completed payment to its first session on or after that day."""
    first_paid = (t.payment.where((F.col("status") == "Completed") & F.col("date_payment").isNotNull())
                  .groupBy("package_id").agg(F.min(F.to_date("date_payment")).alias("first_paid")))
    pk = t.prepaid_package.select("package_id").join(first_paid, "package_id")
    sess = (t.training_session.where(F.col("status").isin(*USED))
            .select("package_id", "schedule_id")
            .join(t.schedule_trainer.select("schedule_id", "day"), "schedule_id"))
    after = (sess.join(pk, "package_id").where(F.col("day") >= F.col("first_paid"))
             .groupBy("package_id").agg(F.min("day").alias("first_session_day")))
    return (pk.join(after, "package_id", "left")
            .select("package_id", "first_paid", "first_session_day",
                    F.datediff(F.col("first_session_day"), F.col("first_paid")).alias("days_to_first_session")))


def package_sales_by_size(t: Tables) -> DataFrame:
    """Per package size (number_sessions as written): packages sold, paid and the money taken.

    For pricing bundles: packages counts package rows and avg_price their
    mean non-NULL price; paid_packages counts those with a completed payment;
    completed_payments, gross_revenue and net_revenue cover completed
    payments of those packages, priced as in `payment_amounts`.  Payments are
    first reduced per package, so the join to packages is one row per package.
    """
    per_pkg = completed_payments(t).groupBy("package_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("gross_amount").alias("__g"), F.sum("net_amount").alias("__net"))
    pk = t.prepaid_package.select("package_id", "number_sessions", "price_package")
    return pk.join(per_pkg, "package_id", "left").groupBy("number_sessions").agg(
        F.count(F.lit(1)).alias("packages"),
        money.exact_mean(F.col("price_package"), T.DecimalType(12, 2)).alias("avg_price"),
        F.count("__n").alias("paid_packages"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("completed_payments"),
        F.sum("__g").cast(money.TOTAL).alias("gross_revenue"),
        F.sum("__net").cast(money.TOTAL).alias("net_revenue"),
    )


# Reference SQL (DuckDB).
_COUNTS = """(SELECT package_id,
        count(*) FILTER (WHERE status = 'Completed') AS completed,
        count(*) FILTER (WHERE status = 'Planned') AS planned,
        count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
   FROM training_session WHERE package_id IS NOT NULL GROUP BY 1)"""
_USED = """(SELECT package_id, count(*) AS used FROM training_session
   WHERE status IN ('Completed', 'Planned') AND package_id IS NOT NULL GROUP BY 1)"""

PACKAGE_USAGE_SQL = f"""
SELECT p.package_id, p.number_sessions, coalesce(c.completed, 0) AS completed,
       coalesce(c.planned, 0) AS planned, coalesce(c.cancelled, 0) AS cancelled,
       p.number_sessions::BIGINT - coalesce(c.completed, 0) - coalesce(c.planned, 0) AS remaining
FROM prepaid_package p LEFT JOIN {_COUNTS} c USING (package_id)
"""

EXPIRING_PACKAGES_SQL = f"""
SELECT p.package_id, p.client_phone, p.valid,
       p.number_sessions::BIGINT - coalesce(u.used, 0) AS remaining,
       (p.valid - DATE '2026-01-01')::INTEGER AS days_left
FROM prepaid_package p LEFT JOIN {_USED} u USING (package_id)
WHERE p.valid BETWEEN DATE '2026-01-01' AND DATE '2026-01-31' AND p.number_sessions IS NOT NULL
  AND p.number_sessions - coalesce(u.used, 0) > 0
"""

SESSIONS_BEYOND_PACKAGE_SQL = f"""
SELECT p.package_id, p.number_sessions, u.used, u.used - p.number_sessions AS excess
FROM prepaid_package p JOIN {_USED} u USING (package_id)
WHERE p.number_sessions IS NOT NULL AND u.used > p.number_sessions
"""

UNPAID_PACKAGES_SQL = f"""
SELECT p.package_id, p.client_phone, p.price_package, u.used AS used_sessions
FROM prepaid_package p JOIN {_USED} u USING (package_id)
WHERE p.package_id NOT IN (SELECT package_id FROM payment WHERE status = 'Completed' AND package_id IS NOT NULL)
"""

TIME_TO_FIRST_SESSION_SQL = """
WITH fp AS (SELECT package_id, min(date_payment::DATE) AS first_paid FROM payment
            WHERE status = 'Completed' AND date_payment IS NOT NULL GROUP BY 1),
pk AS (SELECT p.package_id, fp.first_paid FROM prepaid_package p JOIN fp USING (package_id)),
fs AS (SELECT pk.package_id, min(st.day) AS first_session_day
       FROM pk JOIN training_session s ON s.package_id = pk.package_id
       JOIN schedule_trainer st ON st.schedule_id = s.schedule_id
       WHERE s.status IN ('Planned', 'Completed') AND st.day >= pk.first_paid GROUP BY 1)
SELECT pk.package_id, pk.first_paid, fs.first_session_day,
       (fs.first_session_day - pk.first_paid)::INTEGER AS days_to_first_session
FROM pk LEFT JOIN fs USING (package_id)
"""

PACKAGE_SALES_BY_SIZE_SQL = f"""
WITH pp AS (SELECT package_id, count(*) AS n, sum(gross_amount) AS g, sum(net_amount) AS net
            FROM ({COMPLETED_PAYMENTS_SQL}) cp GROUP BY 1)
SELECT k.number_sessions, count(*) AS packages,
       CASE WHEN count(k.price_package) > 0 THEN
         {round_ratio("sum(k.price_package)", "count(k.price_package)", 2, 0, "DECIMAL(12,2)")} END AS avg_price,
       count(pp.n) AS paid_packages, coalesce(sum(pp.n), 0)::BIGINT AS completed_payments,
       sum(pp.g)::DECIMAL(38,2) AS gross_revenue, sum(pp.net)::DECIMAL(38,2) AS net_revenue
FROM prepaid_package k LEFT JOIN pp USING (package_id)
GROUP BY k.number_sessions
"""
