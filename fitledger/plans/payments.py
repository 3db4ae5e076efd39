"""Revenue reports over payments, packages and discounts.

A payment has no amount column: its money is its package's price less its
discount's percentage.  All reports here start from `completed_payments`:
each distinct payment (redelivered copies once) whose status is exactly
'Completed' and whose package exists, priced exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.functions.sqltext import round_ratio
from fitledger.operators.ordered import neighbor_values
from fitledger.sources.tables import Tables

COMPLETED = "Completed"


def completed_payments(t: Tables) -> DataFrame:
    """Distinct completed payments with a known package, priced.

    Columns: payment_id, client_phone, package_id, discount_id, date_payment,
    method, gross_amount, discount_amount, net_amount.

    Plan: payments are hash-partitioned once on package_id; copies of a
    payment share its package_id, so de-duplicating on (package_id,
    payment_id) needs no second shuffle, and the join to packages reuses the
    same partitioning.  The discount table is a fixed handful of rows and
    Spark broadcasts it by its measured size.
    """
    pay = (t.payment
           .where((F.col("status") == COMPLETED) & F.col("package_id").isNotNull())
           .select("payment_id", "client_phone", "package_id", "discount_id",
                   "date_payment", "method")
           .repartition("package_id")
           .dropDuplicates(["package_id", "payment_id"]))
    pkg = t.prepaid_package.select("package_id", "price_package")
    disc = t.discount.select("discount_id", "discount_value")
    priced = (pay.join(pkg, "package_id", "inner")
              .join(disc, "discount_id", "left"))
    pct = money.discount_pct(F.col("discount_value"))
    price = F.col("price_package")
    return priced.select(
        "payment_id", "client_phone", "package_id", "discount_id", "date_payment", "method",
        money.gross_amount(price).alias("gross_amount"),
        money.discount_amount(price, pct).alias("discount_amount"),
        money.net_amount(price, pct).alias("net_amount"),
    )


def payment_amounts(t: Tables) -> DataFrame:
    """Gross, discount and net amount of every completed payment."""
    return completed_payments(t).select(
        "payment_id", "client_phone", "gross_amount", "discount_amount", "net_amount")


def revenue_totals(amounts: DataFrame) -> DataFrame:
    """One row: summed gross, discounts and net, and the share of gross lost to discounts."""
    sums = amounts.agg(
        F.sum("gross_amount").cast(money.TOTAL).alias("gross_revenue"),
        F.sum("discount_amount").cast(money.TOTAL).alias("total_discounts"),
        F.sum("net_amount").cast(money.TOTAL).alias("net_revenue"),
    )
    g, d = F.col("gross_revenue"), F.col("total_discounts")
    share = (F.when(g == 0, F.lit(0).cast(money.PERCENT))
             .otherwise(money.percent(d, g)))
    return sums.withColumn("discount_share_pct", share)


def discount_impact(t: Tables) -> DataFrame:
    """Total gross, discounts, net and discount share over all completed payments."""
    return revenue_totals(completed_payments(t))


def payer_countries(t: Tables) -> DataFrame:
    """Distinct (phone, country_name) pairs of the client table."""
    return t.client.select("phone", "country_name").distinct()


def revenue_by_country(t: Tables) -> DataFrame:
    """Payers, completed payments and net revenue per payer country.

    The country is the payer's (not the package owner's); a payer phone with
    several client rows counts once per distinct country among them, and a
    payment whose phone matches no client is left out.

    Payments are first reduced to one row per phone (count and exact sum,
    combined map-side), so the join to clients sees one row per payer however
    many payments a busy phone makes, and the payer count needs no
    distinct-count expansion.
    """
    per_phone = (completed_payments(t).where(F.col("client_phone").isNotNull())
                 .groupBy("client_phone")
                 .agg(F.count(F.lit(1)).alias("__n"), F.sum("net_amount").alias("__net")))
    joined = per_phone.join(payer_countries(t), F.col("client_phone") == F.col("phone"), "inner")
    agg = joined.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("unique_payers"),
        F.sum("__n").cast("bigint").alias("payments_count"),
        F.sum("__net").cast(money.TOTAL).alias("total_revenue"),
    )
    return (agg.withColumn("revenue_per_payer",
                           money.rounded_ratio(F.col("total_revenue"), F.col("unique_payers")))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("country_name").asc_nulls_last()))


def payment_history(t: Tables) -> DataFrame:
    """Each payment beside the same client's previous payment.

    Per client phone (NULL phones are one group), payments are ordered by date
    (NULL dates last) then payment_id.  The elapsed time is a day-to-second
    interval.  Days bucket the order so a very active phone is spread over
    many tasks (see `neighbor_values`).
    """
    pay = t.payment.select("payment_id", "client_phone", "date_payment", "package_id", "status")
    bucket = F.coalesce(F.to_date("date_payment"), F.lit("9999-12-31").cast("date"))
    with_prev = neighbor_values(pay, "client_phone", "date_payment", "payment_id", bucket,
                                ["date_payment", "package_id"], direction="prev", prefix="prev_",
                                distinct_on="payment_id")
    return (with_prev.select(
        "payment_id", "client_phone", "date_payment", "package_id", "status",
        F.col("prev_date_payment").alias("prev_payment_date"),
        (F.col("date_payment") - F.col("prev_date_payment")).alias("days_since_prev_payment"),
        F.col("prev_package_id").alias("prev_package_id"),
    ).orderBy(F.col("client_phone").asc_nulls_last(), F.col("date_payment").asc_nulls_last(),
              F.col("payment_id").asc()))


# Reference SQL (DuckDB) for the reports above, over views named like the tables.
# Money stays decimal: `* 0.01` instead of `/ 100`, and ratios are rounded half
# away from zero in integer arithmetic, since DuckDB divides decimals as doubles.
COMPLETED_PAYMENTS_SQL = """
SELECT p.payment_id, p.client_phone, p.package_id, p.discount_id, p.date_payment, p.method,
       round(k.price_package, 2)::DECIMAL(18,2) AS gross_amount,
       round(k.price_package * coalesce(d.discount_value, 0) * 0.01, 2)::DECIMAL(18,2) AS discount_amount,
       round(k.price_package * (100 - coalesce(d.discount_value, 0)) * 0.01, 2)::DECIMAL(18,2) AS net_amount
FROM (SELECT DISTINCT * FROM payment WHERE status = 'Completed') p
JOIN prepaid_package k ON k.package_id = p.package_id
LEFT JOIN discount d ON d.discount_id = p.discount_id
"""

PAYMENT_AMOUNTS_SQL = f"""
SELECT payment_id, client_phone, gross_amount, discount_amount, net_amount
FROM ({COMPLETED_PAYMENTS_SQL}) c
"""

DISCOUNT_IMPACT_SQL = f"""
WITH s AS (
  SELECT sum(gross_amount)::DECIMAL(38,2) AS g, sum(discount_amount)::DECIMAL(38,2) AS d,
         sum(net_amount)::DECIMAL(38,2) AS n
  FROM ({COMPLETED_PAYMENTS_SQL}) c)
SELECT g AS gross_revenue, d AS total_discounts, n AS net_revenue,
       CASE WHEN g = 0 THEN 0::DECIMAL(9,2)
            ELSE {round_ratio("d", "g", 2, 2, "DECIMAL(9,2)", times=100)} END AS discount_share_pct
FROM s
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH r AS (
  SELECT cl.country_name, count(DISTINCT c.client_phone) AS unique_payers,
         count(c.payment_id) AS payments_count, sum(c.net_amount)::DECIMAL(38,2) AS total_revenue
  FROM ({COMPLETED_PAYMENTS_SQL}) c
  JOIN (SELECT DISTINCT phone, country_name FROM client) cl ON cl.phone = c.client_phone
  GROUP BY cl.country_name)
SELECT country_name, unique_payers, payments_count, total_revenue,
       {round_ratio("total_revenue", "unique_payers")} AS revenue_per_payer
FROM r ORDER BY total_revenue DESC NULLS FIRST, country_name
"""

PAYMENT_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, client_phone, date_payment, package_id, status FROM payment),
w AS (
  SELECT *, lag(date_payment) OVER o AS prev_payment_date, lag(package_id) OVER o AS prev_package_id
  FROM p WINDOW o AS (PARTITION BY client_phone ORDER BY date_payment ASC NULLS LAST, payment_id))
SELECT payment_id, client_phone, date_payment, package_id, status, prev_payment_date,
       date_payment - prev_payment_date AS days_since_prev_payment, prev_package_id
FROM w ORDER BY client_phone NULLS LAST, date_payment NULLS LAST, payment_id
"""
