"""Revenue over time, per discount and per payer.

Every report starts from `payments.completed_payments` (distinct completed
payments with a known package, priced exactly) and pre-aggregates on its own
grouping key before any further join, so the hot drop-in account collapses in
the map-side partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.plans.payments import COMPLETED_PAYMENTS_SQL, completed_payments, payer_countries
from fitledger.sources.tables import Tables


def _sums():
    return [
        F.count(F.lit(1)).alias("payments"),
        F.sum("gross_amount").cast(money.TOTAL).alias("gross_revenue"),
        F.sum("discount_amount").cast(money.TOTAL).alias("total_discounts"),
        F.sum("net_amount").cast(money.TOTAL).alias("net_revenue"),
    ]


def monthly_revenue(t: Tables) -> DataFrame:
    """Completed payments and money per calendar month of payment (NULL dates: month NULL)."""
    cp = completed_payments(t)
    return (cp.groupBy(F.trunc(F.to_date("date_payment"), "month").alias("month"))
            .agg(*_sums()))


def daily_revenue_running_total(t: Tables) -> DataFrame:
    """Net revenue per payment day and the running total through that day.

    After the per-day aggregation there is one row per calendar day, a number
    bounded by the calendar rather than the data, so the running sum is an
    ordered window over that small result.
    """
    cp = completed_payments(t).where(F.col("date_payment").isNotNull())
    daily = (cp.groupBy(F.to_date("date_payment").alias("day"))
             .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast(money.TOTAL).alias("net_revenue")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("running_net_revenue", F.sum("net_revenue").over(upto).cast(money.TOTAL))
            .orderBy("day"))


def discount_usage(t: Tables) -> DataFrame:
    """Payments and money per discount id as written on completed payments."""
    agg = completed_payments(t).groupBy("discount_id").agg(*_sums())
    types = t.discount.select("discount_id", "discount_type")
    return agg.join(types, "discount_id", "left").select(
        "discount_id", "discount_type", "payments", "gross_revenue", "total_discounts", "net_revenue")


def discount_out_of_window(t: Tables) -> DataFrame:
    """Completed payments whose discount was used outside its validity dates.

    Bounds are inclusive and a NULL bound is open; a discount whose end
    precedes its start is valid on no date.
    """
    cp = completed_payments(t).where(F.col("date_payment").isNotNull())
    d = t.discount.select("discount_id", "valid_from", "valid_to")
    day = F.to_date("date_payment")
    vf, vt = F.col("valid_from"), F.col("valid_to")
    outside = ((vf.isNotNull() & (day < vf)) | (vt.isNotNull() & (day > vt))
               | (vf.isNotNull() & vt.isNotNull() & (vt < vf)))
    return (cp.join(d, "discount_id").where(outside)
            .select("payment_id", "discount_id", "date_payment", "valid_from", "valid_to",
                    "discount_amount"))


def client_lifetime_value(t: Tables) -> DataFrame:
    """Per paying phone: completed payments, packages, net total, first and last payment.

    Aggregated per (phone, package) first and then per phone, so counting
    distinct packages needs no distinct-aggregate expansion.
    """
    cp = completed_payments(t).where(F.col("client_phone").isNotNull())
    per_pkg = cp.groupBy("client_phone", "package_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("net_amount").alias("__net"),
        F.min("date_payment").alias("__lo"), F.max("date_payment").alias("__hi"))
    return per_pkg.groupBy("client_phone").agg(
        F.sum("__n").cast("bigint").alias("payments"),
        F.count("package_id").alias("packages"),
        F.sum("__net").cast(money.TOTAL).alias("net_total"),
        F.min("__lo").alias("first_payment"),
        F.max("__hi").alias("last_payment"),
    )


def top_clients_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """The k payers with the highest net total in each payer country.

    Ranking is exact: net_total descending, ties by phone.  Countries are few
    and one may hold a large share of payers, so ranking happens in two
    steps: first within (country, hash bucket of the phone), keeping k rows
    per bucket, then per country over those candidates.  The overall top k of
    a country is always among its buckets' top k, so nothing is lost.
    """
    cp = completed_payments(t).where(F.col("client_phone").isNotNull())
    totals = (cp.groupBy("client_phone")
              .agg(F.sum("net_amount").cast(money.TOTAL).alias("net_total"))
              .where(F.col("net_total").isNotNull()))
    payers = totals.join(payer_countries(t), F.col("client_phone") == F.col("phone")).drop("phone")
    order = [F.col("net_total").desc(), F.col("client_phone").asc()]
    buckets = 64
    salted = payers.withColumn("__b", F.pmod(F.xxhash64("client_phone"), F.lit(buckets)))
    local = Window.partitionBy("country_name", "__b").orderBy(*order)
    cands = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    ranked = cands.withColumn(
        "rank", F.row_number().over(Window.partitionBy("country_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "country_name", F.col("rank").cast("int").alias("rank"), "client_phone", "net_total")


def repeat_package_payments(t: Tables) -> DataFrame:
    """Packages paid by two or more completed payments (per package, then per payer)."""
    cp = completed_payments(t)
    per_payer = cp.groupBy("package_id", "client_phone").agg(
        F.count(F.lit(1)).alias("__n"), F.min("date_payment").alias("__lo"),
        F.max("date_payment").alias("__hi"))
    return (per_payer.groupBy("package_id").agg(
        F.sum("__n").cast("bigint").alias("completed_payments"),
        F.count("client_phone").alias("payers"),
        F.min("__lo").alias("first_payment"),
        F.max("__hi").alias("last_payment"),
    ).where(F.col("completed_payments") >= 2))


def retention_cohorts(t: Tables) -> DataFrame:
    """Payers of each first-payment month who pay again k months later.

    Work is on distinct (payer, month) pairs, at most one per calendar month
    per payer, so even the busiest payer contributes only a few dozen rows.
    """
    cp = (completed_payments(t)
          .where(F.col("client_phone").isNotNull() & F.col("date_payment").isNotNull()))
    months = cp.select("client_phone", F.trunc(F.to_date("date_payment"), "month").alias("m")).distinct()
    first = months.groupBy("client_phone").agg(F.min("m").alias("cohort_month"))
    j = months.join(first, "client_phone")
    offset = F.months_between(F.col("m"), F.col("cohort_month")).cast("int")
    active = (j.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_payers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_payers", "cohort_size")


def approx_unique_payers_by_country(t: Tables, lg_k: int = 14) -> DataFrame:
    """Approximate distinct payer phones per payer country with mergeable HLL sketches.

    Each task builds one small sketch per country and sketches merge in the
    final aggregation, so no phone list is ever gathered.  With lg_k = 14 the
    standard error is under 1%; up to thousands of phones the sketch keeps
    exact coupons, so small counts come out exact.
    """
    # Distinct phones first: repeated payments of a busy phone collapse map-side
    # before the join, so no join partition holds one phone's many payments.
    pay = (t.payment.where((F.col("status") == "Completed") & F.col("client_phone").isNotNull())
           .select("client_phone").distinct())
    joined = pay.join(payer_countries(t), F.col("client_phone") == F.col("phone"))
    return (joined.groupBy("country_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_phone", lg_k)).alias("approx_payers")))


# Reference SQL (DuckDB).
_CP = f"({COMPLETED_PAYMENTS_SQL}) cp"

MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', date_payment)::DATE AS month, count(*) AS payments,
       sum(gross_amount)::DECIMAL(38,2) AS gross_revenue, sum(discount_amount)::DECIMAL(38,2) AS total_discounts,
       sum(net_amount)::DECIMAL(38,2) AS net_revenue
FROM {_CP} GROUP BY 1
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT date_payment::DATE AS day, coalesce(sum(net_amount), 0)::DECIMAL(38,2) AS net_revenue
           FROM {_CP} WHERE date_payment IS NOT NULL GROUP BY 1)
SELECT day, net_revenue, (sum(net_revenue) OVER (ORDER BY day))::DECIMAL(38,2) AS running_net_revenue
FROM d ORDER BY day
"""

DISCOUNT_USAGE_SQL = f"""
SELECT cp.discount_id, d.discount_type, count(*) AS payments,
       sum(gross_amount)::DECIMAL(38,2) AS gross_revenue, sum(discount_amount)::DECIMAL(38,2) AS total_discounts,
       sum(net_amount)::DECIMAL(38,2) AS net_revenue
FROM {_CP} LEFT JOIN discount d ON d.discount_id = cp.discount_id
GROUP BY cp.discount_id, d.discount_type
"""

DISCOUNT_OUT_OF_WINDOW_SQL = f"""
SELECT cp.payment_id, cp.discount_id, cp.date_payment, d.valid_from, d.valid_to, cp.discount_amount
FROM {_CP} JOIN discount d ON d.discount_id = cp.discount_id
WHERE cp.date_payment IS NOT NULL
  AND NOT (coalesce(cp.date_payment::DATE >= d.valid_from, TRUE)
           AND coalesce(cp.date_payment::DATE <= d.valid_to, TRUE)
           AND coalesce(d.valid_to >= d.valid_from, TRUE))
"""

CLIENT_LIFETIME_VALUE_SQL = f"""
SELECT client_phone, count(*) AS payments, count(DISTINCT package_id) AS packages,
       sum(net_amount)::DECIMAL(38,2) AS net_total, min(date_payment) AS first_payment,
       max(date_payment) AS last_payment
FROM {_CP} WHERE client_phone IS NOT NULL GROUP BY client_phone
"""

TOP_CLIENTS_BY_REVENUE_SQL = f"""
WITH tot AS (SELECT client_phone, sum(net_amount)::DECIMAL(38,2) AS net_total FROM {_CP}
             WHERE client_phone IS NOT NULL GROUP BY 1 HAVING sum(net_amount) IS NOT NULL),
r AS (SELECT cl.country_name, tot.client_phone, tot.net_total,
             row_number() OVER (PARTITION BY cl.country_name ORDER BY tot.net_total DESC, tot.client_phone) AS rank
      FROM tot JOIN (SELECT DISTINCT phone, country_name FROM client) cl ON cl.phone = tot.client_phone)
SELECT country_name, rank::INTEGER AS rank, client_phone, net_total FROM r WHERE rank <= 10
"""

REPEAT_PACKAGE_PAYMENTS_SQL = f"""
SELECT package_id, count(*) AS completed_payments, count(DISTINCT client_phone) AS payers,
       min(date_payment) AS first_payment, max(date_payment) AS last_payment
FROM {_CP} GROUP BY package_id HAVING count(*) >= 2
"""

RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT client_phone, date_trunc('month', date_payment)::DATE AS m FROM {_CP}
           WHERE client_phone IS NOT NULL AND date_payment IS NOT NULL),
f AS (SELECT client_phone, min(m) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, m.m)::INTEGER AS month_offset,
       count(*) AS active_payers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN f USING (client_phone) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

# The exact count the approximate query estimates, for testing its error bound.
EXACT_UNIQUE_PAYERS_BY_COUNTRY_SQL = """
SELECT c.country_name, count(DISTINCT p.client_phone) AS exact_payers
FROM payment p JOIN (SELECT DISTINCT phone, country_name FROM client) c ON c.phone = p.client_phone
WHERE p.status = 'Completed'
GROUP BY 1
"""


def payer_groups(t: Tables) -> DataFrame:
    """Phones linked by paying for each other's packages, grouped into connected components.

    An edge joins a payment's phone and its package owner's phone when both
    are known and differ (any status).  Each phone of a group of two or more
    gets the group's smallest phone as group_id and the group's size.
    """
    from fitledger.operators.graph import connected_components

    pay = t.payment.select("payment_id", "client_phone", "package_id").dropDuplicates(["payment_id"])
    owners = t.prepaid_package.select("package_id", F.col("client_phone").alias("owner"))
    edges = (pay.join(owners, "package_id")
             .select(F.col("client_phone").alias("src"), F.col("owner").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("phone"), F.col("component").alias("group_id"), "group_size")


PAYER_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT p.client_phone AS a, k.client_phone AS b
  FROM payment p JOIN prepaid_package k ON k.package_id = p.package_id
  WHERE p.client_phone IS NOT NULL AND k.client_phone IS NOT NULL AND p.client_phone <> k.client_phone),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(v, w) AS (SELECT a, a FROM u UNION SELECT reach.v, u.b FROM reach JOIN u ON u.a = reach.w),
c AS (SELECT v AS phone, min(w) AS group_id FROM reach GROUP BY v)
SELECT phone, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM c
"""
