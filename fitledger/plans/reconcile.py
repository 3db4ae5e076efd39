"""Money that really moved beside what each payment should bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.operators.lookup import spread_join
from fitledger.sources.snapshots import SnapshotStore
from fitledger.sources.tables import Tables


def matched_entries(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """entry_id, payment_id, amount of the entries that fit a payment.

    An entry names its payment by id, or else by a number in its reference, if just one of the
    numbers there is a payment's.
    """
    named = F.filter(F.transform(F.regexp_extract_all("reference", F.lit("[0-9]+"), F.lit(0)), lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    ids = F.when(F.col("payment_id").isNotNull(), F.array("payment_id")).otherwise(F.array_distinct(named))
    claims = entries.select("entry_id", "amount", F.explode(ids).alias("payment_id"))
    known = spread_join(claims, payments.select("payment_id"), "payment_id", F.col("entry_id"), "inner")
    return (known.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"), F.min("payment_id").alias("payment_id"), F.first("amount").alias("amount"))
            .where("n = 1").select("entry_id", "payment_id", "amount"))


def reconcile_payments(t: Tables, store: SnapshotStore) -> DataFrame:
    """Per payment: what is due, what came in, what was refunded and what is still open.

    Bank entries are matched once and kept as a table; those that fit no payment are written to
    `unmatched_entries`, so that no money goes missing between the two.  Refunds don't reopen a
    payment, and `open_amount` is negative if too much was paid.
    """
    entries, payments = t["money_entry"].dropDuplicates(["entry_id"]), t.payment.dropDuplicates(["payment_id"])
    store.write(matched_entries(entries, payments), "matched_entries")
    matched = store.read("matched_entries")
    store.write(entries.join(matched.select("entry_id"), "entry_id", "left_anti"), "unmatched_entries")
    amount = F.col("amount")
    moved = matched.groupBy("payment_id").agg(F.sum(F.when(amount > 0, amount)).alias("received"), F.sum(F.when(amount < 0, -amount)).alias("refunded"))
    due = money.net_amount(F.col("price_package"), money.discount_pct(F.col("discount_value")))
    priced = (payments.select("payment_id", "status", "package_id", "discount_id")
              .join(t.prepaid_package.select("package_id", "price_package"), "package_id", "left")
              .join(t.discount.select("discount_id", "discount_value"), "discount_id", "left").select("payment_id", "status", due.alias("due")))
    total = {c: F.coalesce(c, F.lit(0)).cast(money.TOTAL) for c in ("received", "refunded")}
    return priced.join(moved, "payment_id", "left").select(
        "payment_id", "status", "due", *[x.alias(c) for c, x in total.items()], (F.col("due") - total["received"]).cast(money.TOTAL).alias("open_amount"))


# Reference SQL (DuckDB).
RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
n AS (SELECT entry_id, amount, unnest(CASE WHEN payment_id IS NOT NULL THEN [payment_id] ELSE
        list_distinct(list_transform(regexp_extract_all(reference, '[0-9]+'), lambda x: try_cast(x AS BIGINT))) END) AS payment_id
      FROM (SELECT DISTINCT * FROM money_entry)),
f AS (SELECT entry_id, any_value(amount) AS amount, min(payment_id) AS payment_id FROM n
      WHERE payment_id IN (SELECT payment_id FROM p) GROUP BY entry_id HAVING count(*) = 1),
m AS (SELECT payment_id, sum(amount) FILTER (WHERE amount > 0) AS received, -sum(amount) FILTER (WHERE amount < 0) AS refunded FROM f GROUP BY 1),
d AS (SELECT p.payment_id, p.status, round(k.price_package * (100 - coalesce(d.discount_value, 0)) * 0.01, 2)::DECIMAL(18,2) AS due
      FROM p LEFT JOIN prepaid_package k USING (package_id) LEFT JOIN discount d ON d.discount_id = p.discount_id)
SELECT payment_id, status, due, coalesce(received, 0)::DECIMAL(38,2) AS received, coalesce(refunded, 0)::DECIMAL(38,2) AS refunded,
       (due - coalesce(received, 0))::DECIMAL(38,2) AS open_amount
FROM d LEFT JOIN m USING (payment_id)
"""
