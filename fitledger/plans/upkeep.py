"""Changes across all tables that name a client: erasing inactive clients, repairing broken references."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fitledger import schema
from fitledger.operators.lookup import spread_join
from fitledger.sources.snapshots import SnapshotStore, TableSet
from fitledger.sources.tables import Tables

#: Tables whose rows about an erased client go, and those that keep them without the phone.
ERASED = {"client": "phone", "review": "client_phone", "progress": "client_phone"}
UNLINKED = ("schedule_client", "prepaid_package", "payment")


def squeezed(text: Column) -> Column:
    """Text without any white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def inactive_clients(t: Tables, cutoff: dt.date) -> DataFrame:
    """phone, without white space, of clients who left a dated trace and none on or after `cutoff`.

    Traces are payments, measurements, reviews, last days of packages and days of booked slots.
    Each table is first reduced to one day per phone.
    """
    booked = t.schedule_client.select("client_phone", "schedule_id").distinct().join(t.schedule_trainer.select("schedule_id", "day"), "schedule_id")
    traces = [t.payment.select("client_phone", F.to_date("date_payment").alias("day")),
              t.progress.select("client_phone", F.to_date("date_progress").alias("day")),
              t.review.select("client_phone", F.to_date("created_at").alias("day")),
              t.prepaid_package.select("client_phone", F.col("valid").alias("day")), booked.select("client_phone", "day")]
    last = reduce(DataFrame.unionByName, [x.where("client_phone is not null and day is not null").groupBy("client_phone")
                                          .agg(F.max("day").alias("day")) for x in traces])
    last = last.groupBy(squeezed(F.col("client_phone")).alias("phone")).agg(F.max("day").alias("day")).where(F.col("day") < F.lit(cutoff))
    return last.select("phone").join(t.client.select(squeezed(F.col("phone")).alias("phone")).distinct(), "phone", "left_semi")


def erase_clients(t: Tables, out: TableSet, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Erase inactive clients from all six tables that name them, and publish the new tables together.

    Client, review and progress rows of an erased client are deleted; bookings, packages and
    payments stay without the phone.  Phones are compared without white space.  Returns how many
    rows of each table were deleted or unlinked.
    """
    gone = inactive_clients(t, cutoff).withColumn("__gone", F.lit(True)).checkpoint()
    new, seen = {}, {}
    for table in (*ERASED, *UNLINKED):
        phone = ERASED.get(table, "client_phone")
        rows = t[table].withColumn("__phone", squeezed(F.col(phone)))
        marked = spread_join(rows, gone.withColumnRenamed("phone", "__phone"), "__phone", F.struct(schema.PRIMARY_KEYS[table], phone))
        seen[table] = Observation()
        marked = marked.observe(seen[table], F.count("__gone").alias("n"))
        if table in ERASED:
            kept = marked.where("__gone is null")
        else:
            kept = marked.withColumn(phone, F.when(F.col("__gone").isNull(), F.col(phone)))
        new[table] = kept.select(*t[table].columns)
    out.write(new)
    rows = [(table, seen[table].get["n"] if table in ERASED else 0, seen[table].get["n"] if table in UNLINKED else 0) for table in new]
    return t.spark.createDataFrame(rows, "table_name string, rows_deleted long, rows_unlinked long")


def _named() -> list[schema.ForeignKey]:
    """References by a name or phone that people typed."""
    return [fk for fk in schema.FOREIGN_KEYS if fk.parent in ("country", "client")]


def reference_repairs(t: Tables) -> DataFrame:
    """child_table, fk_column, old_value, new_value: references that miss their parent only by case or white space.

    A value is repaired if exactly one parent key equals it without regard to both.  Values are
    compared once each, however many rows hold them.
    """
    alike = lambda c: F.lower(squeezed(F.col(c)))
    values = reduce(DataFrame.unionByName, [
        t[fk.child].where(F.col(fk.column).isNotNull()).select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"), F.lit(fk.parent).alias("parent"),
            F.col(fk.column).alias("old_value")).distinct() for fk in _named()])
    keys = reduce(DataFrame.unionByName, [
        t[parent].where(F.col(key).isNotNull()).select(F.lit(parent).alias("parent"), F.col(key).alias("key")).distinct()
        for parent, key in sorted({(fk.parent, fk.parent_key) for fk in _named()})])
    only = keys.groupBy("parent", alike("key").alias("alike")).agg(F.min("key").alias("new_value"), F.max("key").alias("__other")).where("new_value = __other")
    return (values.withColumn("alike", alike("old_value")).join(only, ["parent", "alike"]).where("old_value != new_value")
            .select("child_table", "fk_column", "old_value", "new_value"))


def repair_references(t: Tables, out: TableSet) -> DataFrame:
    """Repair such references, publish the child tables together and list what was repaired.

    Returns child_table, child_key (as text, before the repair), fk_column, old_value, new_value;
    identical repeated rows are all repaired and listed once.
    """
    fixes = reference_repairs(t).checkpoint()
    new, listed = {}, []
    for fk in _named():
        rows, key = t[fk.child], schema.PRIMARY_KEYS[fk.child]
        mine = fixes.where((F.col("child_table") == fk.child) & (F.col("fk_column") == fk.column)).select(F.col("old_value").alias(fk.column), "new_value")
        fixed = lambda how, r=rows, m=mine, f=fk, k=key: spread_join(r, m, f.column, F.struct(k, f.column), how)
        new[fk.child] = fixed("left").withColumn(fk.column, F.coalesce("new_value", fk.column)).select(*rows.columns)
        listed.append(fixed("inner").select(
            F.lit(fk.child).alias("child_table"), F.col(key).cast("string").alias("child_key"), F.lit(fk.column).alias("fk_column"),
            F.col(fk.column).alias("old_value"), "new_value").distinct())
    out.write(new)
    store = SnapshotStore(t.spark, out.base)
    store.write(reduce(DataFrame.unionByName, listed), "repairs")
    return store.read("repairs")


# Reference SQL (DuckDB).
def _no_space(text: str) -> str:
    return f"regexp_replace({text}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', '', 'g')"


def _changed(table: str) -> str:
    n = f"(SELECT count(*) FROM {table} WHERE {_no_space(ERASED.get(table, 'client_phone'))} IN (SELECT phone FROM gone))"
    return f"SELECT '{table}' AS table_name, {n if table in ERASED else 0}::BIGINT AS rows_deleted, {n if table in UNLINKED else 0}::BIGINT AS rows_unlinked"


ERASE_CLIENTS_SQL = f"""
WITH traces AS (
  SELECT client_phone AS phone, date_payment::DATE AS day FROM payment UNION ALL SELECT client_phone, date_progress::DATE FROM progress
  UNION ALL SELECT client_phone, created_at::DATE FROM review UNION ALL SELECT client_phone, valid FROM prepaid_package
  UNION ALL SELECT b.client_phone, s.day FROM schedule_client b JOIN schedule_trainer s USING (schedule_id)),
gone AS (SELECT {_no_space("phone")} AS phone FROM traces WHERE phone IS NOT NULL AND day IS NOT NULL GROUP BY 1
         HAVING max(day) < DATE '2025-07-01' AND {_no_space("any_value(phone)")} IN (SELECT {_no_space("phone")} FROM client))
{" UNION ALL ".join(_changed(table) for table in (*ERASED, *UNLINKED))}
"""


def _repair_sql(fk: schema.ForeignKey) -> str:
    same = lambda c: f"lower({_no_space(c)})"
    return f"""SELECT DISTINCT '{fk.child}' AS child_table, c.{schema.PRIMARY_KEYS[fk.child]}::VARCHAR AS child_key, '{fk.column}' AS fk_column,
       c.{fk.column} AS old_value, p.new_value
FROM {fk.child} c JOIN (SELECT {same(fk.parent_key)} AS alike, min({fk.parent_key}) AS new_value FROM {fk.parent} GROUP BY 1
                        HAVING count(DISTINCT {fk.parent_key}) = 1) p ON p.alike = {same("c." + fk.column)}
WHERE c.{fk.column} NOT IN (SELECT {fk.parent_key} FROM {fk.parent} WHERE {fk.parent_key} IS NOT NULL)"""


REPAIR_REFERENCES_SQL = " UNION ALL ".join(_repair_sql(fk) for fk in _named())
