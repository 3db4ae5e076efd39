"""Streaming versions of the revenue and activity reports.

Each job reads a table as a stream, keeps its running result in checkpointed
state, and writes results as micro-batches arrive.  A job starts its query
with `trigger(availableNow=True)`, waits until everything available has been
processed, and returns the result table; run again with the same output
folder it resumes from the checkpoint and counts nothing twice.

State sizes: de-duplication by id keeps every id seen (copies may arrive at
any time), which on large streams wants the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`); per-day revenue keeps state
only for the 45 days in which a row may still come; the per-client and per-slot states grow
with clients and slots, not with rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger import schema
from fitledger.functions import money
from fitledger.plans.payments import COMPLETED_PAYMENTS_SQL, DISCOUNT_IMPACT_SQL, revenue_totals
from fitledger.streaming.io import EpochTable, KeyedEpochTable
from fitledger.sources.tables import Tables


def _run(query_builder, out: str, name: str):
    q = query_builder.option("checkpointLocation", f"{out}/_checkpoints/{name}").trigger(availableNow=True)
    handle = q.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def _priced(stream: DataFrame, t: Tables) -> DataFrame:
    """Completed, de-duplicated payments of a stream joined to static packages and discounts."""
    pkg = t.prepaid_package.select("package_id", "price_package")
    disc = t.discount.select("discount_id", "discount_value")
    pct = money.discount_pct(F.col("discount_value"))
    price = F.col("price_package")
    return (stream.join(pkg, "package_id").join(disc, "discount_id", "left")
            .select("payment_id", *[c for c in ("date_payment",) if c in stream.columns],
                    money.gross_amount(price).alias("gross_amount"),
                    money.discount_amount(price, pct).alias("discount_amount"),
                    money.net_amount(price, pct).alias("net_amount")))


TOTALS = T.StructType([
    T.StructField("gross_revenue", money.TOTAL), T.StructField("total_discounts", money.TOTAL),
    T.StructField("net_revenue", money.TOTAL), T.StructField("discount_share_pct", money.PERCENT)])


def stream_discount_impact(t: Tables, source: DataFrame, out: str) -> DataFrame:
    """Running gross, discounts, net and discount share of a payment stream."""
    pay = (source.where((F.col("status") == "Completed") & F.col("package_id").isNotNull())
           .dropDuplicates(["payment_id"]))
    sums = _priced(pay, t).groupBy().agg(
        F.sum("gross_amount").alias("g"), F.sum("discount_amount").alias("d"),
        F.sum("net_amount").alias("n"))
    table = EpochTable(t.spark, f"{out}/discount_impact", TOTALS)

    def merge(_prev, batch: DataFrame) -> DataFrame:
        renamed = batch.select(F.col("g").alias("gross_amount"), F.col("d").alias("discount_amount"),
                               F.col("n").alias("net_amount"))
        return revenue_totals(renamed)

    _run(sums.writeStream.outputMode("complete").foreachBatch(table.writer(merge)), out, "discount_impact")
    res = table.latest()
    return res if res is not None else revenue_totals(
        t.spark.createDataFrame([], "gross_amount decimal(18,2), discount_amount decimal(18,2), "
                                    "net_amount decimal(18,2)"))


DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("payments", T.LongType()),
                      T.StructField("net_revenue", money.TOTAL)])


COUNTED = T.StructType([T.StructField("payment_id", T.LongType()), T.StructField("date_payment", T.TimestampNTZType()),
                        T.StructField("net_amount", money.AMOUNT)])
#: Rows of a file whose running latest date is found in one task.
SECTION = 1_000_000


def in_time(rows: DataFrame, seen: dt.datetime | None, lateness_days: int) -> DataFrame:
    """Rows dated no more than `lateness_days` before the latest date ahead of them.

    Rows come in order of `modified`, `file` and `place`, after others whose latest date is `seen`.
    The latest date is carried on within sections of a file, and from section to section by their
    maxima alone.
    """
    key = ["modified", "file", "section"]
    rows = rows.withColumn("section", F.floor(F.col("place") / SECTION))
    earlier = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*key).agg(F.max("date_payment").alias("end")).select(*key, F.max("end").over(earlier).alias("before"))
    within = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("date_payment").over(within), F.col("before"), _moment(seen))
    return (rows.join(ends, key).withColumn("latest", latest)
            .where(F.col("latest").isNull() | (F.col("date_payment") >= F.col("latest") - F.make_dt_interval(F.lit(lateness_days)))))


def _moment(value: dt.datetime | None) -> Column:
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def stream_daily_revenue(t: Tables, source: DataFrame, out: str, lateness_days: int = 45) -> DataFrame:
    """Net revenue per payment day, without rows that come too late.

    A row is too late if it is dated more than `lateness_days` before the latest date ahead of it in
    the table, so the result is the same however the table is cut into micro-batches.  A day's row is
    final once the latest date is that far past it.  `source` must stream files.

    A copy has the date of its payment, so only payments inside that span are kept to recognise copies.
    """
    base = f"{out}/daily_revenue_in_order"
    newest = EpochTable(t.spark, f"{base}/latest_date", T.StructType([T.StructField("latest", T.TimestampNTZType())]))
    counted = EpochTable(t.spark, f"{base}/counted", COUNTED)
    recent = EpochTable(t.spark, f"{base}/recent", T.StructType(COUNTED.fields[:2]))
    days = EpochTable(t.spark, f"{base}/days", DAILY)

    def count(batch: DataFrame, epoch: int) -> None:
        before, known = newest.latest_before(epoch), recent.latest_before(epoch)
        seen = None if before is None else before.first()[0]

        def fresh(_prev: DataFrame | None, rows: DataFrame) -> DataFrame:
            rows = (in_time(rows.where(F.col("date_payment").isNotNull()), seen, lateness_days)
                    .where((F.col("status") == "Completed") & F.col("package_id").isNotNull()).dropDuplicates(["payment_id"]))
            return _priced(rows if known is None else rows.join(known, "payment_id", "left_anti"), t)

        def still_open(prev: DataFrame | None, rows: DataFrame) -> DataFrame:
            rows = rows.select("payment_id", "date_payment")
            rows = rows if prev is None else prev.unionByName(rows)
            return rows.where(F.col("date_payment") >= _moment(now) - F.make_dt_interval(F.lit(lateness_days)))

        def add(prev: DataFrame | None, rows: DataFrame) -> DataFrame:
            new = rows.select(F.to_date("date_payment").alias("day"), F.lit(1).cast("long").alias("payments"),
                              F.coalesce("net_amount", F.lit(0)).cast(money.TOTAL).alias("net_revenue"))
            new = new if prev is None else new.unionByName(prev)
            return new.groupBy("day").agg(F.sum("payments").alias("payments"), F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue"))

        # Each table skips a batch that it already holds, so a batch repeated after a stop counts once.
        counted.writer(fresh)(batch, epoch)
        newest.writer(lambda _prev, rows: rows.agg(F.greatest(F.max("date_payment"), _moment(seen)).alias("latest")))(batch, epoch)
        now = newest.read().first()[0]
        recent.writer(still_open)(counted.read(), epoch)
        days.writer(add)(counted.read(), epoch)

    place = [F.col(f"_metadata.{field}").alias(name) for field, name in
             (("file_modification_time", "modified"), ("file_path", "file"), ("row_index", "place"))]
    rows = source.select("payment_id", "package_id", "discount_id", "status", "date_payment", *place)
    _run(rows.writeStream.foreachBatch(count), out, "daily_revenue_in_order")
    return days.read()


COUNTS = T.StructType([T.StructField("type_session", T.StringType()),
                       T.StructField("status", T.StringType()),
                       T.StructField("sessions", T.LongType())])


def stream_session_status_counts(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Running sessions per type and status as written; each session_id counts once."""
    counts = (source.dropDuplicates(["session_id"])
              .groupBy("type_session", "status").agg(F.count(F.lit(1)).alias("sessions")))
    table = EpochTable(spark, f"{out}/session_status_counts", COUNTS)
    _run(counts.writeStream.outputMode("complete").foreachBatch(table.writer(lambda _p, b: b)),
         out, "session_status_counts")
    return table.read()


LATEST = T.StructType([T.StructField("client_phone", T.StringType()),
                       T.StructField("progress_id", T.LongType()),
                       T.StructField("date_progress", T.TimestampNTZType()),
                       T.StructField("weight_client", T.DecimalType(5, 2)),
                       T.StructField("measurements_client", T.StringType())])


def _latest_of(df: DataFrame) -> DataFrame:
    rec = F.struct("date_progress", "progress_id", "weight_client", "measurements_client")
    return (df.groupBy("client_phone").agg(F.max(rec).alias("r"))
            .select("client_phone", "r.progress_id", "r.date_progress", "r.weight_client",
                    "r.measurements_client"))


def stream_latest_progress(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Each client's latest measurement (latest time, then largest id), whatever the arrival order.

    The stream keeps one state row per client (the latest so far), and each
    micro-batch appends the rows of the clients it changed to a keyed delta
    table, so a batch writes only what changed.
    """
    rows = source.where(F.col("client_phone").isNotNull() & F.col("date_progress").isNotNull())
    latest = _latest_of(rows)
    table = KeyedEpochTable(spark, f"{out}/latest_progress", LATEST, "client_phone")
    # Update mode emits, per changed client, the latest row over everything seen so far.
    writer = table.writer(lambda _current, batch, _epoch: batch)
    _run(latest.writeStream.outputMode("update").foreachBatch(writer), out, "latest_progress")
    return table.read()


def stream_dedup_payments(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Each payment once (its first delivery) appended to a sink; NULL ids pass through."""
    keyed = source.where(F.col("payment_id").isNotNull()).dropDuplicates(["payment_id"])
    unkeyed = source.where(F.col("payment_id").isNull())
    path = f"{out}/dedup_payments"
    _run(keyed.unionByName(unkeyed).writeStream.outputMode("append").format("parquet").option("path", path),
         out, "dedup_payments")
    return spark.read.schema(schema.struct_type("payment")).parquet(path)


ALERTS = T.StructType([T.StructField("schedule_id", T.LongType()),
                       T.StructField("live_bookings", T.LongType()),
                       T.StructField("alerted_epoch", T.LongType())])


def stream_full_class_alerts(spark: SparkSession, source: DataFrame, out: str,
                             capacity: int = 10) -> DataFrame:
    """One alert per slot when its distinct live bookings reach `capacity`.

    Live bookings are counted per slot in streaming state; each micro-batch
    appends the changed slots' counts to a keyed delta table and stamps
    `alerted_epoch` the first time a slot reaches capacity, so an alert is
    never raised twice.
    """
    live = (source.dropDuplicates(["slot_id"])
            .where(F.col("schedule_id").isNotNull()
                   & (F.col("status").isNull() | (F.col("status") != "Cancelled"))))
    counts = live.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("live_bookings"))
    table = KeyedEpochTable(spark, f"{out}/full_class_alerts", ALERTS, "schedule_id")

    def changed(current: DataFrame, batch: DataFrame, epoch: int) -> DataFrame:
        # Update mode emits each changed slot's running count; keep an earlier alert stamp.
        known = current.select("schedule_id", "alerted_epoch")
        return (batch.join(known, "schedule_id", "left")
                .withColumn("alerted_epoch", F.coalesce(
                    F.col("alerted_epoch"),
                    F.when(F.col("live_bookings") >= capacity, F.lit(epoch).cast("bigint")))))

    _run(counts.writeStream.outputMode("update").foreachBatch(table.writer(changed)), out, "full_class_alerts")
    return (table.read().where(F.col("alerted_epoch").isNotNull())
            .select("schedule_id", "live_bookings"))


# Reference SQL (DuckDB): once the whole table has arrived, each stream's
# result equals a batch query over the table.
STREAM_DISCOUNT_IMPACT_SQL = DISCOUNT_IMPACT_SQL

STREAM_DAILY_REVENUE_SQL = f"""
WITH arrived AS (SELECT payment_id, date_payment, row_number() OVER () AS place FROM payment),
seen AS (SELECT *, max(date_payment) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM arrived)
SELECT date_payment::DATE AS day, count(*) AS payments,
       coalesce(sum(net_amount), 0)::DECIMAL(38,2) AS net_revenue
FROM ({COMPLETED_PAYMENTS_SQL}) cp WHERE payment_id IN (
  SELECT payment_id FROM seen WHERE date_payment >= latest - INTERVAL 45 DAY OR (latest IS NULL AND date_payment IS NOT NULL))
GROUP BY 1
"""

STREAM_SESSION_STATUS_COUNTS_SQL = """
SELECT type_session, status, count(*) AS sessions
FROM (SELECT DISTINCT ON (session_id) * FROM training_session) s GROUP BY 1, 2
"""

STREAM_LATEST_PROGRESS_SQL = """
SELECT client_phone, progress_id, date_progress, weight_client, measurements_client
FROM (SELECT *, row_number() OVER (PARTITION BY client_phone ORDER BY date_progress DESC, progress_id DESC) AS r
      FROM progress WHERE client_phone IS NOT NULL AND date_progress IS NOT NULL) p
WHERE r = 1
"""

STREAM_DEDUP_PAYMENTS_SQL = """
SELECT DISTINCT * FROM payment WHERE payment_id IS NOT NULL
UNION ALL SELECT * FROM payment WHERE payment_id IS NULL
"""

STREAM_FULL_CLASS_ALERTS_SQL = """
SELECT schedule_id, count(*) AS live_bookings
FROM (SELECT DISTINCT * FROM schedule_client) b
WHERE schedule_id IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')
GROUP BY schedule_id HAVING count(*) >= 10
"""
