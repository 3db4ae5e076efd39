"""Learned scores: payment failure, session cancellation, client churn and
client segments, trained and applied with Spark ML on distributed frames.

Features are built with DataFrame joins and aggregations only from what is
known at the time of the event.  History features (earlier payments of the
same payer or package) are cumulative sums over per-day aggregates, so each
window holds at most one row per calendar day of one payer or package, never
a payer's whole history.  Training and scoring use fixed seeds, so the same
data gives the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitledger.functions.places import place_type
from fitledger.plans.payments import completed_payments
from fitledger.plans.sessions import bookings
from fitledger.sources.tables import Tables
from fitledger.sources.workdir import ensure_checkpoint_dir

SPLIT = dt.date(2025, 7, 1)


def _classifier(categorical: list[str], numeric: list[str], seed: int) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "__i", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[c + "__i" for c in categorical],
                        outputCols=[c + "__v" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "__v" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5,
                        stepSize=0.15, seed=seed)
    return Pipeline(stages=[*idx, ohe, vec, gbt])


def _materialized(df: DataFrame, key: str) -> DataFrame:
    """Write the examples once to the shared checkpoint folder; training passes re-read them.

    Training samples by partition and row, so both follow from the examples' values and not from
    how the tables were stored.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key, *[c for c in df.columns if c != key]).checkpoint(eager=True)


def _score(model, test: DataFrame, key: str, name: str) -> DataFrame:
    scored = model.transform(test)
    return scored.select(key, vector_to_array("probability")[1].alias(name))


def _prior_counts(events: DataFrame, by: str, day: str, flag: str, prefix: str) -> DataFrame:
    """Per (by, day): events and flagged events on strictly earlier days of the same `by`."""
    daily = events.groupBy(by, day).agg(F.count(F.lit(1)).alias("__n"), F.sum(flag).alias("__f"))
    earlier = Window.partitionBy(by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        by, day,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).cast("double").alias(prefix + "_prior"),
        F.coalesce(F.sum("__f").over(earlier), F.lit(0)).cast("double").alias(prefix + "_prior_fail"))


def payment_examples(t: Tables) -> DataFrame:
    """Completed (0) and failed (1) payments with features known when each was made."""
    pay = t.payment.dropDuplicates(["payment_id"]).where(F.col("date_payment").isNotNull())
    hist = pay.withColumns({"day": F.to_date("date_payment"),
                            "__failed": (F.col("status") == "Failed").cast("int")})
    ex = hist.where(F.col("status").isin("Completed", "Failed"))
    payer_hist = _prior_counts(hist.where(F.col("client_phone").isNotNull()), "client_phone", "day",
                               "__failed", "payer")
    pkg_hist = _prior_counts(hist.where(F.col("package_id").isNotNull()), "package_id", "day",
                             "__failed", "package")
    pkg = t.prepaid_package.select("package_id", F.col("client_phone").alias("owner"),
                                   "number_sessions", "price_package")
    disc = t.discount.select("discount_id", "discount_value")
    # Of a client exported twice, the row with the greatest values, whatever the order of the rows.
    cl = (t.client.groupBy(F.col("phone").alias("client_phone"))
          .agg(F.max(F.struct("age", "gender", "country_name")).alias("c")).select("client_phone", "c.*"))
    j = (ex.join(pkg, "package_id", "left").join(disc, "discount_id", "left")
         .join(cl, "client_phone", "left")
         .join(payer_hist, ["client_phone", "day"], "left").join(pkg_hist, ["package_id", "day"], "left"))
    return j.select(
        "payment_id", "day", F.when(F.col("status") == "Failed", 1.0).otherwise(0.0).alias("label"),
        F.coalesce("method", F.lit("<none>")).alias("method"),
        F.coalesce("gender", F.lit("<none>")).alias("gender"),
        F.coalesce("country_name", F.lit("<none>")).alias("country"),
        F.coalesce(F.col("discount_value").cast("double"), F.lit(0.0)).alias("discount_pct"),
        F.col("discount_id").isNotNull().cast("double").alias("has_discount"),
        F.coalesce(F.col("price_package").cast("double"), F.lit(-1.0)).alias("price"),
        F.coalesce(F.col("number_sessions").cast("double"), F.lit(-1.0)).alias("sessions"),
        F.coalesce((F.col("owner") == F.col("client_phone")).cast("double"), F.lit(0.0)).alias("pays_own"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        F.hour("date_payment").cast("double").alias("hour"),
        F.dayofweek("date_payment").cast("double").alias("weekday"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ("payer_prior", "payer_prior_fail", "package_prior", "package_prior_fail")],
    )


def payment_failure_model(t: Tables, split: dt.date = SPLIT, seed: int = 42) -> DataFrame:
    """Train on payments before `split`, return failure_probability for those on or after it."""
    ex = _materialized(payment_examples(t), "payment_id")
    train, test = ex.where(F.col("day") < F.lit(split)), ex.where(F.col("day") >= F.lit(split))
    model = _classifier(["method", "gender", "country"],
                        ["discount_pct", "has_discount", "price", "sessions", "pays_own", "age", "hour",
                         "weekday", "payer_prior", "payer_prior_fail", "package_prior",
                         "package_prior_fail"], seed).fit(train)
    return _score(model, test, "payment_id", "failure_probability")


def session_examples(t: Tables) -> DataFrame:
    """Completed (0) and cancelled (1) sessions with slot, booking and package features."""
    s = (t.training_session.where(F.col("status").isin("Completed", "Cancelled"))
         .select("session_id", "slot_id", "schedule_id", "package_id", "duration", "type_session", "status"))
    st = t.schedule_trainer.select("schedule_id", "day", "start_at", "finish_at", "location")
    b = bookings(t).select("slot_id", F.col("status").alias("booking_status"))
    pk = t.prepaid_package.select("package_id", "number_sessions", "price_package")
    j = s.join(st, "schedule_id").join(b, "slot_id", "left").join(pk, "package_id", "left")
    return j.select(
        "session_id", "day", F.when(F.col("status") == "Cancelled", 1.0).otherwise(0.0).alias("label"),
        F.coalesce("type_session", F.lit("<none>")).alias("type_session"),
        place_type(F.col("location")).alias("place"),
        F.coalesce("booking_status", F.lit("<none>")).alias("booking_status"),
        F.coalesce(F.col("duration").cast("double"), F.lit(-1.0)).alias("duration"),
        (F.hour("start_at") + F.minute("start_at") / 60.0).alias("start_hour"),
        F.dayofweek("day").cast("double").alias("weekday"),
        F.coalesce(F.col("number_sessions").cast("double"), F.lit(-1.0)).alias("sessions"),
        F.coalesce(F.col("price_package").cast("double"), F.lit(-1.0)).alias("price"),
    )


def session_cancellation_model(t: Tables, split: dt.date = SPLIT, seed: int = 42) -> DataFrame:
    """Train on sessions whose slot day is before `split`; return cancel_probability for the rest."""
    ex = _materialized(session_examples(t), "session_id")
    train, test = ex.where(F.col("day") < F.lit(split)), ex.where(F.col("day") >= F.lit(split))
    model = _classifier(["type_session", "place", "booking_status"],
                        ["duration", "start_hour", "weekday", "sessions", "price"], seed).fit(train)
    return _score(model, test, "session_id", "cancel_probability")


def _client_activity(t: Tables, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Per client phone active in the quarter before `cutoff`: history features and the outcome."""
    days = bookings(t).where(F.col("client_phone").isNotNull()).select(
        "slot_id", "client_phone", "status", "schedule_id").join(
        t.schedule_trainer.select("schedule_id", "day"), "schedule_id")
    c = F.lit(cutoff)
    held = t.training_session.dropDuplicates(["session_id"]).groupBy("slot_id").agg(
        F.count(F.when(F.col("status") == "Completed", 1)).alias("held"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).alias("called_off"))
    before = days.where(F.col("day") < c).join(held, "slot_id", "left")
    feats = before.groupBy("client_phone").agg(
        F.count(F.lit(1)).cast("double").alias("bookings"),
        F.count(F.when(F.col("day") >= F.date_sub(c, 90), 1)).cast("double").alias("bookings_90d"),
        F.count(F.when(F.col("day") >= F.date_sub(c, 30), 1)).cast("double").alias("bookings_30d"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).cast("double").alias("cancelled"),
        F.coalesce(F.sum("held"), F.lit(0)).cast("double").alias("sessions_completed"),
        F.coalesce(F.sum("called_off"), F.lit(0)).cast("double").alias("sessions_cancelled"),
        F.datediff(c, F.max(F.when(F.col("held") > 0, F.col("day")))).cast("double").alias("days_since_session"),
        F.datediff(c, F.max("day")).cast("double").alias("days_since_last"),
        F.datediff(c, F.min("day")).cast("double").alias("tenure_days"),
    ).where(F.col("bookings_90d") > 0)
    pays = (t.payment.dropDuplicates(["payment_id"])
            .where(F.col("date_payment").isNotNull() & (F.to_date("date_payment") < c))
            .groupBy("client_phone").agg(
                F.count(F.lit(1)).cast("double").alias("payments"),
                F.count(F.when(F.col("status") == "Failed", 1)).cast("double").alias("failed_payments")))
    after = (days.where((F.col("day") >= c) & (F.col("day") < F.date_add(c, horizon_days)))
             .select("client_phone").distinct().withColumn("__back", F.lit(1)))
    return (feats.join(pays, "client_phone", "left").join(after, "client_phone", "left")
            .select("client_phone", "bookings", "bookings_90d", "bookings_30d", "cancelled",
                    "sessions_completed", "sessions_cancelled",
                    F.coalesce("days_since_session", F.col("tenure_days") + 1).alias("days_since_session"),
                    "days_since_last", "tenure_days",
                    F.coalesce("payments", F.lit(0.0)).alias("payments"),
                    F.coalesce("failed_payments", F.lit(0.0)).alias("failed_payments"),
                    F.when(F.col("__back").isNull(), 1.0).otherwise(0.0).alias("label")))


CHURN_FEATURES = ["bookings", "bookings_90d", "bookings_30d", "cancelled", "sessions_completed",
                  "sessions_cancelled", "days_since_session", "days_since_last", "tenure_days",
                  "payments", "failed_payments"]


def client_churn_model(t: Tables, as_of: dt.date = SPLIT, horizon_days: int = 91,
                       seed: int = 42) -> DataFrame:
    """Churn probability for clients active in the quarter before `as_of`.

    A client churns when they book nothing in the next `horizon_days`.  The
    model learns from the same features one quarter earlier, whose outcome
    is already known at `as_of`.  Returns client_phone, churn_probability and
    churned, the observed outcome where the tables already cover it.
    """
    train = _materialized(_client_activity(t, as_of - dt.timedelta(days=horizon_days), horizon_days), "client_phone")
    score = _materialized(_client_activity(t, as_of, horizon_days), "client_phone")
    model = _classifier([], CHURN_FEATURES, seed).fit(train)
    scored = model.transform(score)
    return scored.select("client_phone", vector_to_array("probability")[1].alias("churn_probability"),
                         F.col("label").cast("boolean").alias("churned"))


def client_features(t: Tables) -> DataFrame:
    """Per client phone: attendance, spending, session mix and weight progress."""
    sess = (t.training_session.select("slot_id", "status", "type_session")
            .join(bookings(t).select("slot_id", "client_phone"), "slot_id")
            .where(F.col("client_phone").isNotNull()))
    mix = sess.groupBy("client_phone").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.count(F.when(F.col("status") == "Completed", 1)).cast("double").alias("completed"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).cast("double").alias("cancelled"),
        *[F.avg((F.lower(F.trim("type_session")) == k).cast("double")).alias("share_" + k)
          for k in ("strength", "cardio", "yoga", "pilates", "hiit", "mobility")])
    spend = (completed_payments(t).groupBy("client_phone")
             .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast("double").alias("spend")))
    prog = (t.progress.where(F.col("weight_client").between(20, 400) & F.col("date_progress").isNotNull())
            .groupBy("client_phone").agg(
                F.min(F.struct("date_progress", "progress_id", "weight_client")).alias("f"),
                F.max(F.struct("date_progress", "progress_id", "weight_client")).alias("l"))
            .select("client_phone",
                    (F.col("l.weight_client") - F.col("f.weight_client")).cast("double").alias("weight_change")))
    phones = t.client.select(F.col("phone").alias("client_phone")).where(F.col("client_phone").isNotNull()).distinct()
    j = phones.join(mix, "client_phone", "left").join(spend, "client_phone", "left").join(prog, "client_phone", "left")
    return j.na.fill(0.0)


SEGMENT_FEATURES = ["sessions", "completed", "cancelled", "share_strength", "share_cardio", "share_yoga",
                    "share_pilates", "share_hiit", "share_mobility", "spend", "weight_change"]


def client_segments(t: Tables, k: int = 4, seed: int = 42) -> DataFrame:
    """Clients clustered by k-means on standardized attendance, spending, mix and progress."""
    feats = _materialized(client_features(t), "client_phone")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("client_phone", F.col("segment").cast("int").alias("segment"),
                                         *SEGMENT_FEATURES)
