"""Approximate answers within their error bounds, learned scores above their
quality bars, streams equal to the batch answers, and the writing jobs'
resume behaviour.
"""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import oracle
from fitledger import jobs, schema
from fitledger.plans import models, revenue, schedule
from fitledger.sources.tables import Tables
from fitledger.streaming import io as stream_io
from fitledger.streaming import jobs as streams


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return f"{data_dir}/odd"


def test_approx_unique_payers_within_bound(spark, odd):
    got = {r.country_name: r.approx_payers for r in
           revenue.approx_unique_payers_by_country(Tables(spark, odd)).collect()}
    con = oracle.duck(odd)
    want = dict(con.execute(revenue.EXACT_UNIQUE_PAYERS_BY_COUNTRY_SQL).fetchall())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == v if v <= 100 else abs(got[k] - v) <= 0.05 * v


def test_approx_top_booked_clients_thresholds(spark, odd):
    t = Tables(spark, odd)
    got = {r.client_phone: r.approx_bookings for r in schedule.approx_top_booked_clients(t).collect()}
    rows = t.schedule_client.dropDuplicates(["slot_id"]).collect()
    b = len(rows)
    counts: dict = {}
    for r in rows:
        if r.client_phone is not None:
            counts[r.client_phone] = counts.get(r.client_phone, 0) + 1
    for phone, c in counts.items():
        if c >= 0.01 * b:
            assert abs(got[phone] - c) <= 0.001 * b
        if c < 0.005 * b:
            assert phone not in got


def _auc(scores, labels, key, col):
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p")
    return ev.evaluate(scores.join(labels, key).withColumn("p", F.col(col)))


def test_payment_failure_model_quality(spark, odd):
    t = Tables(spark, odd)
    scores = models.payment_failure_model(t)
    labels = models.payment_examples(t).where(F.col("day") >= F.lit(models.SPLIT)).select("payment_id", "label")
    assert scores.count() == labels.count()
    assert _auc(scores, labels, "payment_id", "failure_probability") >= 0.65


def test_session_cancellation_model_quality(spark, odd):
    t = Tables(spark, odd)
    scores = models.session_cancellation_model(t)
    labels = models.session_examples(t).where(F.col("day") >= F.lit(models.SPLIT)).select("session_id", "label")
    assert scores.count() == labels.count()
    assert _auc(scores, labels, "session_id", "cancel_probability") >= 0.60


def test_scores_repeat_with_the_same_seed(spark, odd):
    t = Tables(spark, odd)
    a = {r.session_id: r.cancel_probability for r in models.session_cancellation_model(t, seed=7).collect()}
    b = {r.session_id: r.cancel_probability for r in models.session_cancellation_model(t, seed=7).collect()}
    assert a == b


def test_client_churn_model_quality(spark, odd):
    scores = models.client_churn_model(Tables(spark, odd))
    labelled = scores.select("churn_probability", F.col("churned").cast("double").alias("label"))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_probability")
    assert labelled.count() > 0 and ev.evaluate(labelled) >= 0.6


@pytest.mark.parametrize("model", [models.payment_failure_model, models.session_cancellation_model, models.client_churn_model])
def test_scores_do_not_depend_on_the_order_of_rows(spark, data_dir, model):
    t = Tables(spark, f"{data_dir}/sf0.001")
    mixed = Tables.of(spark, {name: t[name].repartition(5, F.rand(3)) for name in schema.TABLE_ORDER})
    a, b = ({r[0]: round(r[1], 6) for r in model(tables).collect()} for tables in (t, mixed))
    assert a == b


def test_client_segments_cover_every_client(spark, odd):
    t = Tables(spark, odd)
    seg = models.client_segments(t, k=4)
    phones = t.client.select("phone").where(F.col("phone").isNotNull()).distinct().count()
    assert seg.count() == phones and seg.select("segment").distinct().count() <= 4


def _chunked(spark, root, table, folder, parts, first, last):
    """Write chunks first..last of a table, split in `parts` in table order, as separate files."""
    df = spark.read.parquet(f"{root}/{table}.parquet").withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    now = time.time()
    for i in range(first, last + 1):
        lo, hi = i * n // parts, (i + 1) * n // parts
        (df.orderBy("__i").limit(hi).orderBy(F.col("__i").desc()).limit(hi - lo)
         .coalesce(1).sortWithinPartitions("__i").drop("__i").write.parquet(f"{folder}/{i:03d}"))
        # The file source takes files oldest first; give the chunks distinct, increasing times.
        for f in glob.glob(f"{folder}/{i:03d}/*.parquet"):
            os.utime(f, (now - 100 * (parts - i), now - 100 * (parts - i)))
    return folder


@pytest.mark.parametrize("name,table", [
    ("stream_discount_impact", "payment"), ("stream_daily_revenue", "payment"),
    ("stream_session_status_counts", "training_session"), ("stream_latest_progress", "progress"),
    ("stream_dedup_payments", "payment"), ("stream_full_class_alerts", "schedule_client"),
])
def test_stream_stops_resumes_and_equals_batch_answer(spark, odd, scratch, name, table):
    folder = f"{scratch}/chunks-{name}"
    out = f"{scratch}/stream-{name}"
    fn = getattr(streams, name)
    t = Tables(spark, odd)
    arg = t if name in ("stream_discount_impact", "stream_daily_revenue") else spark

    def source():
        return (spark.readStream.schema(schema.struct_type(table)).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(folder))

    # First half of the table arrives, the job runs and stops ...
    _chunked(spark, odd, table, folder, 4, 0, 1)
    fn(arg, source(), out)
    # ... the rest arrives later; the restarted job resumes from its checkpoint.
    _chunked(spark, odd, table, folder, 4, 2, 3)
    con = oracle.duck(odd)
    sql = getattr(streams, name.upper() + "_SQL")
    oracle.assert_same(fn(arg, source(), out), con, sql)
    # A further run finds nothing new and changes nothing.
    oracle.assert_same(fn(arg, source(), out), con, sql)


def test_stream_table_reads_one_table_file(spark, odd):
    src = stream_io.stream_table(spark, odd, "payment")
    assert src.isStreaming and src.columns == [c for c, _ in schema.COLUMNS["payment"]]


def test_run_reports_and_ingest_resume(spark, odd, scratch):
    out = f"{scratch}/reports"
    first = {r.report_name: r.row_count for r in jobs.run_reports(spark, odd, out).collect()}
    again = {r.report_name: r.row_count for r in jobs.run_reports(spark, odd, out).collect()}
    assert first == again and first["location_distribution"] == 4
    ing = f"{scratch}/ingest"
    a = sorted(jobs.ingest_raw_tables(spark, odd, ing).collect())
    b = sorted(jobs.ingest_raw_tables(spark, odd, ing).collect())
    assert a == b
    for r in a:
        raw = spark.read.parquet(f"{odd}/{r.table_name}.parquet")
        assert r.rows_read == raw.count()
        assert r.rows_accepted + r.rows_quarantined == raw.distinct().count()
    # Curated tables hold no key, required-column or reference violation.
    from fitledger.plans import ingest as ingest_plan
    from fitledger.plans import quality

    curated = ingest_plan.Curated(spark, ing).tables()
    bad = quality.integrity_report(curated).where(
        (F.col("n_violations") > 0) & (F.col("rule") != "unique")).collect()
    assert bad == []
