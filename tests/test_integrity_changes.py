"""Integrity checks, deletes and appends on the worked-example data, one change at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import frame, golden, ts
from fitledger import schema
from fitledger.plans import changes, quality
from fitledger.sources.snapshots import SegmentedTable, SnapshotStore
from fitledger.sources.tables import SchemaError, Tables, conform


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def add(t, spark, table, rows):
    return t.replace(**{table: t[table].unionByName(frame(spark, table, rows))})


def test_clean_data_has_no_violations(t):
    bad = quality.integrity_report(t).where(F.col("n_violations") > 0).collect()
    assert bad == []
    assert quality.integrity_report(t).count() == 35


def test_report_counts_each_kind_of_violation(spark, t):
    bad = add(t, spark, "client", [{"phone": "A", "age": 40}, {"phone": None, "age": 20}, {"phone": None, "country_name": "Nowhere"}])
    bad = add(bad, spark, "country", [{"country_name": "Svalbard", "phone_code": "+47"}])
    # The same dangling payment delivered twice is one violation of its reference and one of its key.
    bad = add(bad, spark, "payment", [{"payment_id": 50, "client_phone": "Z"}] * 2 + [{"payment_id": 51, "client_phone": "Z"}])
    found = quality.integrity_report(bad).where("n_violations > 0").collect()
    assert {(r.rule, r.constraint_name): r.n_violations for r in found} == {
        ("primary_key", "client.phone"): 2, ("not_null", "client.age"): 1, ("foreign_key", "client.country_name"): 1,
        ("unique", "country.phone_code"): 1, ("primary_key", "payment.payment_id"): 1, ("foreign_key", "payment.client_phone"): 2}


def test_duplicate_and_null_keys(spark, t):
    t2 = add(t, spark, "client", [{"phone": "A", "age": 40}, {"phone": None, "age": 20}])
    got = {(r.table_name, r.key_value, r.n_rows) for r in quality.check_primary_key(t2).collect()}
    assert got == {("client", "A", 2), ("client", None, 1)}


def test_unique_phone_code_and_nulls_never_conflict(spark, t):
    t2 = add(t, spark, "country", [{"country_name": "Svalbard", "phone_code": "+47"}])
    got = [(r.constraint_name, r.phone_code, r.n_rows) for r in quality.check_unique(t2).collect()]
    assert got == [("country.phone_code", "+47", 2)]
    t3 = add(t, spark, "news", [{"news_id": 1, "trainer_id": 1, "title": "x"},
                                {"news_id": 2, "trainer_id": 1, "title": "x"}])
    assert quality.check_unique(t3).count() == 0


def test_not_null_age(spark, t):
    client = t.client.withColumn("age", F.when(F.col("phone") == "B", None).otherwise(F.col("age")))
    got = [tuple(r) for r in quality.check_not_null(t.replace(client=client)).collect()]
    assert got == [("client", "B", "age")]


def test_orphan_discount_only(spark, t):
    pay = t.payment.withColumn("discount_id", F.when(F.col("payment_id") == 1, 99)
                               .otherwise(F.col("discount_id")))
    got = [tuple(r) for r in quality.check_foreign_key(t.replace(payment=pay)).collect()]
    assert got == [("payment", "1", "discount_id", "99")]


def test_conform_rejects_values_that_do_not_fit(spark, t):
    raw = t.payment.withColumn("payment_id", F.col("payment_id").cast("string"))
    assert conform(raw, "payment").count() == 10
    bad = raw.withColumn("payment_id", F.when(F.col("payment_id") == "3", "x").otherwise(F.col("payment_id")))
    with pytest.raises(Exception, match="payment.payment_id"):
        conform(bad, "payment").collect()
    with pytest.raises(SchemaError, match="status"):
        conform(t.payment.drop("status"), "payment")


def test_text_that_a_declared_type_would_change_is_refused(spark, t):
    def prices(text: str):
        return conform(t.prepaid_package.withColumns({"price_package": F.lit(text), "valid": F.lit("2025-01-02")}), "prepaid_package").collect()

    assert {r.price_package for r in prices("1.00")} == {1} and {r.valid for r in prices("1e1")} == {dt.date(2025, 1, 2)}
    for bad in ("1.0051", "x", "99999999999999.00"):
        with pytest.raises(Exception, match="prepaid_package.price_package"):
            prices(bad)
    with pytest.raises(Exception, match="prepaid_package.valid"):
        conform(t.prepaid_package.withColumn("valid", F.lit("2025-01-02 10:00:00")), "prepaid_package").collect()


def test_defaults_only_fill_omitted_columns(spark, t):
    omitted = changes.apply_defaults(t.schedule_client.drop("status"), "schedule_client")
    assert {r.status for r in omitted.collect()} == {"Pending"}
    kept = changes.apply_defaults(t.schedule_client, "schedule_client")
    assert {r.status for r in kept.collect()} == {None}


def test_assign_ids_continue_after_maximum(spark, t):
    new = frame(spark, "payment", [{"payment_id": 0, "date_payment": ts("2025-02-02 00:00")},
                                   {"payment_id": 0, "date_payment": ts("2025-02-01 00:00")}])
    new = new.withColumn("tag", F.monotonically_increasing_id())
    got = changes.assign_ids(t.payment, new.drop("payment_id"), "payment_id", ["date_payment", "tag"])
    assert sorted((r.date_payment, r.payment_id) for r in got.collect()) == [
        (ts("2025-02-01 00:00"), 11), (ts("2025-02-02 00:00"), 12)]


def test_delete_schedule_cascades_to_bookings(spark, t):
    # Session 7 has no slot, so only schedule 6's booking 7 is unblocked.
    deleted, slots, booked = quality.delete_cascade(t, spark.createDataFrame([(6,)], "schedule_id long"))
    assert [tuple(r) for r in deleted.collect()] == [(7, 6)]
    assert 6 not in {r.schedule_id for r in slots.collect()}
    assert 7 not in {r.slot_id for r in booked.collect()} and booked.count() == 6


def test_delete_blockers_and_refusal(spark, t):
    req = spark.createDataFrame([(1,)], "schedule_id long")
    got = sorted(tuple(r) for r in quality.delete_blockers(t, req).collect())
    assert got == [("training_session", 1, "schedule_id"), ("training_session", 1, "slot_id"),
                   ("training_session", 7, "schedule_id")]
    deleted, slots, _ = quality.delete_cascade(t, req)
    assert deleted.count() == 0 and slots.count() == 6


def test_delete_trainer_sets_clients_null(spark, t):
    changed, trainers, clients = quality.delete_set_null(t, spark.createDataFrame([(2,)], "trainer_id long"))
    assert [tuple(r) for r in changed.collect()] == [("C", 2)]
    assert {r.phone: r.trainer_id for r in clients.collect()}["C"] is None
    assert [r.trainer_id for r in trainers.collect()] == [1]
    assert [r.trainer_id for r in quality.removable_trainers(t).collect()] == [2]


def test_append_all_or_nothing(spark, t, scratch):
    target = SegmentedTable(spark, f"{scratch}/append", "payment", schema.struct_type("payment"))
    target.append(t.payment, "initial")
    good = frame(spark, "payment", [{"payment_id": 11, "client_phone": "A", "package_id": 1,
                                     "date_payment": dt.datetime(2025, 2, 1), "status": "Completed"}])
    res, viol = changes.append_batch(spark, target, good, "b1", t)
    assert tuple(res.first()) == (10, 1, True, 11) and viol.count() == 0
    again, _ = changes.append_batch(spark, target, good, "b1", t)
    assert tuple(again.first()) == (10, 1, True, 11) and target.read().count() == 11
    bad = frame(spark, "payment", [{"payment_id": 12, "client_phone": "Z"},
                                   {"payment_id": 11, "discount_id": 99}])
    res, viol = changes.append_batch(spark, target, bad, "b2", t)
    assert tuple(res.first()) == (11, 2, False, 11) and target.read().count() == 11
    assert {r.rule for r in viol.collect()} == {"orphan", "existing_key"}
    kept = SnapshotStore(spark, f"{scratch}/append/payment_violations").read("b2")
    assert sorted(kept.collect()) == sorted(viol.collect())


def test_insert_rows_fills_defaults_and_numbers_rows(spark, t, scratch):
    target = SegmentedTable(spark, f"{scratch}/insert", "schedule_client", schema.struct_type("schedule_client"))
    target.append(t.schedule_client, "initial")
    new = spark.createDataFrame([(2, "C"), (1, "E")], "schedule_id long, client_phone string")
    res, viol = changes.insert_rows(spark, target, new, "schedule_client", t, "b1",
                                    order=["schedule_id", "client_phone"])
    assert tuple(res.first()) == (7, 2, True, 9) and viol.count() == 0
    added = {r.slot_id: (r.schedule_id, r.client_phone, r.status)
             for r in target.read().where(F.col("slot_id") > 7).collect()}
    assert added == {8: (1, "E", "Pending"), 9: (2, "C", "Pending")}


def test_delete_jobs_publish_new_snapshots(spark, data_dir, scratch):
    from fitledger import jobs
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/deletes"
    deleted = {r.slot_id for r in jobs.delete_cascade(spark, root, out).collect()}
    store = SnapshotStore(spark, out)
    raw = spark.read.parquet(f"{root}/schedule_client.parquet")
    kept = store.read("schedule_client")
    assert kept.count() + raw.where(F.col("slot_id").isin(list(deleted) or [-1])).count() == raw.count()
    assert kept.where(F.col("slot_id").isin(list(deleted) or [-1])).count() == 0
    changed = jobs.delete_set_null(spark, root, out).collect()
    gone = {r.previous_trainer_id for r in changed}
    assert store.read("client").where(F.col("trainer_id").isin(list(gone) or [-1])).count() == 0
    removable = {r.trainer_id for r in quality.removable_trainers(Tables(spark, root)).collect()}
    assert store.read("trainer").count() == spark.read.parquet(f"{root}/trainer.parquet").count() - len(removable)


def test_ingest_reasons_first_failure_wins_and_parents_first(spark, scratch):
    from fitledger.plans import ingest

    t = golden(spark)
    # Made-up faults: client A delivered twice with different ages (a key clash), a
    # client row without a key, a client without the required age, a payment copy.
    client = t.client.unionByName(frame(spark, "client", [
        {"phone": "A", "trainer_id": 1, "country_name": "Norway", "age": 41},
        {"phone": None, "age": 20}, {"phone": "F", "country_name": "Norway"}]))
    payment = t.payment.unionByName(t.payment.where(F.col("payment_id") == 4))
    folder = f"{scratch}/ingest-src"
    for name in schema.TABLE_ORDER:
        frames = {"client": client, "payment": payment}
        (frames.get(name, t[name])).write.parquet(f"{folder}/{name}.parquet")
    out = f"{scratch}/ingest-out"
    stats = {r.table_name: tuple(r)[1:] for r in ingest.ingest(spark, folder, out).collect()}
    cur = ingest.Curated(spark, out)
    reasons = {(r.phone, r.reason) for r in cur.quarantined("client").collect()}
    assert reasons == {("A", "duplicate_key"), (None, "null_key"), ("F", "null_required")}
    assert stats["client"] == (8, 4, 4)
    # A's payments, packages and bookings now point at no accepted client.
    orphan_pay = {r.payment_id for r in cur.quarantined("payment").collect()}
    assert orphan_pay == {1, 2, 3}
    assert stats["payment"] == (11, 7, 3)
    assert {r.package_id for r in cur.quarantined("prepaid_package").collect()} == {1}


def test_ingest_shuffles_whole_rows_once(spark, request):
    from fitledger.plans import ingest

    # Small tables would be broadcast, large ones are not.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    request.addfinalizer(lambda before=spark.conf.get(limit): spark.conf.set(limit, before))
    spark.conf.set(limit, -1)

    def widths(node):
        """The number of columns in each shuffle of a plan."""
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        own = [node.output().size()] if node.nodeName() == "Exchange" else []
        return own + [w for i in range(node.children().size()) for w in widths(node.children().apply(i))]

    t = golden(spark)
    for table in ("payment", "training_session"):
        parents = {fk.parent: t[fk.parent] for fk in schema.FOREIGN_KEYS if fk.child == table}
        plan = ingest.classify(t[table], table, parents)._jdf.queryExecution().executedPlan()
        # One shuffle for the rows with a key, one for those without.
        assert sum(w >= len(schema.COLUMNS[table]) for w in widths(plan)) == 2
