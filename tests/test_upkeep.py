"""Erasing clients and repairing references: what is published, and that a second run changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import tables, ts
from fitledger.plans import upkeep
from fitledger.sources.snapshots import SnapshotStore, TableSet
from fitledger.sources.tables import Tables

NAMED = ("client", "review", "progress", "schedule_client", "prepaid_package", "payment")


def after(t: Tables, out: TableSet) -> Tables:
    """The tables as a reader of `out` sees them."""
    new = Tables(t.spark, out.folder())
    return t.replace(**{name: new[name] for name in NAMED if name != "country"})


def test_inactive_clients_leave_no_phone_in_any_spacing(spark, scratch):
    old, late = "2024-05-01 10:00", "2025-07-01 00:00"
    t = tables(
        spark, client=[{"phone": "+47 1"}, {"phone": "+471"}, {"phone": "+472"}, {"phone": "+473"}, {"phone": "+474"}],
        review=[{"client_phone": "+47 1", "created_at": ts(old)}, {"client_phone": "+473"}],
        progress=[{"progress_id": 1, "client_phone": "+472", "date_progress": ts(late)}, {"progress_id": 2, "client_phone": "+4 71"}],
        payment=[{"payment_id": 1, "client_phone": "+472", "date_payment": ts(old)}] + 2 * [{"payment_id": 2, "client_phone": " +471　", "date_payment": ts(old)}],
        schedule_trainer=[{"schedule_id": 1, "trainer_id": 1, "day": dt.date(2025, 8, 1), "start_at": ts(late), "finish_at": ts(late)}],
        schedule_client=[{"slot_id": 1, "schedule_id": 1, "client_phone": "+474", "status": "Cancelled"}, {"slot_id": 2, "client_phone": "+471"}],
        prepaid_package=[{"package_id": 1, "client_phone": "+474", "valid": dt.date(2024, 1, 1)}, {"package_id": 2, "client_phone": "gone", "valid": dt.date(2024, 1, 1)}])
    out = TableSet(spark, f"{scratch}/erase")
    # +471 has only old traces; +472 and +474 have recent ones, +473 has none with a date.
    assert {tuple(r) for r in upkeep.erase_clients(t, out).collect()} == {
        ("client", 2, 0), ("review", 1, 0), ("progress", 1, 0), ("schedule_client", 0, 1), ("prepaid_package", 0, 0), ("payment", 0, 2)}
    new = after(t, out)
    assert {r.phone for r in new.client.collect()} == {"+472", "+473", "+474"}
    assert [r.client_phone for r in new.payment.orderBy("payment_id").collect()] == ["+472", None, None]
    assert sum(r.rows_deleted + r.rows_unlinked for r in upkeep.erase_clients(new, TableSet(spark, f"{scratch}/erase-again")).collect()) == 0


def test_a_stop_between_two_writes_shows_the_old_tables(spark, scratch, monkeypatch):
    out = TableSet(spark, f"{scratch}/together")
    assert out.folder() is None
    one, two = spark.range(1), spark.range(2)
    out.write({"a": one, "b": one})
    before = out.folder()
    broken = two.selectExpr("assert_true(id > 5) as x")
    with pytest.raises(Exception, match="ASSERT|assert|is not true"):
        out.write({"a": two, "b": broken})
    assert out.folder() == before and spark.read.parquet(f"{before}/a.parquet").count() == 1
    monkeypatch.setattr(SnapshotStore, "write", lambda *_: 1 / 0)  # all tables written, the pointer not
    with pytest.raises(ZeroDivisionError):
        out.write({"a": two, "b": two})
    monkeypatch.undo()
    assert out.folder() == before
    out.write({"a": two, "b": two})
    assert {spark.read.parquet(f"{out.folder()}/{x}.parquet").count() for x in "ab"} == {2}


def test_only_clear_references_are_repaired(spark, scratch):
    t = tables(
        spark, country=[{"country_name": "Norway"}, {"country_name": "New Land"}, {"country_name": "NewLand"}],
        client=[{"phone": "+471", "country_name": "norway "}, {"phone": "+472", "country_name": "newland"}, {"phone": "+473", "country_name": "NewLand"}],
        review=[{"client_phone": "+47 1"}], payment=2 * [{"payment_id": 5, "client_phone": " +472"}] + [{"payment_id": 6, "client_phone": "+479"}],
        schedule_client=[{"slot_id": 1, "client_phone": None}, {"slot_id": 2, "client_phone": "+473"}])
    out = TableSet(spark, f"{scratch}/repair")
    assert {tuple(r) for r in upkeep.repair_references(t, out).collect()} == {
        ("client", "+471", "country_name", "norway ", "Norway"), ("review", "+47 1", "client_phone", "+47 1", "+471"),
        ("payment", "5", "client_phone", " +472", "+472")}
    new = after(t, out)
    assert sorted(r.country_name for r in new.client.collect()) == ["NewLand", "Norway", "newland"]
    assert sorted(r.client_phone for r in new.payment.collect()) == ["+472", "+472", "+479"]
    assert upkeep.repair_references(new, TableSet(spark, f"{scratch}/repair-again")).count() == 0
