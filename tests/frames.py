"""Building small typed input tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from fitledger import schema
from fitledger.sources.tables import Tables


def nullable(table: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True)
                         for f in schema.struct_type(table).fields])


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame in `table`'s declared columns; columns a row omits are NULL."""
    cols = [c for c, _ in schema.COLUMNS[table]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], nullable(table))


def tables(spark, **rows: list[dict]) -> Tables:
    """A Tables mapping over all twelve tables, empty unless rows are given."""
    return Tables.of(spark, {t: frame(spark, t, rows.get(t, [])) for t in schema.TABLE_ORDER})


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def golden(spark):
    """The worked-example business: clients A..E, five packages, ten payments, seven sessions."""
    day = dt.date.fromisoformat
    return tables(
        spark,
        country=[{"country_name": n, "phone_code": c} for n, c in
                 [("Norway", "+47"), ("Sweden", "+46"), ("Denmark", "+45"), ("Germany", "+49"),
                  ("Poland", "+48")]],
        trainer=[{"trainer_id": 1}, {"trainer_id": 2}],
        discount=[
            {"discount_id": 1, "discount_type": "Welcome Bonus", "discount_value": D("10")},
            {"discount_id": 2, "discount_type": "Seasonal Offer", "discount_value": D("15")},
            {"discount_id": 3, "discount_type": "Black Friday", "discount_value": D("25"),
             "valid_from": day("2025-11-29"), "valid_to": day("2025-12-01")},
            {"discount_id": 4, "discount_type": "Old Client", "discount_value": D("20")},
            {"discount_id": 5, "discount_type": "Referral", "discount_value": D("5")},
        ],
        client=[{"phone": "A", "trainer_id": 1, "country_name": "Norway", "age": 30},
                {"phone": "B", "trainer_id": 1, "country_name": "Norway", "age": 30},
                {"phone": "C", "trainer_id": 2, "country_name": "Sweden", "age": 30},
                {"phone": "D", "age": 30},
                {"phone": "E", "trainer_id": 1, "country_name": "Denmark", "age": 30}],
        prepaid_package=[
            {"package_id": 1, "client_phone": "A", "number_sessions": 4, "price_package": D("100.10")},
            {"package_id": 2, "client_phone": "B", "number_sessions": 10, "price_package": D("200.00")},
            {"package_id": 3, "client_phone": "C", "number_sessions": 0, "price_package": D("300.00")},
            {"package_id": 4, "client_phone": "D", "number_sessions": 3, "price_package": D("100.00")},
            {"package_id": 5, "client_phone": "E", "number_sessions": 5, "price_package": None},
        ],
        payment=[
            {"payment_id": i, "client_phone": ph, "package_id": pk, "discount_id": di,
             "date_payment": ts(dp), "status": stt}
            for i, ph, pk, di, dp, stt in [
                (1, "A", 1, 5, "2025-01-01 10:00", "Completed"),
                (2, "A", 1, None, "2025-01-03 16:00", "Completed"),
                (3, "A", 1, 1, "2025-01-03 16:00", "Failed"),
                (4, "B", 2, 3, "2025-01-05 00:00", "Completed"),
                (5, "C", 3, 4, "2025-01-06 00:00", "Completed"),
                (6, "C", 3, None, None, "Pending"),
                (7, "D", 4, 1, "2025-01-07 00:00", "Completed"),
                (8, "E", 5, 2, "2025-01-08 00:00", "Completed"),
                (9, None, 2, None, "2025-01-09 00:00", "Completed"),
                (10, "B", None, None, "2025-01-10 00:00", "Completed"),
            ]],
        schedule_trainer=[
            {"schedule_id": i, "trainer_id": 1, "day": day(d), "location": loc,
             "start_at": ts(d + " 10:00"), "finish_at": ts(d + " 11:00"), "is_available": True}
            for i, d, loc in [(1, "2025-02-01", "Gym A"), (2, "2025-02-03", "Home Visit"),
                              (3, "2025-02-10", "Outdoor Park"), (4, "2025-03-01", "Home Gym"),
                              (5, "2025-03-02", None), (6, "2025-03-05", "Gym B")]],
        schedule_client=[{"slot_id": s, "schedule_id": sc, "client_phone": ph}
                         for s, sc, ph in [(1, 1, "A"), (2, 2, "A"), (3, 2, "A"), (4, 3, "B"),
                                           (5, 4, "C"), (6, 5, "D"), (7, 6, "B")]],
        training_session=[
            {"session_id": i, "slot_id": sl, "schedule_id": sc, "package_id": pk,
             "duration": None if du is None else D(du), "type_session": ty, "status": st}
            for i, sl, sc, pk, du, ty, st in [
                (1, 1, 1, 1, "60", "Strength", "Completed"), (2, 2, 2, 1, "45", "Strength", "Cancelled"),
                (3, 3, 2, 1, "30", "Yoga", "Planned"), (4, 4, 3, 2, "50", "Strength", "Completed"),
                (5, 5, 4, 3, "90", "Cardio", "Completed"), (6, 6, 5, 4, None, "Yoga", "Planned"),
                (7, None, 1, 2, "40", "Pilates", "Planned")]],
    )
