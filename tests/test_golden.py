"""Worked examples for the six business reports, including row order.

The inputs are a small made-up business: five clients A..E, five packages,
ten payments and seven sessions chosen to hit half-cent rounding, missing
discounts, NULL prices, zero-session packages, ties and NULL dates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from frames import golden, ts
from fitledger.plans import payments


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payment_amounts_round_each_amount_separately(t):
    got = {r.payment_id: (r.gross_amount, r.discount_amount, r.net_amount)
           for r in payments.payment_amounts(t).collect()}
    assert got[1] == (D("100.10"), D("5.01"), D("95.10"))
    assert got[8] == (None, None, None)
    assert 3 not in got and 6 not in got and 10 not in got


def test_discount_impact(t):
    assert rows(payments.discount_impact(t)) == [(D("1000.20"), D("125.01"), D("875.20"), D("12.50"))]


def test_discount_impact_without_payments_is_one_null_row(spark, t):
    empty = t.replace(payment=t.payment.limit(0))
    assert rows(payments.discount_impact(empty)) == [(None, None, None, None)]


def test_revenue_by_country(t):
    assert rows(payments.revenue_by_country(t)) == [
        ("Denmark", 1, 1, None, None),
        ("Norway", 2, 3, D("345.20"), D("172.60")),
        ("Sweden", 1, 1, D("240.00"), D("240.00")),
        (None, 1, 1, D("90.00"), D("90.00")),
    ]


def test_payment_history(t):
    got = [(r.client_phone, r.date_payment, r.package_id, r.status, r.prev_payment_date,
            r.days_since_prev_payment, r.prev_package_id)
           for r in payments.payment_history(t).collect()]
    h = dt.timedelta
    assert got == [
        ("A", ts("2025-01-01 10:00"), 1, "Completed", None, None, None),
        ("A", ts("2025-01-03 16:00"), 1, "Completed", ts("2025-01-01 10:00"), h(days=2, hours=6), 1),
        ("A", ts("2025-01-03 16:00"), 1, "Failed", ts("2025-01-03 16:00"), h(0), 1),
        ("B", ts("2025-01-05 00:00"), 2, "Completed", None, None, None),
        ("B", ts("2025-01-10 00:00"), None, "Completed", ts("2025-01-05 00:00"), h(days=5), 2),
        ("C", ts("2025-01-06 00:00"), 3, "Completed", None, None, None),
        ("C", None, 3, "Pending", ts("2025-01-06 00:00"), None, 3),
        ("D", ts("2025-01-07 00:00"), 4, "Completed", None, None, None),
        ("E", ts("2025-01-08 00:00"), 5, "Completed", None, None, None),
        (None, ts("2025-01-09 00:00"), 2, "Completed", None, None, None),
    ]
