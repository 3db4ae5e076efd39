"""Exact decimal money arithmetic.

Money is never converted to floating point: every amount is computed from
the package price and the discount percentage in decimal arithmetic and
rounded once, half away from zero (Spark's `round` on decimals).  Gross,
discount and net are each rounded separately, so net is never derived by
subtraction: 100.10 at 5% gives 5.01 off and 95.10 net.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)
PERCENT = T.DecimalType(9, 2)
_EXACT = T.DecimalType(38, 2)


def _hundred() -> Column:
    return F.lit(Decimal(100))  # decimal(3,0): keeps products narrow and exact


def discount_pct(value: Column) -> Column:
    """The discount percentage, 0 when there is no (known) discount."""
    return F.coalesce(value, F.lit(Decimal("0.00")))


def gross_amount(price: Column) -> Column:
    """The package price rounded to cents."""
    return F.round(price, 2).cast(AMOUNT)


def discount_amount(price: Column, pct: Column) -> Column:
    """price * pct / 100, rounded once to cents."""
    return F.round(price * pct / _hundred(), 2).cast(AMOUNT)


def net_amount(price: Column, pct: Column) -> Column:
    """price * (100 - pct) / 100, rounded once to cents (never gross minus discount)."""
    return F.round(price * (_hundred() - pct) / _hundred(), 2).cast(AMOUNT)


def rounded_ratio(num: Column, den: Column, out: T.DecimalType = TOTAL, scale: int = 2) -> Column:
    """num / den rounded once, half away from zero; NULL when den is 0 or NULL.  `den` is not negative.

    A decimal quotient is cut after some digits, so rounding it would round twice.  Here the last
    digit follows from the exact remainder.
    """
    twice = F.nullif(den.cast(_EXACT) * 2, F.lit(0)).cast(_EXACT)
    shifted = (F.abs(num.cast(_EXACT)) * (2 * 10 ** scale) + den.cast(_EXACT)).cast(_EXACT)
    steps = ((shifted - shifted % twice) / twice).cast("decimal(38,0)")
    return (F.when(num < 0, -steps).otherwise(steps) * F.lit(Decimal(1).scaleb(-scale))).cast(out)


def percent(part: Column, whole: Column, out: T.DecimalType = PERCENT) -> Column:
    """round(part * 100 / whole, 2), half away from zero; NULL when whole is 0."""
    return rounded_ratio(part * _hundred(), whole, out)


def exact_mean(col: Column, out: T.DecimalType, scale: int = 2) -> Column:
    """Mean of the non-NULL values rounded once to `scale` places.

    `avg` on decimals keeps only four extra digits before the final rounding,
    which can round twice.
    """
    return rounded_ratio(F.sum(col), F.count(col), out, scale)
