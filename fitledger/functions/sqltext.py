"""Text snippets for the DuckDB reference SQL that sits beside each report.

DuckDB divides decimals in floating point, which misrounds half cents, so the
reference SQL rounds quotients in integer arithmetic instead.
"""

from __future__ import annotations


def half_up_div(p: str, q: str) -> str:
    """SQL for round(p / q) half away from zero, p and q integer-valued expressions."""
    return (f"((CASE WHEN (({p}) < 0) <> (({q}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs(({p})::HUGEINT) + abs(({q})::HUGEINT)) // (2 * abs(({q})::HUGEINT))))")


def round_ratio(num: str, den: str, num_scale: int = 2, den_scale: int = 0,
                out: str = "DECIMAL(38,2)", places: int = 2, times: int = 1) -> str:
    """SQL for round(num * times / den, places) exactly, for decimals of the given scales."""
    p = f"({num}) * {10 ** num_scale}::HUGEINT * {times * 10 ** (places + den_scale)}::HUGEINT"
    q = f"({den}) * {10 ** den_scale}::HUGEINT * {10 ** num_scale}::HUGEINT"
    return f"({half_up_div(p, q)} * {10.0 ** -places!r})::{out}"
