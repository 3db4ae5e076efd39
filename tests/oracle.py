"""Comparing a Spark result with the DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from fitledger import schema


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per business table under `root`, bank entries included."""
    con = duckdb.connect()
    for table in (*schema.TABLE_ORDER, "money_entry"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.timedelta):
        return ("iv", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, "") if v[0] == "f" else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is not None and y is not None and x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == df.columns, (df.columns, [c[0] for c in cols])
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
    return len(got)
