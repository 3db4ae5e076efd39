"""Key, uniqueness, required-column and reference checks on DataFrames.

Each check returns the offending rows; an empty result means the rule holds.
All of them are single aggregations or anti joins, so they scale with the
data: duplicate detection is a partial-then-final aggregation on the key, and
orphan detection is an anti join (adaptive execution splits a skewed key's
partition).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(col: Column) -> Column:
    """A key as text: integers in plain decimal digits, text unchanged."""
    return col.cast("string")


def duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """key_value, n_rows for every key value that is NULL or held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))
            .select(as_text(F.col(key)).alias("key_value"), "n_rows"))


def repeated_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """cols..., n_rows for combinations held by two or more rows; NULLs never conflict."""
    return (df.dropna(subset=list(cols)).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def null_required(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Distinct key_value, column_name for every required column that is NULL on a row.

    One scan: each row yields the names of its NULL required columns.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(as_text(F.col(key)).alias("key_value"), F.explode(names).alias("column_name"))
            .where(F.col("column_name").isNotNull()).distinct())


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL `column` matches no `parent_key` value (exact match)."""
    keys = parent.select(F.col(parent_key).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def references(child: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """child_key, fk_column, target, value for every non-NULL reference, from one scan of `child`.

    `columns` maps each referring column to the name of its target.
    """
    refs = F.array(*[F.struct(F.lit(c).alias("fk_column"), F.lit(target).alias("target"), as_text(F.col(c)).alias("value"))
                     for c, target in columns.items()])
    return child.select(as_text(F.col(key)).alias("child_key"), F.inline(refs)).where(F.col("value").isNotNull())


def dangling(refs: DataFrame, keys: DataFrame, parts: Mapping[str, int]) -> DataFrame:
    """The rows of `refs` whose (target, value) is not in `keys`, by one join for all targets.

    References to one value are dealt over `parts[target]` tasks, since a value may hold much of
    a table; the target's keys are repeated once per part.
    """
    n = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("target"))
    dealt = refs.withColumn("part", F.pmod(F.xxhash64("child_key"), n).cast("int"))
    copies = keys.withColumn("part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.join(copies, ["target", "value", "part"], "left_anti").drop("part")


def _typed(df: DataFrame, column: str) -> tuple[Column, Column]:
    """A key as (number, text), of which one is NULL: integers are compared as such."""
    number = isinstance(df.schema[column].dataType, T.IntegralType)
    return (F.col(column).cast("bigint") if number else F.lit(None).cast("bigint"),
            F.lit(None).cast("string") if number else F.col(column).cast("string"))


def claims(df: DataFrame, table: str, key: str, required: Sequence[str] = (), unique: Sequence[Sequence[str]] = (),
           refs: Mapping[str, tuple[str, int]] | None = None) -> DataFrame:
    """space, role, number, text: all that the rows of `df` state about keys, from one scan.

    In role 0 a row claims its own key, each combination that must be unique, and itself for each
    required column that is NULL.  Each key that it refers to is a claim in the space of the target
    table; `refs` maps a column to that table and to the role of such references, from 1 on.
    """
    def claim(space: str, role: int, number: Column, text: Column) -> Column:
        return F.struct(F.lit(space).alias("space"), F.lit(role).alias("role"), number.alias("number"), text.alias("text"))

    out = [claim(table, 0, *_typed(df, key))]
    out += [F.when(F.col(c).isNull(), claim(f"{table}.{c} is null", 0, *_typed(df, key))) for c in required]
    for cols in unique:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        out.append(F.when(complete, claim(f"{table}.{','.join(cols)}", 0, F.lit(None).cast("bigint"), F.to_json(F.struct(*cols)))))
    out += [F.when(F.col(c).isNotNull(), claim(target, role, *_typed(df, c))) for c, (target, role) in (refs or {}).items()]
    return df.select(F.inline(F.array(*out))).where(F.col("space").isNotNull())


def met_claims(stated: DataFrame, roles: int) -> DataFrame:
    """space, role, number, text of the claims that break a rule; role 0 is a broken key or required column.

    Claims are counted before they meet, so a value that much of a table refers to is one row by
    then.  A reference is listed once for each missing value.
    """
    counts = [F.count(F.when(F.col("role") == i, 1)).alias(f"n{i}") for i in range(roles + 1)]
    met = stated.groupBy("space", "number", "text").agg(*counts)
    own = F.when(F.col("space").endswith(" is null"), True).otherwise(
        (F.col("n0") > 1) | ((F.col("n0") > 0) & F.col("number").isNull() & F.col("text").isNull()))
    broken = [F.when(own, 0)] + [F.when((F.col("n0") == 0) & (F.col(f"n{i}") > 0), i) for i in range(1, roles + 1)]
    return met.select("space", F.explode(F.array_compact(F.array(*broken))).alias("role"), "number", "text")


def referring(df: DataFrame, key: str, refs: Mapping[str, tuple[str, int]]) -> DataFrame:
    """space, role, number, text of each reference of `df`, and the row's own key as by_number, by_text."""
    found = [F.when(F.col(c).isNotNull(), F.struct(F.lit(space).alias("space"), F.lit(role).alias("role"), *[
        x.alias(n) for x, n in zip(_typed(df, c), ("number", "text"), strict=True)])) for c, (space, role) in refs.items()]
    by = [x.alias(n) for x, n in zip(_typed(df, key), ("by_number", "by_text"), strict=True)]
    return df.select(*by, F.inline(F.array(*found))).where(F.col("space").isNotNull())


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each defaulted column the batch omits; a column that is present keeps its NULLs."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
