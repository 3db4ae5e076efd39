"""Data-quality jobs over the twelve tables, driven by the declared rules in
`fitledger.schema`: key, unique, required-column and reference checks, a
one-row-per-rule integrity report, and deletes that honour the declared
delete behaviour (restrict, cascade, set NULL) by writing new snapshots.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger import schema
from fitledger.operators import integrity as ops
from fitledger.sources.snapshots import SnapshotStore
from fitledger.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(t: Tables) -> DataFrame:
    """table_name, key_value, n_rows for every NULL or repeated declared key value."""
    return _union([
        ops.duplicate_or_null_keys(t[table], key).select(F.lit(table).alias("table_name"), "*")
        for table, key in schema.PRIMARY_KEYS.items()
    ])


def _unique_name(table: str, cols: tuple[str, ...]) -> str:
    return f"{table}.{','.join(cols)}"


def check_unique(t: Tables) -> DataFrame:
    """Repeated value combinations of the secondary UNIQUE constraints (NULLs never conflict)."""
    out_cols = ["phone_code", "trainer_id", "title", "date_news"]
    frames = []
    for table, cols in schema.UNIQUES:
        rep = ops.repeated_combinations(t[table], cols)
        fill = {c: F.lit(None).cast(schema.column_type(tbl, c))
                for tbl, cs in schema.UNIQUES for c in cs if c not in cols}
        frames.append(rep.withColumns(fill).select(
            F.lit(_unique_name(table, cols)).alias("constraint_name"), *out_cols, "n_rows"))
    return _union(frames)


def check_not_null(t: Tables) -> DataFrame:
    """table_name, key_value, column_name for each NULL in a required column."""
    by_table: dict[str, list[str]] = {}
    for table, col in schema.NOT_NULLS:
        by_table.setdefault(table, []).append(col)
    return _union([
        ops.null_required(t[table], schema.PRIMARY_KEYS[table], cols)
        .select(F.lit(table).alias("table_name"), "key_value", "column_name")
        for table, cols in by_table.items()
    ])


#: Tasks over which references to one key are dealt.  A phone, country or discount may hold much of
#: a table; a booking has about one session.
_PARTS = {fk.parent: 1 if fk.parent == "schedule_client" else 8 for fk in schema.FOREIGN_KEYS}


def check_foreign_key(t: Tables) -> DataFrame:
    """child_table, child_key, fk_column, bad_value for each distinct orphan reference.

    Each table is read once for all its references and once for its key.
    """
    targets: dict[str, dict[str, str]] = {}
    for fk in schema.FOREIGN_KEYS:
        targets.setdefault(fk.child, {})[fk.column] = fk.parent
    refs = _union([ops.references(t[child], schema.PRIMARY_KEYS[child], columns).select(F.lit(child).alias("child_table"), "*")
                   for child, columns in targets.items()])
    keys = _union([t[parent].select(F.lit(parent).alias("target"), ops.as_text(F.col(key)).alias("value"))
                   for parent, key in sorted({(fk.parent, fk.parent_key) for fk in schema.FOREIGN_KEYS})])
    return (ops.dangling(refs, keys, _PARTS)
            .select("child_table", "child_key", "fk_column", F.col("value").alias("bad_value")).distinct())


def rules() -> list[tuple[str, str, str]]:
    """(rule, table_name, constraint_name) of all declared rules."""
    out = [("primary_key", tbl, f"{tbl}.{key}") for tbl, key in schema.PRIMARY_KEYS.items()]
    out += [("unique", tbl, _unique_name(tbl, cols)) for tbl, cols in schema.UNIQUES]
    out += [("not_null", tbl, f"{tbl}.{col}") for tbl, col in schema.NOT_NULLS]
    out += [("foreign_key", fk.child, f"{fk.child}.{fk.column}") for fk in schema.FOREIGN_KEYS]
    return out


def integrity_report(t: Tables) -> DataFrame:
    """One row per declared rule with its number of violations (0 when clean).

    Each table is read once for all its rules.  Rows with a reference to a missing key are counted
    in a second pass over the referring columns, which keeps only the few that match.
    """
    refs: dict[str, dict[str, tuple[str, int]]] = {}
    names: list[tuple[str, int, str, str]] = [(tbl, 0, "primary_key", f"{tbl}.{key}") for tbl, key in schema.PRIMARY_KEYS.items()]
    names += [(_unique_name(tbl, cols), 0, "unique", _unique_name(tbl, cols)) for tbl, cols in schema.UNIQUES]
    names += [(f"{tbl}.{col} is null", 0, "not_null", f"{tbl}.{col}") for tbl, col in schema.NOT_NULLS]
    for fk in schema.FOREIGN_KEYS:
        role = 1 + sum(space == fk.parent for space, n, *_ in names if n > 0)
        refs.setdefault(fk.child, {})[fk.column] = (fk.parent, role)
        names.append((fk.parent, role, "foreign_key", f"{fk.child}.{fk.column}"))
    stated = _union([
        ops.claims(t[table], table, key, [c for tbl, c in schema.NOT_NULLS if tbl == table],
                   [cols for tbl, cols in schema.UNIQUES if tbl == table], refs.get(table))
        for table, key in schema.PRIMARY_KEYS.items()])
    broken = ops.met_claims(stated, max(role for _, role, *_ in names))
    # A key is a number or a text, so the other of both can be any value.
    keys = [F.col("space"), F.col("role"), F.coalesce("number", F.lit(0)).alias("number"), F.coalesce("text", F.lit("")).alias("text")]
    rows = _union([ops.referring(t[table], schema.PRIMARY_KEYS[table], columns) for table, columns in refs.items()])
    missing = broken.where("role > 0").select(*keys)
    orphans = rows.select(*keys, "by_number", "by_text").join(missing, ["space", "role", "number", "text"]).distinct()
    counted = _union([broken.where("role = 0").select("space", "role"), orphans.select("space", "role")]).groupBy("space", "role").count()
    called = t.spark.createDataFrame(names, "space string, role int, rule string, constraint_name string")
    found = counted.join(called, ["space", "role"]).select("rule", "constraint_name", F.col("count").alias("n"))
    catalog = t.spark.createDataFrame(rules(), "rule string, table_name string, constraint_name string")
    return (catalog.join(found, ["rule", "constraint_name"], "left")
            .select("rule", "table_name", "constraint_name",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_violations")))


# Deletes ---------------------------------------------------------------------

def future_closed_slots(t: Tables, cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """A delete request: schedule_id of slots on or after `cutoff` that are not available."""
    return (t.schedule_trainer.where((F.col("day") >= F.lit(cutoff)) & ~F.col("is_available"))
            .select("schedule_id"))


def delete_blockers(t: Tables, request: DataFrame) -> DataFrame:
    """Sessions that block deleting the requested slots, directly or through a cascaded booking."""
    req = request.select("schedule_id").distinct()
    s = t.training_session.select("session_id", "slot_id", "schedule_id")
    direct = s.join(req, "schedule_id", "left_semi").select("session_id", F.lit("schedule_id").alias("via"))
    cascaded = t.schedule_client.join(req, "schedule_id", "left_semi").select("slot_id")
    through = s.join(cascaded, "slot_id", "left_semi").select("session_id", F.lit("slot_id").alias("via"))
    return (direct.unionByName(through).distinct()
            .select(F.lit("training_session").alias("child_table"), "session_id", "via"))


def delete_cascade(t: Tables, request: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the requested slots no session blocks, cascading to their bookings.

    Returns (deleted bookings, new schedule_trainer, new schedule_client).
    """
    req = request.select("schedule_id").distinct()
    s = t.training_session.select("session_id", "slot_id", "schedule_id")
    blocked_direct = s.join(req, "schedule_id", "left_semi").select("schedule_id")
    blocked_via = (t.schedule_client.select("slot_id", "schedule_id").join(req, "schedule_id", "left_semi")
                   .join(s.select("slot_id"), "slot_id", "left_semi").select("schedule_id"))
    d = req.join(blocked_direct.unionByName(blocked_via), "schedule_id", "left_anti")
    deleted = (t.schedule_client.join(d, "schedule_id", "left_semi")
               .select("slot_id", "schedule_id").dropDuplicates(["slot_id"]))
    new_slots = t.schedule_trainer.join(d, "schedule_id", "left_anti").select(*t.schedule_trainer.columns)
    new_bookings = t.schedule_client.join(d, "schedule_id", "left_anti").select(*t.schedule_client.columns)
    return deleted, new_slots, new_bookings


def removable_trainers(t: Tables) -> DataFrame:
    """Trainers with no posts and no schedule slots: deleting them is not blocked."""
    used = (t.news.select("trainer_id").unionByName(t.schedule_trainer.select("trainer_id"))
            .where(F.col("trainer_id").isNotNull()))
    return t.trainer.select("trainer_id").join(used, "trainer_id", "left_anti")


def delete_set_null(t: Tables, request: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the requested trainers and unassign their clients.

    Returns (changed (phone, previous_trainer_id), new trainer, new client).
    """
    d = request.select("trainer_id").distinct().withColumn("__gone", F.lit(True))
    c = t.client.join(d, "trainer_id", "left")
    changed = (c.where(F.col("__gone")).select("phone", F.col("trainer_id").alias("previous_trainer_id"))
               .distinct())
    new_client = c.withColumn("trainer_id", F.when(F.col("__gone"), F.lit(None).cast("bigint"))
                              .otherwise(F.col("trainer_id"))).select(*t.client.columns)
    new_trainer = t.trainer.join(d, "trainer_id", "left_anti")
    return changed, new_trainer, new_client


def publish(store: SnapshotStore, **tables: DataFrame) -> dict[str, str]:
    """Write each frame as the next snapshot of its table; returns the new paths."""
    return {name: store.write(df, name) for name, df in tables.items()}


# Reference SQL (DuckDB), generated from the same declared rules.
def _pk_sql() -> str:
    parts = [f"SELECT '{tbl}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS n_rows "
             f"FROM {tbl} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
             for tbl, key in schema.PRIMARY_KEYS.items()]
    return "\nUNION ALL ".join(parts)


def _unique_sql() -> str:
    return (
        "SELECT 'country.phone_code' AS constraint_name, phone_code, NULL::BIGINT AS trainer_id, "
        "NULL::VARCHAR AS title, NULL::TIMESTAMP AS date_news, count(*) AS n_rows FROM country "
        "WHERE phone_code IS NOT NULL GROUP BY phone_code HAVING count(*) > 1\nUNION ALL "
        "SELECT 'news.trainer_id,title,date_news', NULL, trainer_id, title, date_news, count(*) FROM news "
        "WHERE trainer_id IS NOT NULL AND title IS NOT NULL AND date_news IS NOT NULL "
        "GROUP BY trainer_id, title, date_news HAVING count(*) > 1")


def _not_null_sql() -> str:
    parts = [f"SELECT DISTINCT '{tbl}' AS table_name, {schema.PRIMARY_KEYS[tbl]}::VARCHAR AS key_value, "
             f"'{col}' AS column_name FROM {tbl} WHERE {col} IS NULL" for tbl, col in schema.NOT_NULLS]
    return "\nUNION ".join(parts)


def _fk_sql() -> str:
    parts = [f"SELECT DISTINCT '{fk.child}' AS child_table, {schema.PRIMARY_KEYS[fk.child]}::VARCHAR AS child_key, "
             f"'{fk.column}' AS fk_column, {fk.column}::VARCHAR AS bad_value FROM {fk.child} "
             f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
             f"(SELECT {fk.parent_key} FROM {fk.parent} WHERE {fk.parent_key} IS NOT NULL)"
             for fk in schema.FOREIGN_KEYS]
    return "\nUNION ".join(parts)


CHECK_PRIMARY_KEY_SQL = _pk_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_FOREIGN_KEY_SQL = _fk_sql()


def _report_sql() -> str:
    cat = ", ".join(f"('{r}', '{tb}', '{c}')" for r, tb, c in rules())
    return f"""
WITH catalog(rule, table_name, constraint_name) AS (VALUES {cat}),
found AS (
  SELECT 'primary_key' AS rule, table_name || '.' || CASE table_name {' '.join(
        f"WHEN '{tb}' THEN '{k}'" for tb, k in schema.PRIMARY_KEYS.items())} END AS constraint_name,
         count(*) AS n FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY 1, 2
  UNION ALL SELECT 'unique', constraint_name, count(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1, 2
  UNION ALL SELECT 'not_null', table_name || '.' || column_name, count(*) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 1, 2
  UNION ALL SELECT 'foreign_key', child_table || '.' || fk_column, count(*) FROM ({CHECK_FOREIGN_KEY_SQL}) GROUP BY 1, 2)
SELECT c.rule, c.table_name, c.constraint_name, coalesce(f.n, 0)::BIGINT AS n_violations
FROM catalog c LEFT JOIN found f USING (rule, constraint_name)
"""


INTEGRITY_REPORT_SQL = _report_sql()

_REQUEST = "(SELECT schedule_id FROM schedule_trainer WHERE day >= DATE '2026-01-01' AND NOT is_available)"

DELETE_BLOCKERS_SQL = f"""
SELECT DISTINCT 'training_session' AS child_table, session_id, via FROM (
  SELECT session_id, 'schedule_id' AS via FROM training_session WHERE schedule_id IN {_REQUEST}
  UNION ALL
  SELECT session_id, 'slot_id' FROM training_session
  WHERE slot_id IN (SELECT slot_id FROM schedule_client WHERE schedule_id IN {_REQUEST}))
"""

DELETE_CASCADE_SQL = f"""
WITH d AS (
  SELECT schedule_id FROM {_REQUEST} r
  WHERE schedule_id NOT IN (SELECT schedule_id FROM training_session WHERE schedule_id IS NOT NULL)
    AND schedule_id NOT IN (SELECT b.schedule_id FROM schedule_client b JOIN training_session s
                            ON s.slot_id = b.slot_id WHERE b.schedule_id IS NOT NULL))
SELECT DISTINCT slot_id, schedule_id FROM schedule_client WHERE schedule_id IN (SELECT schedule_id FROM d)
"""

DELETE_SET_NULL_SQL = """
WITH d AS (
  SELECT trainer_id FROM trainer
  WHERE trainer_id NOT IN (SELECT trainer_id FROM news WHERE trainer_id IS NOT NULL)
    AND trainer_id NOT IN (SELECT trainer_id FROM schedule_trainer WHERE trainer_id IS NOT NULL))
SELECT DISTINCT phone, trainer_id AS previous_trainer_id FROM client
WHERE trainer_id IN (SELECT trainer_id FROM d)
"""

CONFORM_SCHEMA_SQL = """
SELECT payment_id::BIGINT AS payment_id, client_phone::VARCHAR AS client_phone, package_id::BIGINT AS package_id,
       discount_id::BIGINT AS discount_id, date_payment::TIMESTAMP AS date_payment, method::VARCHAR AS method,
       status::VARCHAR AS status
FROM payment
"""
