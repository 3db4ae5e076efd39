"""Adding rows to a table: declared defaults, new ids, and all-or-nothing appends.

Parquet cannot enforce keys or references, so an append is validated as a
whole before anything is written.  Appended tables are kept as segments: each
accepted batch is written once as its own folder named by the batch id, and a
reader unions the complete segments.  Writing a batch that already has a
complete segment does nothing, so re-running an applied batch never appends
twice, and a failed write leaves no visible rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitledger import schema
from fitledger.operators import integrity as ops
from fitledger.operators.dense import dense_index
from fitledger.sources.snapshots import SegmentedTable, SnapshotStore
from fitledger.sources.tables import Tables, conform


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Fill the table's defaulted columns that `batch` omits; present NULLs stay NULL."""
    return ops.apply_defaults(batch, schema.DEFAULTS.get(table, {}))


def assign_ids(existing: DataFrame, new: DataFrame, id_col: str, order: list[str],
               new_col: str | None = None) -> DataFrame:
    """Give `new` rows dense ids M+1, M+2, ... following `order` (total); M = max existing id."""
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    idx = dense_index(new, order, "__k")
    return idx.withColumn(new_col or id_col, F.lit(base) + F.col("__k")).drop("__k")


def batch_violations(current: DataFrame, batch: DataFrame, refs: Tables, table: str) -> DataFrame:
    """rule, key_value, detail for every reason the batch may not be appended to `table`."""
    key = schema.PRIMARY_KEYS[table]
    text = F.col(key).cast("string")
    null_key = batch.where(F.col(key).isNull()).select(
        F.lit("null_key").alias("rule"), text.alias("key_value"), F.lit(None).cast("string").alias("detail"))
    twice = (batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > 1).select(F.lit("repeated_key").alias("rule"), text.alias("key_value"),
                                             F.col("__n").cast("string").alias("detail")))
    clash = (batch.select(key).join(current.select(key), key, "left_semi")
             .select(F.lit("existing_key").alias("rule"), text.alias("key_value"),
                     F.lit(None).cast("string").alias("detail")))
    frames = [null_key, twice, clash]
    for fk in schema.FOREIGN_KEYS:
        if fk.child != table:
            continue
        bad = ops.orphans(batch.select(key, fk.column), fk.column, refs[fk.parent], fk.parent_key)
        frames.append(bad.select(F.lit("orphan").alias("rule"), text.alias("key_value"),
                                 F.concat(F.lit(fk.column + "="), F.col(fk.column).cast("string"))
                                 .alias("detail")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def append_batch(spark: SparkSession, target: SegmentedTable, batch: DataFrame, batch_id: str,
                 refs: Tables, table: str = "payment") -> tuple[DataFrame, DataFrame]:
    """Append `batch` to `target` only if it is valid as a whole.

    Returns (result, violations): result is one row of rows_before,
    batch_rows, accepted, rows_after; violations lists what rejected it (empty
    when accepted) and is kept as a table beside the target, in
    `<target>_violations/<batch id>`.  A batch id already applied counts as
    accepted and appends nothing again.
    """
    batch = conform(batch, table)
    if target.has(batch_id):
        current = target.read(exclude=batch_id)
        violations = spark.createDataFrame([], "rule string, key_value string, detail string")
        accepted = True
    else:
        current = target.read()
        violations = batch_violations(current, batch, refs, table)
        accepted = violations.isEmpty()
        if accepted:
            target.append(batch, batch_id)
        else:
            reports = SnapshotStore(spark, f"{target.dir}_violations")
            reports.write(violations, batch_id)
            violations = reports.read(batch_id)
    before = current.count()
    n = batch.count()
    result = spark.createDataFrame(
        [(before, n, accepted, before + n if accepted else before)],
        "rows_before bigint, batch_rows bigint, accepted boolean, rows_after bigint")
    return result, violations


def insert_rows(spark: SparkSession, target: SegmentedTable, rows: DataFrame, table: str,
                refs: Tables, batch_id: str, order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert new rows the way the declared table expects them.

    Omitted defaulted columns are filled, rows without the serial key get
    dense ids above the current maximum (following `order`, which must be
    total), the batch is conformed to the declared schema, validated as a
    whole against keys and references, and appended all or nothing.
    """
    batch = apply_defaults(rows, table)
    key = schema.PRIMARY_KEYS[table]
    if key not in batch.columns:
        if not order:
            raise ValueError(f"rows lack {key}; give an order to number them")
        batch = assign_ids(target.read(), batch, key, order)
    return append_batch(spark, target, conform(batch, table), batch_id, refs, table)
