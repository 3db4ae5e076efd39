"""Loading raw exports into curated tables, and writing the business reports.

`ingest_raw_tables` reads each raw table in its declared schema, collapses
repeated deliveries, and sorts every distinct row into accepted or one
quarantine reason (first failing reason wins):

- null_key: the declared key is NULL;
- null_required: a required column is NULL;
- duplicate_key: its key value is held by two or more distinct rows (all of them);
- orphan: a non-NULL reference matches no *accepted* row of the parent table.

Tables are processed parents first.  The checked rows of each are staged once,
with their `quality` ('accepted' or the reason) and a `copies` column counting
their deliveries.  From there the accepted rows go to the table's
curated table and the others, with table name and reason, to its quarantine
table.  A table that is already complete is not written again, so a rerun after
a stop resumes where it stopped and yields the same tables; a half-written one
is never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitledger import schema
from fitledger.sources.snapshots import SnapshotStore
from fitledger.sources.tables import Tables, read_table

ACCEPTED = "accepted"


def _staged_schema(table: str) -> T.StructType:
    st = schema.struct_type(table)
    return T.StructType([*st.fields, T.StructField("copies", T.LongType()),
                         T.StructField("quality", T.StringType())])


class Curated:
    """Tables of an ingest run: `<out>/curated/<table>` and `<out>/quarantine/<table>`."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.store, self.good, self.bad = (
            SnapshotStore(spark, f"{out.rstrip('/')}/{part}") for part in ("staged", "curated", "quarantine"))

    def staged(self, table: str) -> DataFrame:
        path = self.store.current_path(table)
        if path is None:
            raise FileNotFoundError(table)
        return self.spark.read.schema(_staged_schema(table)).parquet(path)

    def split(self, table: str) -> None:
        """Write the curated and the quarantine table from the staged rows, where they are missing."""
        cols = [c for c, _ in schema.COLUMNS[table]]
        rows = self.staged(table)
        if not self.good.exists(table):
            self.good.write(rows.where(F.col("quality") == ACCEPTED).select(*cols), table, "zstd")
        if not self.bad.exists(table):
            self.bad.write(rows.where(F.col("quality") != ACCEPTED)
                           .select(F.lit(table).alias("table_name"), *cols, F.col("quality").alias("reason")), table, "zstd")

    def accepted(self, table: str) -> DataFrame:
        return self.good.read(table)

    def tables(self) -> Tables:
        """The accepted rows of every table, for running reports on curated data."""
        return Tables.of(self.spark, {name: self.accepted(name) for name in schema.TABLE_ORDER})

    def quarantined(self, table: str) -> DataFrame:
        return self.bad.read(table)


def _orphans(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame | None:
    """The keys of rows with a reference to no accepted parent row; only keys and references are shuffled."""
    key = F.col(schema.PRIMARY_KEYS[table]).alias("__orphan")
    found = [raw.select(key, F.col(fk.column).alias("__ref")).where(F.col("__ref").isNotNull() & F.col("__orphan").isNotNull())
             .join(parents[fk.parent].select(F.col(fk.parent_key).alias("__ref")), "__ref", "left_anti").select("__orphan")
             for fk in schema.FOREIGN_KEYS if fk.child == table]
    return reduce(DataFrame.unionByName, found).distinct() if found else None


def classify(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of `raw` with `copies` and `quality`; `parents` maps parent table to accepted keys.

    Whole rows are shuffled once, by their key: copies, clashing keys and orphans all meet there.  An
    orphan is known by its key alone, since rows that share a key are quarantined for that.
    """
    cols = [c for c, _ in schema.COLUMNS[table]]
    key = schema.PRIMARY_KEYS[table]
    copies = F.count(F.lit(1)).alias("copies")
    keyless = raw.where(F.col(key).isNull()).groupBy(*cols).agg(copies).withColumn("quality", F.lit("null_key"))
    rows = (raw.where(F.col(key).isNotNull()).repartition(key).groupBy(*cols).agg(copies)
            .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key))))
    orphans = _orphans(raw, table, parents)
    rows = rows.withColumn("__orphan", F.lit(None)) if orphans is None else rows.join(orphans, F.col(key) == F.col("__orphan"), "left")
    required = [c for tbl, c in schema.NOT_NULLS if tbl == table]
    null_req = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))
    quality = (F.when(null_req, "null_required")
               .when(F.col("__n") > 1, "duplicate_key")
               .when(F.col("__orphan").isNotNull(), "orphan")
               .otherwise(ACCEPTED))
    return rows.select(*cols, "copies", quality.alias("quality")).unionByName(keyless)


def ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Ingest all twelve tables from `root` into `out`; returns per-table row counts."""
    cur = Curated(spark, out)
    for table in schema.TABLE_ORDER:
        if not cur.store.exists(table):
            parents = {fk.parent: cur.accepted(fk.parent)
                       for fk in schema.FOREIGN_KEYS if fk.child == table}
            staged = classify(read_table(spark, root, table), table, parents)
            cur.store.write(staged, table, "zstd")
        cur.split(table)
    stats = [cur.staged(table).groupBy().agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(F.col("quality") == ACCEPTED, 1)).alias("rows_accepted"),
        F.count(F.when(F.col("quality") != ACCEPTED, 1)).alias("rows_quarantined"),
    ) for table in schema.TABLE_ORDER]
    return reduce(lambda a, b: a.unionByName(b), stats)


# The six business reports, written by `run_reports`.
def _reports():
    from fitledger.plans import payments, sessions
    return {
        "discount_impact": payments.discount_impact,
        "revenue_by_country": payments.revenue_by_country,
        "session_type_summary": sessions.session_type_summary,
        "location_distribution": sessions.location_distribution,
        "payment_history": payments.payment_history,
        "next_session": sessions.next_session,
    }


def run_reports(t: Tables, out: str) -> DataFrame:
    """Compute the six business reports and write each as a table under `out`.

    A report whose snapshot is complete is not recomputed, so a rerun after a
    stop finishes only the missing ones; a partial report is never visible.
    Ordered reports are written range-partitioned and sorted, so reading the
    part files in name order gives the report's order.  Returns report_name
    and the number of rows written for it.
    """
    store = SnapshotStore(t.spark, out)
    for name, plan in _reports().items():
        if not store.exists(name):
            store.write(plan(t), name)
    counts = [store.read(name).groupBy().agg(F.lit(name).alias("report_name"),
                                             F.count(F.lit(1)).alias("row_count"))
              for name in _reports()]
    return reduce(lambda a, b: a.unionByName(b), counts)


# Reference SQL (DuckDB), generated from the declared rules like the job itself.
def _ingest_sql() -> str:
    ctes = []
    for table in schema.TABLE_ORDER:
        cols = [c for c, _ in schema.COLUMNS[table]]
        key = schema.PRIMARY_KEYS[table]
        required = [c for tbl, c in schema.NOT_NULLS if tbl == table]
        null_req = " OR ".join(f"{c} IS NULL" for c in required) or "FALSE"
        orphan = " OR ".join(
            f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_key} FROM {fk.parent}_ok "
            f"WHERE {fk.parent_key} IS NOT NULL))"
            for fk in schema.FOREIGN_KEYS if fk.child == table) or "FALSE"
        ctes.append(f"""{table}_d AS (SELECT DISTINCT {', '.join(cols)} FROM {table}),
{table}_q AS (SELECT *, CASE WHEN {key} IS NULL THEN 'null_key' WHEN {null_req} THEN 'null_required'
  WHEN {key} IN (SELECT {key} FROM {table}_d WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  THEN 'duplicate_key' WHEN {orphan} THEN 'orphan' ELSE 'accepted' END AS quality FROM {table}_d),
{table}_ok AS (SELECT * FROM {table}_q WHERE quality = 'accepted')""")
    stats = "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"(SELECT count(*) FROM {t}_q WHERE quality = 'accepted') AS rows_accepted, "
        f"(SELECT count(*) FROM {t}_q WHERE quality <> 'accepted') AS rows_quarantined"
        for t in schema.TABLE_ORDER)
    return "WITH " + ",\n".join(ctes) + "\n" + stats


INGEST_RAW_TABLES_SQL = _ingest_sql()
