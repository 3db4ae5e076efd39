"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts labelled with
itself; each round a vertex takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Jumping roughly halves the
remaining distance to the component minimum, so rounds grow with the log of
the component diameter rather than the diameter.  Each round is a join and a
partial-then-final aggregation (a high-degree vertex is folded map-side), and
labels are checkpointed to the shared checkpoint folder so lineage stays one
round long and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.sources.workdir import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """vertex, component (the smallest vertex of its component) for every vertex on an edge."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = both.select(F.col("a").alias("v")).distinct().withColumn("c", F.col("v")).checkpoint(eager=True)
    for _ in range(max_rounds):
        offered = (both.join(labels.withColumnRenamed("v", "a"), "a")
                   .select(F.col("b").alias("v"), "c"))
        best = offered.unionByName(labels).groupBy("v").agg(F.min("c").alias("c"))
        jumped = (best.join(best.select(F.col("v").alias("c"), F.col("c").alias("cc")), "c", "left")
                  .select("v", F.least(F.col("c"), F.coalesce(F.col("cc"), F.col("c"))).alias("c")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("c", "old"), "v")
                   .where(F.col("c") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("c").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
