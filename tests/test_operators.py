"""Plan pieces checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fitledger.operators.dense import dense_index, permuted_indices, take_smallest
from fitledger.operators.graph import connected_components
from fitledger.operators.intervals import overlapping_pairs
from fitledger.operators.ordered import neighbor_values
from fitledger.operators.numbered import nth_rows, offsets
from fitledger.operators.pairs import sample_matched_pairs


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        grp = rnd.choice(["hot"] * 6 + ["a", "b", "c", None])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 30))
        rows.append((i, grp, ts, rnd.randrange(100)))
    return spark.createDataFrame(rows, "id long, g string, ts timestamp_ntz, v long")


def test_neighbor_values_match_lag_and_lead(spark):
    df = _events(spark)
    bucket = F.coalesce(F.to_date("ts"), F.lit("9999-12-31").cast("date"))
    order = [F.col("ts").asc_nulls_last(), F.col("id")]
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("ts").over(w).alias("n"))
    prev = neighbor_values(df, "g", "ts", "id", bucket, ["v"], "prev", "prev_")
    nxt = neighbor_values(df, "g", "ts", "id", bucket, ["ts"], "next", "next_")
    got = prev.select("id", F.col("prev_v").alias("p")).join(
        nxt.select("id", F.col("next_ts").alias("n")), "id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_overlapping_pairs_match_all_pairs(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1, 6)
    rows = []
    for i in range(120):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 48, 15))
        length = dt.timedelta(minutes=rnd.choice([-30, 0, 30, 45, 60, 90, 240, 600]))
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), start, start + length))
    df = spark.createDataFrame(rows, "id long, t long, s timestamp_ntz, e timestamp_ntz")
    got = {(r.id_a, r.id_b, r.overlap_end - r.overlap_start)
           for r in overlapping_pairs(df, "t", "id", "s", "e").collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and a[3] > a[2] and b[3] > b[2]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo < hi:
                    want.add((a[0], b[0], hi - lo))
    assert got == want


def test_dense_index_is_rank_and_independent_of_split(spark):
    df = spark.range(0, 500).withColumn("k", F.xxhash64("id"))
    a = dense_index(df.repartition(7), ["k", "id"], "i").select("id", "i")
    b = dense_index(df.repartition(2), ["k", "id"], "i").select("id", "i")
    ranks = {r.id: n + 1 for n, r in enumerate(sorted(df.collect(), key=lambda r: (r.k, r.id)))}
    assert {r.id: r.i for r in a.collect()} == ranks
    assert sorted(a.collect()) == sorted(b.collect())


def test_take_smallest_both_paths_agree(spark, monkeypatch):
    import fitledger.operators.dense as dense

    df = spark.range(0, 300).withColumn("k", F.xxhash64(F.lit(5), "id"))
    small = take_smallest(df, ["k", "id"], 40, name="n").collect()
    monkeypatch.setattr(dense, "SMALL_SAMPLE", 0)
    large = take_smallest(df, ["k", "id"], 40, name="n").collect()
    assert sorted(small) == sorted(large) and len(small) == 40
    assert sorted(r.n for r in small) == list(range(1, 41))


def test_permuted_indices_are_distinct(spark):
    rows = permuted_indices(spark, 1000, 250, seed=9).collect()
    assert len({r.p for r in rows}) == 250 and all(0 <= r.p < 1000 for r in rows)
    assert len(permuted_indices(spark, 30, 250, seed=9).collect()) == 30


def test_sample_matched_pairs_exact_distinct_and_matching(spark):
    # Made-up bookings and packages; key "h" is a hot client with many of both.
    left = spark.createDataFrame([(i, "h" if i % 3 else f"c{i % 7}") for i in range(90)], "slot long, key string")
    right = spark.createDataFrame([(i, "h" if i % 2 else f"c{i % 5}") for i in range(40)], "pkg long, key string")
    total = sum(1 for a in left.collect() for b in right.collect() if a.key == b.key)
    got = sample_matched_pairs(left, right, "key", 200, 11, ["slot"], ["pkg"]).collect()
    assert len(got) == min(200, total)
    assert len({(r.slot, r.pkg) for r in got}) == len(got)
    lk = {r.slot: r.key for r in left.collect()}
    rk = {r.pkg: r.key for r in right.collect()}
    assert all(lk[r.slot] == rk[r.pkg] == r.key for r in got)
    everything = sample_matched_pairs(left, right, "key", 10 ** 6, 11, ["slot"], ["pkg"]).count()
    assert everything == total


def test_connected_components_match_union_find(spark):
    rnd = random.Random(1)
    edges = [(f"v{rnd.randrange(60)}", f"v{rnd.randrange(60)}") for _ in range(45)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(25)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for a, b in edges if a != b for v in (a, b)}
    comp = {}
    for v in verts:
        comp.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in comp.values() for v in members}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == want


def test_every_number_names_another_row(spark):
    rows = spark.createDataFrame([(g, i) for g, n in (("a", 500), ("b", 3), ("c", 1)) for i in range(n)], "g string, id long")
    picks = rows.groupBy("g").count().selectExpr("g", "explode(sequence(1L, count + 2)) as n")
    got = nth_rows(rows, ["id"], picks, "n", group="g").collect()
    assert sorted((r.g, r.id) for r in got) == sorted(map(tuple, rows.collect()))
    again = nth_rows(rows.repartition(7), ["id"], picks, "n", group="g").collect()
    assert sorted(again) == sorted(got)
    spans = sorted((r.at, r.id) for r in offsets(rows.where("g = 'a'"), "id", "id", "at").where("id > 0").collect())
    assert [at for at, _ in spans] == [sum(size for _, size in spans[:i]) for i in range(len(spans))]
