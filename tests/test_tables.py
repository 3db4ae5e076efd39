"""Tables stored as folders of files, strict schemas, exact ratios and samples over large spaces."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fitledger import jobs
from fitledger.functions import money
from fitledger.operators.dense import permuted_indices
from fitledger.sources import workdir
from fitledger.sources.tables import Tables, conform


@pytest.fixture(scope="module")
def folders(spark, data_dir, scratch):
    """The small tables, with payments as several files and progress as partitions."""
    root = f"{data_dir}/sf0.001"
    for table in ("payment", "training_session", "prepaid_package", "discount", "client"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/split/{table}.parquet")
    progress = spark.read.parquet(f"{root}/progress.parquet")
    progress.withColumn("part", F.col("progress_id") % 2).write.partitionBy("part").parquet(f"{scratch}/split/progress.parquet")
    return root, f"{scratch}/split"


@pytest.mark.parametrize("job", ["stream_dedup_payments", "stream_discount_impact", "stream_session_status_counts",
                                 "stream_latest_progress", "discount_impact"])
def test_folder_of_files_gives_the_same_rows(spark, folders, scratch, job):
    results = []
    for i, root in enumerate(folders):
        run = getattr(jobs, job)
        df = run(spark, root, f"{scratch}/{job}-{i}") if job.startswith("stream") else run(spark, root)
        results.append(sorted(map(str, df.collect())))
    assert results[0] and results[0] == results[1]


def test_new_file_in_a_partition_is_read(spark, folders):
    path = f"{folders[1]}/progress.parquet"
    before = Tables(spark, folders[1]).progress.count()
    spark.read.parquet(path).where("part = 0").limit(5).drop("part").coalesce(1).write.mode("append").parquet(f"{path}/part=0")
    assert Tables(spark, folders[1]).progress.count() == before + 5


@pytest.mark.parametrize(("column", "good", "bad"), [("package_id", 7.0, 7.5), ("price_package", 1.00, 1.0051)])
def test_values_that_do_not_fit_fail(spark, column, good, bad):
    row = {"package_id": 1, "client_phone": "1", "number_sessions": 1, "price_package": 1, "valid": "2024-01-01"}

    def read(value):
        df = spark.range(1).select(*[F.lit(v).alias(c) for c, v in {**row, column: float(value)}.items()])
        return conform(df, "prepaid_package").collect()

    assert len(read(good)) == 1
    with pytest.raises(Exception, match=column):
        read(bad)


@pytest.mark.parametrize(("part", "whole", "percent"), [("12344999.99", "100000000.00", "12.34"), ("12.35", "100.00", "12.35"),
                                                        ("0.125", "1.00", "13.00"), ("-1.00", "3.00", "-33.33"), ("5.00", "0.00", None)])
def test_ratios_are_rounded_once(spark, part, whole, percent):
    got = spark.range(1).select(money.percent(F.lit(Decimal(part)).cast("decimal(20,2)"), F.lit(Decimal(whole)))).first()[0]
    assert got == (percent and Decimal(percent))


def test_pairs_are_drawn_from_the_whole_space(spark):
    size = 10**15
    picks = [r.p for r in permuted_indices(spark, size, 50, seed=42).collect()]
    assert len(set(picks)) == 50
    assert {p * 10 // size for p in picks} == set(range(10))


def test_streams_keep_their_folder_when_code_changes(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    before = [workdir.job_dir(spark, "job", root, stream=stream) for stream in (True, False)]
    monkeypatch.setattr(workdir, "code_fingerprint", lambda: "other code")
    assert workdir.job_dir(spark, "job", root, stream=True) == before[0]
    assert workdir.job_dir(spark, "job", root) != before[1]
