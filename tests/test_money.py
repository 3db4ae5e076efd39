"""Money amounts equal exact decimal arithmetic rounded half away from zero."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fitledger.functions import money
from fitledger.plans import generate
from fitledger.sources.tables import Tables

CENT = Decimal("0.01")


def test_amounts_match_exact_decimal_rounding(spark):
    rnd = random.Random(11)
    rows = [(Decimal(rnd.randrange(0, 10 ** 8)) / 100, Decimal(rnd.randrange(0, 10001)) / 100)
            for _ in range(3000)]
    # Prices ending in 5 cents at 5% and 15% land exactly on half cents.
    rows += [(Decimal("100.10"), Decimal("5")), (Decimal("100.05"), Decimal("15")),
             (Decimal("0.10"), Decimal("5")), (Decimal("999999.99"), Decimal("99.99")),
             (Decimal("0.00"), Decimal("50")), (Decimal("12.34"), None)]
    df = spark.createDataFrame(rows, "price decimal(12,2), pct decimal(5,2)")
    pct = money.discount_pct(F.col("pct"))
    got = df.select("price", "pct", money.gross_amount(F.col("price")).alias("g"),
                    money.discount_amount(F.col("price"), pct).alias("d"),
                    money.net_amount(F.col("price"), pct).alias("n")).collect()
    for r in got:
        p = r.pct if r.pct is not None else Decimal(0)
        assert r.g == r.price.quantize(CENT, ROUND_HALF_UP)
        assert r.d == (r.price * p / 100).quantize(CENT, ROUND_HALF_UP)
        assert r.n == (r.price * (100 - p) / 100).quantize(CENT, ROUND_HALF_UP)


def test_percent_and_mean_round_once(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(0, 1000), rnd.randrange(1, 1000)) for _ in range(2000)] + [(1, 8), (1, 3), (0, 7)]
    df = spark.createDataFrame(rows, "part long, whole long")
    for r in df.select("part", "whole", money.percent(F.col("part"), F.col("whole")).alias("p")).collect():
        assert r.p == (Decimal(r.part) * 100 / Decimal(r.whole)).quantize(CENT, ROUND_HALF_UP)
    vals = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (Decimal("0.00"),),
                                  (Decimal("0.00"),), (None,)], "x decimal(18,2)")
    # The mean of 0.01, 0, 0, 0 is exactly 0.0025, which rounds once to 0.00; the NULL is skipped.
    assert vals.agg(money.exact_mean(F.col("x"), money.AMOUNT)).first()[0] == Decimal("0.00")


def test_gen_clients_skips_phones_already_taken(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    first = generate.gen_clients(t, n=5, seed=42).orderBy("phone").collect()
    # Made-up existing clients holding two phones the generator would otherwise produce.
    taken = spark.createDataFrame([(first[0].phone, 30), (first[1].phone, 31)], "phone string, age smallint")
    busy = t.replace(client=t.client.unionByName(taken, allowMissingColumns=True))
    again = generate.gen_clients(busy, n=5, seed=42).collect()
    phones = {r.phone for r in again}
    assert len(phones) == 5 and first[0].phone not in phones and first[1].phone not in phones
