"""Money sums against Python's Decimal on made-up amounts."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from paylake.functions.money import money_aggs, money_rank_keys, money_total, sum_cents

EDGE = [2.675, -2.675, 0.1, 0.2, 0.3, 1.005, 0.125, 1e9, 123456789.1234, 1.23456789, 5e11,
        1e12 + 0.5, 3.14159265358979, -0.005, 0.0049, 99.995, 1e-7, 2.5e10 + 0.0001]


def _exact(xs):
    return sum((Decimal(repr(x)) for x in xs), Decimal(0))


def _cents(xs):
    return sum((Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in xs), Decimal(0))


def _groups(seed=3):
    rnd = random.Random(seed)
    groups = {0: EDGE, 1: EDGE[::-1]}
    for g in range(2, 40):
        groups[g] = [round(rnd.uniform(-500, 5000), rnd.choice([0, 1, 2, 3, 4, 6])) for _ in range(rnd.randint(1, 30))]
    return groups


def test_totals_and_cents_match_decimal(spark):
    groups = _groups()
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g int, amount double").repartition(7)
    out = df.groupBy("g").agg(*money_aggs(F.col("amount")), sum_cents(F.col("amount")).alias("c"))
    got = {r.g: (r.total, r.c) for r in out.select("g", money_total().alias("total"), "c").collect()}
    for g, xs in groups.items():
        total, c = got[g]
        assert total == float(_exact(xs)), (g, total, _exact(xs))
        assert c == _cents(xs), (g, c, _cents(xs))
    assert got[0] == got[1]


def test_non_finite_amounts(spark):
    rows = [(0, 1.0), (0, float("nan")), (1, 1.0), (1, float("inf")), (2, float("inf")), (2, float("-inf")),
            (3, None), (4, 2.5), (4, None)]
    df = spark.createDataFrame(rows, "g int, amount double")
    out = {r.g: (r.t, r.c) for r in df.groupBy("g").agg(*money_aggs(F.col("amount")), sum_cents(F.col("amount")).alias("c"))
           .select("g", money_total().alias("t"), "c").collect()}
    assert math.isnan(out[0][0]) and out[0][1] == Decimal("1.00")
    assert out[1][0] == float("inf")
    assert math.isnan(out[2][0]) and out[2][1] is None
    assert out[3] == (None, None)
    assert out[4] == (2.5, Decimal("2.50"))


def test_every_valid_amount_adds_up(spark):
    groups = {0: [1e-10, 2e-10], 1: [1e22, 5.5], 2: [1e28], 3: [1e300, 1.0], 4: [9.9e10] * 20_000, 5: [1e22, 1e17, -1e22, 0.25],
              6: [1.123456789012, 2.5], 7: [2.5, 1.123456789012], 8: [-0.1, -1e-11], 9: [5e25] * 300}
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g int, amount double").repartition(5)
    sums = df.groupBy("g").agg(*money_aggs(F.col("amount")))
    keys = [k.alias(n) for n, k in money_rank_keys().items()]
    got = {r.g: r for r in sums.select("g", money_total().alias("total"), *keys).collect()}
    for g, xs in groups.items():
        assert got[g].total == float(_exact(xs)), g
    assert got[6][1:] == got[7][1:]
