import pytest

from paylake.plans import silver_reports as sr
from tests.oracle import assert_same, duck_rows

CASES = [
    ("aggregates_daily", sr.aggregates_daily, sr.AGGREGATES_DAILY_SQL),
    ("aggregates_daily_distinct", sr.aggregates_daily_distinct, sr.AGGREGATES_DAILY_DISTINCT_SQL),
    ("aggregates_daily_exact", sr.aggregates_daily_exact, sr.AGGREGATES_DAILY_EXACT_SQL),
    ("user_daily_totals", sr.user_daily_totals, sr.USER_DAILY_TOTALS_SQL),
    ("rank_users_daily", sr.rank_users_daily, sr.RANK_USERS_DAILY_SQL),
    ("top_users_daily", sr.top_users_daily, sr.TOP_USERS_DAILY_SQL),
    ("top_users_daily_exact", sr.top_users_daily_exact, sr.TOP_USERS_DAILY_EXACT_SQL),
    ("top_users_period", sr.top_users_period, sr.TOP_USERS_PERIOD_SQL),
    ("user_totals_period", sr.user_totals_period, sr.USER_TOTALS_PERIOD_SQL),
    ("currency_share_daily", sr.currency_share_daily, sr.CURRENCY_SHARE_DAILY_SQL),
    ("heavy_users", sr.heavy_users, sr.HEAVY_USERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sf01, sql)


def test_top_users_plan_uses_group_limit(spark, sf001):
    plan = sr.top_users_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_approx_distinct_within_bounds(spark, sf01):
    got = {
        (r.event_date, r.currency): (r.approx_users, r.tx_count)
        for r in sr.approx_distinct_users_daily(spark, sf01).collect()
    }
    exact = duck_rows(
        sf01,
        "SELECT event_date, currency, count(DISTINCT user_id) FROM tx_silver GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    for d, c, n in exact:
        approx, tx = got[(d, c)]
        assert approx <= tx
        assert abs(approx - n) <= (1 if n < 20 else 0.05 * n)


def test_amount_quantiles_rank_error(spark, sf01):
    import math

    rows = duck_rows(
        sf01,
        "SELECT event_date, currency, list(amount ORDER BY amount) FROM tx_silver "
        "WHERE NOT isnan(amount) AND abs(amount) <> 'inf'::DOUBLE GROUP BY 1, 2",
    )
    sorted_amounts = {(d, c): xs for d, c, xs in rows}
    out = sr.amount_quantiles_daily(spark, sf01).collect()
    assert len(out) == len(sorted_amounts)
    for r in out:
        xs = sorted_amounts[(r.event_date, r.currency)]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(xs))


def test_distributed_dense_rank_matches_window(spark):
    """Made-up sums with many ties, split over many range partitions."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from paylake.operators.analytics import distributed_dense_rank

    rows = [(g, u, float((u * 7 + g) % 13)) for g in range(3) for u in range(400)]
    rows += [(5, 0, 1.0)]
    df = spark.createDataFrame(rows, "g int, u int, k double").repartition(11)
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = distributed_dense_rank(df, ["g"], ["k"])
        got = {(r.g, r.u): r["rank"] for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    w = Window.partitionBy("g").orderBy(F.col("k").desc())
    want = {(r.g, r.u): r["rank"] for r in df.withColumn("rank", F.dense_rank().over(w)).collect()}
    assert got == want


def test_commit_latency_rank_error(spark, sf01):
    import math

    rows = duck_rows(
        sf01,
        "SELECT CAST(commit_ts AS DATE), list((epoch_us(commit_ts) - epoch_us(event_ts_utc)) / 1e6 "
        "ORDER BY epoch_us(commit_ts) - epoch_us(event_ts_utc)) FROM tx_silver GROUP BY 1",
    )
    exact = {d: xs for d, xs in rows}
    out = sr.commit_latency_daily(spark, sf01).collect()
    assert {r.commit_date for r in out} == set(exact)
    for r in out:
        xs = exact[r.commit_date]
        assert r.n_rows == len(xs) and math.isclose(r.max_lag_s, xs[-1], abs_tol=1e-6)
        assert math.isclose(r.mean_lag_s, sum(xs) / len(xs), rel_tol=1e-9, abs_tol=1e-6)
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - math.ceil(q * len(xs))) for k in ranks) <= max(1, 0.01 * len(xs))
