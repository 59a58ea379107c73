"""User activity and spending. Rows built here are made up for the tests."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.functions.money import sum_cents
from paylake.operators import activity, analytics
from paylake.plans import silver_reports as sr
from tests.oracle import assert_same

CASES = [
    (sr.active_users_rolling, sr.ACTIVE_USERS_ROLLING_SQL),
    (sr.cohort_retention, sr.COHORT_RETENTION_SQL),
    (sr.spending_limit_alerts, sr.SPENDING_LIMIT_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, folder):
    assert_same(fn(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_spans_and_gaps(spark):
    seen = [("a", 1), ("a", 1), ("a", 8), ("b", 7), ("b", 8), ("a", 40), (None, 3)]
    silver = spark.createDataFrame([(u, dt.date(2025, 1, 1) + dt.timedelta(d - 1)) for u, d in seen], "user_id string, event_date date")
    got = [tuple(r)[1:] for r in activity.active_users_rolling(silver).orderBy("event_date").collect()]
    want = []
    for day in range(1, 41):
        users = lambda n: len({u for u, d in seen if u and day - n < d <= day})
        want.append((users(1), users(7), users(30), sum(min(d for u, d in seen if u == v) == day for v in "ab")))
    assert got == want
    assert activity.active_users_rolling(silver.limit(0)).count() == activity.cohort_retention(silver.limit(0)).count() == 0


def test_a_limit_is_passed_exactly(spark):
    start = dt.datetime(2025, 6, 1, 20)
    at = lambda hours, micros=0: start + dt.timedelta(hours=hours, microseconds=micros)
    rows = [("exact", at(0), 999.9), ("exact", at(1), 0.1), ("over", at(0), 999.9), ("over", at(1), 0.1), ("over", at(2), 0.01),
            ("over", at(3), 5.0), ("day", at(0), 600.0), ("day", at(24), 600.0), ("near", at(0, 1), 600.0), ("near", at(24), 600.0),
            ("twice", at(0), 500.0), ("twice", at(0), 500.5), ("twice", at(30), 1001.0), ("nan", at(0), float("nan")), ("nan", at(0), 1e27)]
    silver = spark.createDataFrame(rows, "user_id string, event_ts_utc timestamp, amount double").withColumn("currency", F.lit("USD"))
    got = sorted((r.user_id, r.alert_ts, r.amount_24h, r.tx_count_24h) for r in activity.spending_limit_alerts(silver).collect())
    assert got == [("nan", at(0), 1e27, 1), ("near", at(24), 1200.0, 2), ("over", at(2), 1000.01, 3), ("twice", at(0), 1000.5, 2), ("twice", at(30), 1001.0, 1)]


def test_totals_too_large_for_cents_are_null(spark):
    rows = [("a", 1e27), ("a", 1.0), ("b", 1e29), ("b", 2.0), ("c", 1e25), ("c", 0.5), ("d", float("inf"))]
    silver = spark.createDataFrame(rows, "currency string, amount double").withColumn("event_date", F.lit("2025-06-01").cast("date"))
    got = {r.currency: (r.total_amount and float(r.total_amount), r.tx_count, r.finite_count, r.avg_amount) for r in analytics.aggregates_daily_exact(silver).collect()}
    assert got == {"a": (None, 2, 2, None), "b": (None, 2, 2, None), "c": (1e25, 2, 2, 5e24), "d": (None, 1, 0, None)}
    assert silver.agg(sum_cents(F.col("amount"))).schema[0].dataType.simpleString() == "decimal(28,2)"
