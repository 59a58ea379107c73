import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.plans import gold_reports as gr
from paylake.plans import silver_reports as sr
from paylake.streaming import day_close as dc
from paylake.streaming.day_close import DayClose
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(gr.gold_day_close(spark, data), data, gr.GOLD_DAY_CLOSE_SQL)
    assert_same(sr.repeated_charges(spark, data), data, sr.REPEATED_CHARGES_SQL)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# All transactions below are made up for these tests.
SILVER = "commit_version long, event_ts_utc timestamp, currency string, amount double"


def _silver(spark, *rows):
    events = [(commit, dt.datetime(2025, 6, day, hour), "USD", amount) for commit, day, hour, amount in rows]
    return spark.createDataFrame(events, SILVER).withColumn("event_date", F.to_date("event_ts_utc"))


def test_closed_days_never_change(spark, monkeypatch):
    prepare_session(spark)
    books = DayClose(spark, LedgerConfig(root=shared_work_dir(spark, "books")))
    first = [(1, 1, 10, 1.0), (2, 2, 1, 2.0), (3, 1, 23, 4.0), (4, 2, 2, 8.0)]
    later = [(5, 1, 12, 16.0), (6, 2, 3, 32.0), (7, 4, 2, 64.0), (8, 3, 9, 128.0)]
    one, two, three, four = (dt.date(2025, 6, day) for day in (1, 2, 3, 4))
    books.run(_silver(spark, *first[:3]))
    assert _rows(books.report())[0][2:] == (None, 2, 5.0, 0, 0.0)
    books.run(_silver(spark, *first))
    published = _rows(books.table(dc.CLOSED_DAYS))
    assert [row[:5] for row in published] == [(one, "USD", 4, 2, 5.0)]
    # A run that stops before its log entry is done again.
    with monkeypatch.context() as patch:
        write = dc.write_run
        patch.setattr(dc, "write_run", lambda rows, path, *at: 1 / 0 if path.endswith(dc.LOG) else write(rows, path, *at))
        with pytest.raises(ZeroDivisionError):
            books.run(_silver(spark, *first, *later[:2]))
    books.run(_silver(spark, *first, *later))
    want = [(one, "USD", 4, 2, 5.0, 1, 16.0), (two, "USD", 7, 3, 42.0, 0, 0.0), (three, "USD", 7, 0, 0.0, 1, 128.0), (four, "USD", None, 1, 64.0, 0, 0.0)]
    assert _rows(books.report()) == want
    assert set(published) < set(_rows(books.table(dc.CLOSED_DAYS)))
    books.run(_silver(spark, *first, *later))
    assert _rows(books.report()) == want
    once = DayClose(spark, LedgerConfig(root=shared_work_dir(spark, "books")))
    once.run(_silver(spark, *first, *later))
    assert _rows(once.report()) == want


def test_a_gap_of_exactly_five_minutes_goes_on(spark):
    from paylake.operators.analytics import repeated_charges

    at = lambda minute, second=0: dt.datetime(2025, 6, 1, 23) + dt.timedelta(minutes=minute, seconds=second)
    times = [at(m) for m in range(50, 80, 5)] + [at(80, 1), at(80, 1), at(3), at(5), at(30)]
    rows = [("7", "USD", 5.0, t) for t in times] + [("7", "EUR", 5.0, at(50)), ("7", "USD", float("nan"), at(50)), ("7", "USD", float("nan"), at(50))]
    silver = spark.createDataFrame(rows, "user_id string, currency string, amount double, event_ts_utc timestamp")
    expected = [(at(3), at(5), 2), (at(50), at(75), 6), (at(80, 1), at(80, 1), 2)]
    for block in (300, 3600, 86400):
        got = repeated_charges(silver, block_seconds=block).collect()
        assert sorted(tuple(r)[3:] for r in got) == expected
