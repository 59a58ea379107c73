import os

import pytest

from paylake.plans import inspection as ins
from tests.oracle import assert_same, duck_rows

CASES = [
    ("row_count", ins.row_count, ins.ROW_COUNT_SQL),
    ("partition_values", ins.partition_values, ins.PARTITION_VALUES_SQL),
    ("partition_row_counts", ins.partition_row_counts, ins.PARTITION_ROW_COUNTS_SQL),
    ("table_preview", ins.table_preview, ins.TABLE_PREVIEW_SQL),
    ("silver_integrity_check", ins.silver_integrity_check, ins.SILVER_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(fn(spark, odd), odd, sql)


def test_partition_values_sorted_nulls_first(spark, sf01):
    got = [r[0] for r in ins.partition_values(spark, sf01).collect()]
    assert got == sorted(got)


def test_profile_sections(spark, sf001):
    rows = ins.table_profile(spark, sf001).collect()
    sections = {r.section for r in rows}
    assert sections == {"schema", "preview", "row_count", "partition"}
    n = duck_rows(sf001, "SELECT count(*) FROM tx_silver")[0][0]
    assert [r.value for r in rows if r.section == "row_count"] == [str(n)]
    assert len([r for r in rows if r.section == "preview"]) == min(10, n)


def test_data_files_cover_every_row(spark, sf01):
    rows = ins.data_file_inventory(spark, sf01).collect()
    n = duck_rows(sf01, "SELECT count(*) FROM tx_silver")[0][0]
    assert sum(r.rows for r in rows) == n
    assert all(r.file_path.endswith(".parquet") for r in rows)


def test_integrity_check_flags_bad_rows(spark):
    import datetime as dt

    day = dt.date(2025, 6, 1)
    ts = dt.datetime(2025, 6, 1, 10, 0)
    rows = [
        ("a", "1", 5.0, "USD", ts, day),
        ("a", "1", 6.0, "USD", ts, day),
        (" b", "1", 5.0, "USD", ts, day),
        ("c", "1", float("nan"), "USD", ts, day),
        ("d", "1", -1.0, "usd", ts, dt.date(2025, 6, 2)),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, amount double, currency string, event_ts_utc timestamp, event_date date")
    from paylake.operators.profile import silver_integrity_check

    got = sorted((r.check_name, r.transaction_id) for r in silver_integrity_check(df).collect())
    assert got == sorted([
        ("duplicate_id", "a"), ("duplicate_id", "a"), ("untrimmed_id", " b"),
        ("non_finite_amount", "c"), ("non_positive_amount", "d"), ("bad_currency", "d"),
        ("date_mismatch", "d"),
    ])
