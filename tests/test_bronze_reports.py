import pytest

from paylake.plans import bronze_reports as br
from tests.oracle import assert_same

CASES = [
    ("bronze_event_time", br.bronze_event_time, br.BRONZE_EVENT_TIME_SQL),
    ("normalize_events", br.normalize_events, br.NORMALIZE_EVENTS_SQL),
    ("utc_event_time", br.utc_event_time, br.UTC_EVENT_TIME_SQL),
    ("currency_allow_list", br.currency_allow_list, br.CURRENCY_ALLOW_LIST_SQL),
    ("validate_events", br.validate_events, br.VALIDATE_EVENTS_SQL),
    ("valid_rows", br.valid_rows, br.VALID_ROWS_SQL),
    ("split_valid_rejected", br.split_valid_rejected, br.SPLIT_VALID_REJECTED_SQL),
    ("reject_reason_counts", br.reject_reason_counts, br.REJECT_REASON_COUNTS_SQL),
    ("dq_daily_metrics", br.dq_daily_metrics, br.DQ_DAILY_METRICS_SQL),
    ("duplicate_transactions", br.duplicate_transactions, br.DUPLICATE_TRANSACTIONS_SQL),
    ("offset_gap_report", br.offset_gap_report, br.OFFSET_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(fn(spark, odd), odd, sql)
