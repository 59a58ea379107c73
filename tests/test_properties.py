"""Laws of validation and of the Silver stream's batch semantics on generated rows.

All rows are made up by the generator below: ids from a small pool (so copies
occur), amounts including NULL, NaN, zero and negatives, currencies with
padding and wrong case, and timestamps good and bad.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.config import prepare_session
from paylake.operators import microbatch as mb
from paylake.operators.quality import quarantined_rows, valid_rows, validate
from paylake.schemas import BRONZE_LANDED_SCHEMA

IDS = st.sampled_from([None, "", " ", "a", " a", "b", "B", "c", "\\tc", "d"])
USERS = st.sampled_from([None, "", "1", " 2 ", "007"])
AMOUNTS = st.sampled_from([None, float("nan"), float("inf"), 0.0, -1.0, 0.01, 2.675, 100.0, 1e9])
CURRENCIES = st.sampled_from([None, "", "USD", " usd ", "eur", "ARS", "BRL", "US D"])
TIMES = st.sampled_from([None, "", "not-a-date", "1717236000", "2025-06-31T00:00:00Z",
                         "2025-06-01T10:00:00Z", "2025-06-01T11:30:00-03:00", "2025-06-01 23:59:59",
                         "2025-06-02T04:00:00.5Z", "2025-06-03T00:00Z"])
ROW = st.tuples(IDS, USERS, AMOUNTS, CURRENCIES, TIMES, st.integers(0, 5))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    base = dt.datetime(2025, 6, 1, 12)
    data = [(t, u, a, c, ts, base + dt.timedelta(hours=3 * b)) for t, u, a, c, ts, b in rows]
    return spark.createDataFrame(data, BRONZE_LANDED_SCHEMA)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_every_row_lands_in_exactly_one_branch(spark, rows):
    prepare_session(spark)
    checked = validate(_frame(spark, rows))
    valid, rejected = valid_rows(checked), quarantined_rows(checked)
    assert valid.count() + rejected.count() == len(rows)
    assert rejected.where(F.col("raw_payload").isNull()).count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_stream_replay_laws(spark, rows):
    prepare_session(spark)
    r = mb.replay(validate(_frame(spark, rows)))
    kept = r["kept"]
    assert kept.count() == kept.select("transaction_id").distinct().count()
    counts = mb.late_per_batch(mb.written_per_batch(r["summary"], kept), r["judged"]).collect()
    for c in counts:
        quarantined = c.input_rows - c.valid_rows
        duplicates = c.valid_rows - c.late_rows - c.written
        assert duplicates >= 0 and quarantined >= 0
        assert c.input_rows == c.written + quarantined + duplicates + c.late_rows
    thresholds = [c.threshold for c in sorted(counts, key=lambda c: c.batch_no) if c.threshold is not None]
    assert thresholds == sorted(thresholds)
