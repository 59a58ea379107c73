import os

import pytest

from paylake.plans import stream_reports as sp
from tests.oracle import assert_same

CASES = [
    ("watermark_per_batch", sp.watermark_per_batch, sp.WATERMARK_PER_BATCH_SQL),
    ("stream_late_rows", sp.stream_late_rows, sp.STREAM_LATE_ROWS_SQL),
    ("silver_batch_metrics", sp.silver_batch_metrics, sp.SILVER_BATCH_METRICS_SQL),
    ("quarantine_batch_metrics", sp.quarantine_batch_metrics, sp.QUARANTINE_BATCH_METRICS_SQL),
    ("bronze_silver_reconciliation", sp.bronze_silver_reconciliation, sp.BRONZE_SILVER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(fn(spark, odd), odd, sql)


def test_silver_ids_match_first_non_late_arrival(spark, sf01):
    got = sp.silver_rows(spark, sf01)
    assert_same(got.select("transaction_id"), sf01, "SELECT transaction_id FROM (" + sp.SILVER_IDS_SQL + ")")


def test_reconciliation_law(spark, sf01):
    for r in sp.bronze_silver_reconciliation(spark, sf01).collect():
        assert r.input_rows == r.written + r.quarantined + r.duplicates + r.late
        assert min(r.written, r.quarantined, r.duplicates, r.late) >= 0


def test_stream_dedup_keeps_earliest_batch(spark, sf01):
    got = sp.stream_dedup(spark, sf01).select("transaction_id", "ingested_at")
    sql = sp.BRONZE_JUDGED_SQL + (
        " SELECT transaction_id, min(ingested_at) FROM validated "
        "WHERE validation_reason IS NULL GROUP BY transaction_id"
    )
    assert_same(got, sf01, sql)


def _scripted_bronze(spark):
    """Seven landing batches of made-up valid events on one day."""
    import datetime as dt

    from tests.test_streaming_silver import BATCHES

    rows = []
    for n, batch in enumerate(BATCHES):
        for tid, hm in batch:
            rows.append((tid, "1001", 10.0, "USD", f"2024-01-05T{hm}:00Z", dt.datetime(2024, 1, 5, 21, n)))
    from paylake.schemas import BRONZE_LANDED_SCHEMA

    return spark.createDataFrame(rows, BRONZE_LANDED_SCHEMA)


def test_replay_matches_live_stream_on_scripted_feed(spark):
    from paylake.config import prepare_session
    from paylake.operators import microbatch as mb
    from paylake.operators.quality import validate

    prepare_session(spark)
    r = mb.replay(validate(_scripted_bronze(spark)))
    assert sorted(x.transaction_id for x in r["kept"].collect()) == ["a", "b", "c", "d", "g", "h", "i"]
    late = sorted(x.transaction_id for x in r["judged"].where("late").collect())
    assert late == ["e", "f"]
    bounded = sorted(x.transaction_id for x in mb.bounded_first_arrivals(r["judged"]).collect())
    assert bounded == ["a", "a", "b", "c", "d", "g", "h", "i"]


def test_bounded_dedup_on_tables(spark, sf01):
    from pyspark.sql import functions as F

    bounded = sp.stream_dedup_bounded(spark, sf01)
    unbounded = sp.silver_rows(spark, sf01)
    ids_b = {r.transaction_id for r in bounded.select("transaction_id").distinct().collect()}
    ids_u = {r.transaction_id for r in unbounded.select("transaction_id").collect()}
    assert ids_b == ids_u
    assert bounded.count() >= unbounded.count()
    assert bounded.groupBy("transaction_id", "ingested_at").count().where(F.col("count") > 1).count() == 0


def test_bounded_first_copies_equal_unbounded_rows(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from paylake.config import prepare_session
    from paylake.operators import microbatch as mb
    from paylake.operators.quality import validate
    from paylake.sources.tables import read_table

    prepare_session(spark)
    odd = os.path.join(data_root, "odd")
    r = mb.replay(validate(read_table(spark, odd, "tx_bronze")))
    bounded = mb.bounded_first_arrivals(r["judged"])
    first = bounded.withColumn(
        "n", F.row_number().over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    ).where("n = 1").drop("n")
    kept = r["kept"].select(*first.columns)
    assert first.exceptAll(kept).count() == 0 and kept.exceptAll(first).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_silver_rows_match_sql(spark, data_root, folder):
    from paylake.plans import pipeline_jobs as pj

    d = os.path.join(data_root, folder)
    assert_same(sp.stream_dedup(spark, d), d, sp.STREAM_DEDUP_SQL)
    assert_same(pj.silver_job(spark, d), d, sp.SILVER_JOB_SQL)
    assert_same(pj.silver_backfill(spark, d), d, pj.SILVER_BACKFILL_SQL)


def test_hot_transaction_id_across_many_batches(spark):
    """A made-up feed where one id holds a third of all rows, spread over 50 landing batches."""
    import datetime as dt

    from pyspark.sql import functions as F

    from paylake.config import prepare_session
    from paylake.operators import microbatch as mb
    from paylake.operators.quality import validate
    from paylake.schemas import BRONZE_LANDED_SCHEMA

    prepare_session(spark)
    base = dt.datetime(2025, 6, 1)
    rows = []
    for b in range(50):
        landed = base + dt.timedelta(minutes=2 * b)
        stamp = (base + dt.timedelta(minutes=2 * b)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows += [("hot", "7000007", 1.0 + b, "USD", stamp, landed)] * 100
        rows += [(f"id-{b}-{i}", "1001", 2.0, "EUR", stamp, landed) for i in range(200)]
    bronze = spark.createDataFrame(rows, BRONZE_LANDED_SCHEMA).repartition(16)
    r = mb.replay(validate(bronze))
    kept = r["kept"]
    assert kept.count() == 1 + 50 * 200
    hot = kept.where(F.col("transaction_id") == "hot").collect()
    assert len(hot) == 1 and hot[0].ingested_at == base and hot[0].amount == 1.0
    bounded = mb.bounded_first_arrivals(r["judged"]).where(F.col("transaction_id") == "hot")
    assert 1 <= bounded.count() <= 50
