import os

import pytest
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.plans import gold_reports as gr
from paylake.plans import silver_reports as sr
from paylake.sources.tables import read_table
from paylake.streaming.gold import GoldWriter
from tests.oracle import assert_same

CASES = [
    ("gold_batch_aggregates", gr.gold_batch_aggregates, gr.GOLD_BATCH_AGGREGATES_SQL),
    ("gold_batch_top_users", gr.gold_batch_top_users, gr.GOLD_BATCH_TOP_USERS_SQL),
    ("gold_job", gr.gold_job, gr.GOLD_JOB_SQL),
    ("gold_replay_idempotent", gr.gold_replay_idempotent, gr.GOLD_JOB_SQL),
    ("gold_cumulative_aggregates", gr.gold_cumulative_aggregates, gr.GOLD_CUMULATIVE_AGGREGATES_SQL),
    ("gold_cumulative_top_users", gr.gold_cumulative_top_users, sr.TOP_USERS_DAILY_SQL),
    ("gold_rollup_from_appends", gr.gold_rollup_from_appends, gr.GOLD_ROLLUP_FROM_APPENDS_SQL),
    ("gold_replay_audit", gr.gold_replay_audit, gr.GOLD_REPLAY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[-2:], ids=[c[0] for c in CASES[-2:]])
def test_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(fn(spark, odd), odd, sql)


def test_cumulative_does_not_depend_on_batch_split(spark, sf001):
    silver = read_table(spark, sf001, "tx_silver")
    cfg = LedgerConfig(root=shared_work_dir(spark, "gold-split"))
    writer = GoldWriter(spark, cfg, cumulative=True, batch_col="commit_version")
    bounds = [r[0] for r in silver.select(F.percentile_approx("commit_version", [0.3, 0.7])).collect()][0]
    pieces = [
        silver.where(F.col("commit_version") <= bounds[0]),
        silver.where((F.col("commit_version") > bounds[0]) & (F.col("commit_version") <= bounds[1])),
        silver.where(F.col("commit_version") > bounds[1]),
    ]
    for i, piece in enumerate(pieces):
        writer.write_batch(piece, i)
    writer.write_batch(pieces[1], 1)  # a replayed batch changes nothing
    got_aggs = spark.read.parquet(cfg.gold_cumulative_aggregates).select(
        "event_date", "currency", "total_amount", "tx_count", "avg_amount", "distinct_users")
    assert_same(got_aggs, sf001, gr.GOLD_CUMULATIVE_AGGREGATES_SQL)
    got_top = spark.read.parquet(cfg.gold_cumulative_top_users).select(
        "event_date", "currency", "user_id", "amount_sum", "tx_count", "rank")
    assert_same(got_top, sf001, sr.TOP_USERS_DAILY_SQL)


def test_per_batch_and_cumulative_worked_example(spark):
    """Two batches on one day: per-batch top users differ from the whole day's."""
    import datetime as dt

    rows = [
        (0, "u1", 60.0), (0, "u2", 20.0), (0, "u2", 30.0),
        (1, "u3", 70.0), (1, "u2", 50.0),
    ]
    day = dt.date(2025, 6, 1)
    df = spark.createDataFrame(
        [(f"t{i}", u, a, "USD", day, v) for i, (v, u, a) in enumerate(rows)],
        "transaction_id string, user_id string, amount double, currency string, event_date date, commit_version long",
    )
    cfg = LedgerConfig(root=shared_work_dir(spark, "gold-example"), top_k=1)
    writer = GoldWriter(spark, cfg, cumulative=True, batch_col="commit_version")
    writer.write_batch(df.where("commit_version = 0"), 0)
    writer.write_batch(df.where("commit_version = 1"), 1)
    per_batch = sorted(
        (r.batch_id, r.user_id, r.amount_sum) for r in spark.read.parquet(cfg.gold_top_users).collect()
    )
    assert per_batch == [(0, "u1", 60.0), (1, "u3", 70.0)]
    agg = spark.read.parquet(cfg.gold_aggregates).orderBy("batch_id").collect()
    assert [(r.total_amount, r.tx_count, r.unique_users) for r in agg] == [(110.0, 3, 3), (120.0, 2, 2)]
    cum = spark.read.parquet(cfg.gold_cumulative_aggregates).collect()[0]
    assert (cum.total_amount, cum.tx_count, cum.avg_amount, cum.distinct_users) == (230.0, 5, 46.0, 3)
    top = spark.read.parquet(cfg.gold_cumulative_top_users).collect()
    assert [(r.user_id, r.amount_sum, r.rank) for r in top] == [("u2", 100.0, 1)]


def test_refresh_every_few_batches_gives_same_tables(spark, sf001):
    silver = read_table(spark, sf001, "tx_silver")
    cfg = LedgerConfig(root=shared_work_dir(spark, "gold-refresh"))
    writer = GoldWriter(spark, cfg, cumulative=True, batch_col="commit_version", refresh_every=2)
    cuts = [r[0] for r in silver.select(F.percentile_approx("commit_version", [0.25, 0.5, 0.75])).collect()][0]
    bounds = [-1, *cuts, 10**12]
    for i in range(4):
        piece = silver.where((F.col("commit_version") > bounds[i]) & (F.col("commit_version") <= bounds[i + 1]))
        writer.write_batch(piece, i)
    writer.refresh_pending()
    got = spark.read.parquet(cfg.gold_cumulative_aggregates).select(
        "event_date", "currency", "total_amount", "tx_count", "avg_amount", "distinct_users")
    assert_same(got, sf001, gr.GOLD_CUMULATIVE_AGGREGATES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_silver_reconciliation_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(gr.gold_silver_reconciliation(spark, d), d, gr.GOLD_SILVER_RECONCILIATION_SQL)


def test_late_commit_reaches_the_whole_day(spark):
    import datetime as dt

    day = dt.datetime(2025, 6, 3, 12)
    for refresh_every in (1, 3):
        cfg = LedgerConfig(root=shared_work_dir(spark, "gold-late"))
        writer = GoldWriter(spark, cfg, cumulative=True, refresh_every=refresh_every)
        for batch, amount in ((7, 10.0), (3, 5.0), (3, 6.0)):
            rows = [(f"t{batch}", "u", amount, "USD", "", day, day.date())]
            schema = "transaction_id string, user_id string, amount double, currency string, timestamp string, event_ts_utc timestamp, event_date date"
            writer.write_batch(spark.createDataFrame(rows, schema), batch)
        writer.refresh_pending()
        assert spark.read.parquet(cfg.gold_cumulative_aggregates).first().total_amount == 16.0


def test_gold_stream_resumes_from_its_checkpoint(spark, sf001, tmp_path):
    prepare_session(spark)
    silver, cfg = spark.read.parquet(f"{sf001}/tx_silver.parquet"), LedgerConfig(root=shared_work_dir(spark, "gold-resume"))
    middle = silver.agg(F.percentile_approx("commit_version", 0.5)).first()[0]
    rows = lambda df: sorted(map(str, df.select(*gr.GOLD_AGG_COLUMNS).collect()))
    for part in (F.col("commit_version") <= middle, F.col("commit_version") > middle):
        silver.where(part).write.mode("append").parquet(str(tmp_path / "tx_silver.parquet"))
        got = rows(gr.run_gold_stream(spark, str(tmp_path), cfg))
    assert got == rows(gr.gold_job(spark, sf001))
    files = spark.read.parquet(cfg.gold_aggregates).inputFiles()
    gr.run_gold_stream(spark, str(tmp_path), cfg)
    assert spark.read.parquet(cfg.gold_aggregates).inputFiles() == files
