import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.plans import corrections as co
from paylake.plans.pipeline_jobs import backfill_silver
from paylake.schemas import BRONZE_LANDED_SCHEMA
from paylake.sources.sinks import write_run
from paylake.streaming.gold import GoldWriter
from paylake.streaming.silver import SilverReplay
from tests.oracle import assert_same


def test_late_merge_matches_sql(spark, sf01):
    assert_same(co.silver_late_merge(spark, sf01), sf01, co.SILVER_LATE_MERGE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reprocessed_ids_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(co.quarantine_reprocess(spark, data).select("transaction_id"), data, co.QUARANTINE_REPROCESS_IDS_SQL)


def _files(spark, path):
    found = spark.read.parquet(path).select("event_date", F.input_file_name().alias("file")).distinct()
    return {(r.event_date, r.file) for r in found.collect()}


def _gold_equals_silver(spark, cfg):
    daily = spark.read.parquet(cfg.gold_aggregates).groupBy("event_date", "currency").agg(F.sum("tx_count"), F.round(F.sum("total_amount"), 2))
    silver = co.stored_silver(spark, cfg).groupBy("event_date", "currency").agg(F.count(F.lit(1)), F.round(F.sum("amount"), 2))
    assert {tuple(r) for r in daily.collect()} == {tuple(r) for r in silver.collect()}


# Every transaction below is made up for these tests.
def _row(i, day, hour, landed, user="1", currency="USD"):
    return (f"t{i}", user, 10.0 + i, currency, f"2025-06-0{day}T{hour:02}:00:00Z", dt.datetime(2025, 6, landed))


BRONZE = [
    _row(1, 1, 10, 1), _row(2, 2, 10, 2), _row(3, 3, 10, 3), _row(4, 4, 10, 4),
    _row(5, 1, 11, 5), _row(5, 2, 11, 6), _row(2, 1, 12, 6),  # late: an id twice, and an id that Silver has
    _row(6, 4, 11, 5, currency="BRL"), _row(6, 4, 12, 5, currency="BRL"), _row(4, 4, 11, 5, currency="GBP"), _row(7, 4, 11, 5, currency="XXX"),
    _row(8, 4, 12, 5, user=" 9 "), _row(9, 5, 12, 5, user="9"), _row(10, 4, 12, 5, user="09"), _row(11, 4, 12, 5, user="9", currency="XXX"),
]


@pytest.fixture
def ledger(spark):
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "corrections"))
    bronze = spark.createDataFrame(BRONZE, BRONZE_LANDED_SCHEMA)
    write_run(bronze.withColumn("event_date", F.to_date(F.substring("timestamp", 1, 10))), cfg.bronze, 0)
    SilverReplay(spark, cfg).run(bronze)
    GoldWriter(spark, cfg).write_batch(co.stored_silver(spark, cfg), 0)
    return cfg, bronze


def _ids(df):
    return sorted(r.transaction_id for r in df.collect())


def test_late_rows_are_merged_once(spark, ledger):
    cfg, bronze = ledger
    before, silver = _files(spark, cfg.gold_aggregates), _files(spark, cfg.silver)
    added = co.merge_late_rows(spark, cfg, bronze).collect()
    assert [(r.transaction_id, r.event_date) for r in added] == [("t5", dt.date(2025, 6, 1))]
    after = _files(spark, cfg.gold_aggregates)
    assert {d for d, _ in before ^ after} == {dt.date(2025, 6, 1)} and silver < _files(spark, cfg.silver)
    _gold_equals_silver(spark, cfg)
    assert co.merge_late_rows(spark, cfg, bronze).isEmpty()
    assert after == _files(spark, cfg.gold_aggregates)
    # The Silver job goes on as before and adds nothing twice.
    SilverReplay(spark, cfg).run(bronze)
    assert _ids(co.stored_silver(spark, cfg)) == sorted(["t1", "t2", "t3", "t4", "t5", "t8", "t9", "t10"])


def test_correction_stopped_halfway_is_completed(spark, ledger, monkeypatch):
    cfg, _ = ledger
    total = spark.read.parquet(cfg.quarantine).count()
    with monkeypatch.context() as patch:
        patch.setattr(co, "restate_noted", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            co.reprocess_quarantine(spark, cfg, co.WIDENED_CURRENCIES)
    assert spark.read.parquet(cfg.quarantine).count() == total
    assert co.reprocess_quarantine(spark, cfg, co.WIDENED_CURRENCIES).isEmpty()
    left = spark.read.parquet(cfg.quarantine)
    assert _ids(left) == ["t11", "t7"] and {r.validation_reason for r in left.collect()} == {"CURRENCY_INVALID"}
    ids = _ids(co.stored_silver(spark, cfg))
    assert ids.count("t6") == ids.count("t4") == 1 and len(ids) == len(set(ids))
    _gold_equals_silver(spark, cfg)


def test_erasure_rewrites_only_the_users_dates(spark, ledger):
    cfg, _ = ledger
    before = {path: _files(spark, path) for path in (cfg.bronze, cfg.silver)}
    report = {tuple(r) for r in co.erase_user(spark, cfg, "9").collect()}
    fourth, fifth = dt.date(2025, 6, 4), dt.date(2025, 6, 5)
    assert report == {("bronze", fourth, 2, 6), ("bronze", fifth, 1, 0), ("quarantine", fourth, 1, 4), ("silver", fourth, 1, 2), ("silver", fifth, 1, 0)}
    for path, files in before.items():
        assert {d for d, _ in files ^ _files(spark, path)} == {fourth, fifth}
    assert "t10" in _ids(co.stored_silver(spark, cfg)) and spark.read.parquet(cfg.bronze).where("trim(user_id) = '9'").isEmpty()
    _gold_equals_silver(spark, cfg)
    assert spark.read.parquet(cfg.gold_top_users).where("trim(user_id) = '9'").isEmpty()
    assert co.erase_user(spark, cfg, "9").isEmpty()


def test_rerun_that_puts_rows_elsewhere_leaves_none_behind(spark, ledger):
    """A Silver run stopped before its log was written chooses another copy of an id on its second try."""
    cfg, _ = ledger
    table = f"{cfg.root}/rerun"
    rows = lambda day: spark.createDataFrame([("a", dt.date(2025, 6, day))], "transaction_id string, event_date date")
    write_run(rows(9), table, 0)
    write_run(rows(1), table, 1)
    write_run(rows(2), table, 1)
    got = {(r.event_date.day, r.run) for r in spark.read.parquet(table).collect()}
    assert got == {(9, 0), (2, 1)}


def test_backfill_works_on_the_jobs_own_table(spark, ledger):
    """Bronze lost the only row of June 3; the backfill clears that day and leaves others as they are."""
    cfg, bronze = ledger
    before = _files(spark, cfg.silver)
    second, fourth = dt.date(2025, 6, 2), dt.date(2025, 6, 4)
    backfill_silver(bronze.where("transaction_id <> 't3'"), cfg.silver, second, fourth)
    rows = {(r.transaction_id, r.event_date.day) for r in co.stored_silver(spark, cfg).collect()}
    assert rows == {("t1", 1), ("t2", 2), ("t4", 4), ("t8", 4), ("t10", 4), ("t9", 5)}
    assert not {d for d, _ in before ^ _files(spark, cfg.silver)} - {second, dt.date(2025, 6, 3), fourth}
