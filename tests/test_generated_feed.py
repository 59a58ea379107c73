import datetime as dt

import pytest

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.operators.synthetic import generate
from paylake.plans import pipeline_jobs as pj
from paylake.sources.tables import read_path
from paylake.streaming.bronze import TOPIC_RECORD_SCHEMA, BronzeIngest


def _check(report, n):
    rows = {r.stage: (r.transactions, round(r.total_amount, 2)) for r in report.collect()}
    assert rows.pop("quarantine") == (0, 0.0)
    assert set(rows) == {"topic", "bronze", "silver", "gold"} and len(set(rows.values())) == 1 and rows["topic"][0] == n


def test_feed_of_silver_size(spark, sf001):
    _check(pj.generated_feed_run(spark, sf001), spark.read.parquet(f"{sf001}/tx_silver.parquet").count())


def test_environment_places_and_formats_the_tables(spark):
    prepare_session(spark)
    root = shared_work_dir(spark, "settings")
    places = {
        "BRONZE_OUTPUT_PATH": f"{root}/b", "SILVER_OUTPUT_PATH": f"{root}/s", "QUARANTINE_OUTPUT_PATH": f"{root}/q",
        "GOLD_OUTPUT_PATH": f"{root}/g", "BRONZE_CHECKPOINT_PATH": f"{root}/cb", "SILVER_CHECKPOINT_PATH": f"{root}/cs",
        "GOLD_CHECKPOINT_PATH": f"{root}/cg",
    }
    cfg = LedgerConfig.from_env({"DATA_ROOT": f"{root}/rest", "TABLE_FORMAT": "orc", "BRONZE_PARTITION_COL": "currency", **places})
    events = generate(spark, 500, 7, 1_750_000_000_000_000, span_seconds=100_000)
    _check(pj.run_generated_feed(events, cfg, f"{root}/topic"), 500)
    assert [r.currency for r in spark.read.orc(f"{root}/b/currency=USD").selectExpr("'USD' currency").distinct().collect()] == ["USD"]
    for name in "sg":
        assert not spark.read.orc(f"{root}/{name}" if name == "s" else f"{root}/g/aggregates_daily").isEmpty()


# The records are made up for this test.
def test_late_lower_offsets_land_once(spark):
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "offsets"))
    ingest = BronzeIngest(spark, cfg)

    def land(batch, *offsets):
        rows = [(0, o, dt.datetime(2025, 6, 1), None, bytearray(b'{"transaction_id": "t%d"}' % o), None) for o in offsets]
        ingest.write_batch(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), batch)

    land(0, 1, 2, 3, 9, 10, 11)
    land(1, 5, 6, 12, 10, 5)
    land(1, 5, 6, 12, 10, 5)
    land(2, *range(1, 14))
    landed = [r.msg_offset for r in read_path(spark, cfg.bronze).collect()]
    assert sorted(landed) == list(range(1, 14))


# The records are made up for this test.
def test_retried_batch_adds_only_what_its_failed_attempt_missed(spark, monkeypatch):
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "retry"))
    ingest = BronzeIngest(spark, cfg)
    files = lambda: set(read_path(spark, cfg.bronze).inputFiles())

    def land(batch, *offsets):
        rows = [(0, o, dt.datetime(2025, 6, 1), None, bytearray(b'{"user_id": "%d"}' % o), None) for o in offsets]
        ingest.write_batch(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), batch)

    land(0, 1, 2)
    # The attempt stops after its rows landed, before its offsets are noted.
    with monkeypatch.context() as stopped:
        stopped.setattr("paylake.streaming.bronze.write_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            land(1, 3, 4)
    before = files()
    land(1, 3, 4)
    assert files() == before
    land(1, 3, 4, 5)
    assert before < files()
    land(2, 6)
    assert sorted(r.msg_offset for r in read_path(spark, cfg.bronze).collect()) == [1, 2, 3, 4, 5, 6]
