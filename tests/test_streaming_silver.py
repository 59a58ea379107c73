"""The live Silver stream on a scripted feed, one file per micro-batch.

The events are made up for the test: ids a..i on one day, staged as seven
files with increasing modification times and read one file per batch.
"""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.schemas import BRONZE_LANDED_SCHEMA
from paylake.streaming.silver import BatchMetrics, start_silver

BATCHES = [
    [("a", "10:00"), ("a", "10:00"), ("b", "10:30")],
    [("c", "15:00"), ("a", "10:05")],
    [("d", "11:00")],
    [("e", "11:00"), ("f", "13:00"), ("g", "13:01")],
    [("h", "20:00")],
    [("i", "20:01")],
    [("a", "20:02")],
]


def _stage(spark, folder):
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for n, batch in enumerate(BATCHES):
        rows = [
            (tid, "1001", 10.0, "USD", f"2024-01-05T{hm}:00Z", dt.datetime(2024, 1, 5, 21, n))
            for tid, hm in batch
        ]
        part = os.path.join(folder, f"batch-{n}")
        spark.createDataFrame(rows, BRONZE_LANDED_SCHEMA).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"batch-{n}.parquet")
                os.rename(os.path.join(part, f), target)
                os.utime(target, (now + n * 10, now + n * 10))


def _run(spark, bounded):
    prepare_session(spark)
    root = shared_work_dir(spark, "silver-stream")
    feed = os.path.join(root, "feed")
    _stage(spark, feed)
    cfg = LedgerConfig(root=root)
    stream = (
        spark.readStream.schema(BRONZE_LANDED_SCHEMA)
        .option("maxFilesPerTrigger", "1")
        .option("pathGlobFilter", "*.parquet")
        .parquet(feed)
    )
    metrics = BatchMetrics(spark, cfg)
    spark.streams.addListener(metrics)
    queries = start_silver(spark, stream, cfg, bounded=bounded, available_now=True, state_partitions=2)
    for query in queries:
        query.awaitTermination()
        metrics.wait_for(query)
    spark.streams.removeListener(metrics)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ids = sorted(r.transaction_id for r in spark.read.parquet(cfg.silver).collect())
    return ids, metrics, cfg


def test_unbounded_dedup_and_late_rows(spark):
    ids, metrics, _ = _run(spark, bounded=False)
    assert ids == ["a", "b", "c", "d", "g", "h", "i"]
    silver = {r.batch_id: (r.valid_rows, r.late_rows) for r in metrics.read("silver").collect()}
    assert set(silver) >= set(range(7)) and sum(v for v, _ in silver.values()) == 7
    assert sum(late for _, late in silver.values()) == 2
    quarantine = metrics.read("quarantine").collect()
    assert len(quarantine) == 7 and sum(r.rejected_rows for r in quarantine) == 0


def test_bounded_dedup_lets_expired_id_pass(spark):
    ids, _, _ = _run(spark, bounded=True)
    assert ids == ["a", "a", "b", "c", "d", "g", "h", "i"]


def test_restart_adds_nothing(spark):
    ids, _, cfg = _run(spark, bounded=False)
    stream = spark.readStream.schema(BRONZE_LANDED_SCHEMA).parquet(os.path.join(cfg.root, "feed"))
    s, qq = start_silver(spark, stream, cfg, available_now=True)
    s.awaitTermination()
    qq.awaitTermination()
    again = sorted(r.transaction_id for r in spark.read.parquet(cfg.silver).collect())
    assert again == ids
    quarantine_schema = "transaction_id string, validation_reason string, event_date date"
    assert spark.read.schema(quarantine_schema).parquet(cfg.quarantine).count() == 0
    assert spark.read.parquet(cfg.silver).where(F.col("event_date").isNull()).count() == 0


def test_silver_stream_starts_before_bronze_has_data(spark):
    from paylake.schemas import BRONZE_STREAM_SCHEMA
    from paylake.sources.tables import read_stream

    prepare_session(spark)
    root = shared_work_dir(spark, "silver-empty-start")
    cfg = LedgerConfig(root=root)
    os.makedirs(cfg.bronze, exist_ok=True)
    s, q = start_silver(spark, read_stream(spark, cfg.bronze, BRONZE_STREAM_SCHEMA), cfg, available_now=True)
    s.awaitTermination()
    q.awaitTermination()
    rows = [("t1", "1001", 5.0, "USD", "2024-01-05T10:00:00Z", dt.datetime(2024, 1, 5, 10), dt.date(2024, 1, 5), 0)]
    spark.createDataFrame(rows, BRONZE_STREAM_SCHEMA).write.mode("append").partitionBy("event_date", "run").parquet(cfg.bronze)
    s, q = start_silver(spark, read_stream(spark, cfg.bronze, BRONZE_STREAM_SCHEMA), cfg, available_now=True)
    s.awaitTermination()
    q.awaitTermination()
    assert [r.transaction_id for r in spark.read.parquet(cfg.silver).collect()] == ["t1"]
