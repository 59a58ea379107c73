"""Compaction of tables as the pipeline's jobs write them. All records are made up for the tests."""
import datetime as dt
import os

from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.schemas import BRONZE_TABLE_SCHEMA
from paylake.sources.compaction import compact_table
from paylake.sources.tables import read_path
from paylake.streaming.bronze import TOPIC_RECORD_SCHEMA, BronzeIngest


def _land(spark, cfg, batch, offsets):
    value = lambda o: bytearray(b'{"user_id":"u","timestamp":"2025-06-0%dT10:00:00Z"}' % (1 + o % 2)) if o % 3 else None
    rows = [(0, o, dt.datetime(2025, 6, 1), None, value(o), None) for o in offsets]
    BronzeIngest(spark, cfg).write_batch(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), batch)


def test_runs_of_a_date_become_one_and_ingest_goes_on(spark):
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "compact-bronze"))
    for batch in range(3):
        _land(spark, cfg, batch, range(batch * 10, batch * 10 + 10))
    bronze = lambda: read_path(spark, cfg.bronze, schema=BRONZE_TABLE_SCHEMA)
    before, files = bronze().drop("run").collect(), len(bronze().inputFiles())
    done = compact_table(spark, cfg.bronze)
    assert {d["partition"] for d in done} == {"event_date=2025-06-01", "event_date=2025-06-02", "event_date=__HIVE_DEFAULT_PARTITION__"}
    assert sorted(map(str, bronze().drop("run").collect())) == sorted(map(str, before))
    assert len(bronze().inputFiles()) == 3 < files
    assert compact_table(spark, cfg.bronze) == []
    _land(spark, cfg, 3, range(25, 35))
    assert sorted(r.msg_offset for r in bronze().collect()) == list(range(35))


def test_removed_partitions_stay_removed_and_equal_rows_are_spread(spark, tmp_path):
    path = str(tmp_path / "table")
    same = spark.range(40_000).select(F.lit(None).cast("string").alias("a"), (F.col("id") % 2).alias("event_date"))
    same.repartition(12).write.partitionBy("event_date").parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "table" / "event_date=0").glob("*.parquet"))
    assert compact_table(spark, path, target_file_bytes=size // 4 + 1)[0]["files_after"] == 4
    counts = spark.read.parquet(path).groupBy(F.input_file_name(), "event_date").count().collect()
    assert len(counts) > 2 and max(r["count"] for r in counts) < 20_000
    os.rename(f"{path}/event_date=1", tmp_path / "removed")
    compact_table(spark, path)
    assert spark.read.parquet(path).select("event_date").distinct().collect() == [(0,)]


def test_a_stream_passes_over_old_files_that_were_compacted(spark, tmp_path):
    path, out = str(tmp_path / "table"), str(tmp_path / "out")
    spark.range(6).selectExpr("id", "1 AS event_date").repartition(3).write.partitionBy("event_date").parquet(path)
    spark.range(6, 8).selectExpr("id", "2 AS event_date").coalesce(1).write.mode("append").partitionBy("event_date").parquet(path)
    month_ago = dt.datetime.now().timestamp() - 30 * 86_400
    for file in (tmp_path / "table" / "event_date=1").glob("*.parquet"):
        os.utime(file, (month_ago, month_ago))

    def run():
        rows = spark.readStream.schema("id long, event_date int").parquet(path)
        query = rows.writeStream.option("checkpointLocation", f"{out}/state").trigger(availableNow=True).format("parquet").start(f"{out}/rows")
        query.awaitTermination()
        return spark.read.parquet(f"{out}/rows").count()

    first = run()
    assert [d["partition"] for d in compact_table(spark, path)] == ["event_date=1"]
    assert run() == first
