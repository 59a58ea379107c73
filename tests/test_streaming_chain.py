"""The three live stages chained through their tables, started from the command line."""

import os

from pyspark.sql import functions as F

from paylake.__main__ import main
from paylake.config import LedgerConfig, shared_work_dir
from paylake.operators import gold
from paylake.sources.tables import read_table


def test_live_chain(spark, sf001, monkeypatch):
    root = shared_work_dir(spark, "live-chain")
    export = os.path.join(root, "topic-export")
    read_table(spark, sf001, "tx_messages").write.parquet(export)
    monkeypatch.setenv("DATA_ROOT", root)
    main(["bronze", "--available-now", "--topic-export", export])
    main(["silver", "--available-now"])
    main(["gold", "--available-now", "--cumulative", "--refresh-every", "3"])
    cfg = LedgerConfig.from_env()

    messages = read_table(spark, sf001, "tx_messages")
    bronze = spark.read.parquet(cfg.bronze)
    assert bronze.count() == messages.select("topic_part", "msg_offset").distinct().count()

    silver = spark.read.parquet(cfg.silver)
    n = silver.count()
    assert n > 0 and silver.select("transaction_id").distinct().count() == n

    per_batch = spark.read.parquet(cfg.gold_aggregates)
    summed = per_batch.groupBy("event_date", "currency").agg(F.sum("tx_count").alias("n"))
    direct = silver.groupBy("event_date", "currency").agg(F.count(F.lit(1)).alias("n"))
    assert summed.exceptAll(direct).count() == 0 and direct.exceptAll(summed).count() == 0

    cumulative = spark.read.parquet(cfg.gold_cumulative_aggregates).select(
        "event_date", "currency", "tx_count", "distinct_users")
    whole = gold.cumulative_aggregates(gold.batch_user_totals(silver.withColumn("batch_id", F.lit(0)))).select(
        "event_date", "currency", "tx_count", "distinct_users")
    assert cumulative.exceptAll(whole).count() == 0 and whole.exceptAll(cumulative).count() == 0

    # A second scheduled run with nothing new changes no table.
    main(["bronze", "--available-now", "--topic-export", export])
    main(["silver", "--available-now"])
    assert spark.read.parquet(cfg.bronze).count() == bronze.count()
    assert spark.read.parquet(cfg.silver).count() == n
