"""Jobs that write the pipeline's tables and return what they wrote.

Every job writes under a fresh folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``) and returns the written table read back
from storage, so each stage reads the previous stage's table rather than an
in-memory result.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.functions.rules import REASONS
from paylake.operators import microbatch as mb
from paylake.operators import synthetic
from paylake.operators.trace import TRACE_COLUMNS, trace_records
from paylake.operators.ingest import parse_events
from paylake.operators.quality import quarantined_rows, valid_rows, validate
from paylake.schemas import (
    BRONZE_COLUMNS,
    BRONZE_STREAM_SCHEMA,
    BRONZE_TABLE_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_TABLE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_STREAM_SCHEMA,
    SILVER_TABLE_SCHEMA,
)
from paylake.sources import topic
from paylake.sources.sinks import is_folder, path_exists, rewrite_dates, write_run
from paylake.sources.tables import read_path, read_stream, read_table, table_path
from paylake.streaming.bronze import BronzeIngest, read_topic_export, start_bronze
from paylake.streaming.gold import GoldWriter, start_gold
from paylake.streaming.silver import SilverReplay, start_silver
from paylake.plans.stream_reports import STREAM_DEDUP_SQL

# Date range rebuilt by the Silver backfill report.
BACKFILL_FIRST = dt.date(2025, 6, 10)
BACKFILL_LAST = dt.date(2025, 6, 12)
# Seed of the synthetic load-test feed.
GENERATOR_SEED = 42


def run_bronze_stream(spark: SparkSession, records_folder: str, cfg: LedgerConfig,
                      glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Run the Bronze stream over every record available now; return Bronze."""
    records = read_topic_export(spark, records_folder, glob, recursive=recursive)
    query = start_bronze(spark, records, cfg, available_now=True)
    query.awaitTermination()
    return read_path(spark, cfg.bronze, cfg.table_format, BRONZE_TABLE_SCHEMA)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exported topic records, one file or a folder of files, into a new Bronze table."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "bronze"))
    export = table_path(data_dir, "tx_messages")
    if is_folder(spark, export):
        bronze = run_bronze_stream(spark, export, cfg)
    else:
        # A stream reads folders only, so a single file is picked by its name.
        bronze = run_bronze_stream(spark, data_dir, cfg, glob="tx_messages.parquet")
    return bronze.select(*BRONZE_COLUMNS)


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver stage over every landed Bronze batch; return Silver."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "silver"))
    SilverReplay(spark, cfg).run(read_table(spark, data_dir, "tx_bronze"))
    return read_path(spark, cfg.silver, cfg.table_format, SILVER_TABLE_SCHEMA).select(*SILVER_COLUMNS)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records to Bronze to Silver to Gold; return the top users table.

    Each stage reads the table the previous stage wrote. The Bronze table
    lands as one batch and Silver treats it as one landing batch, so no row
    is late; Gold ranks users over that one Silver batch.
    """
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "medallion"))
    BronzeIngest(spark, cfg).write_batch(read_table(spark, data_dir, "tx_messages"), 0)
    bronze = read_path(spark, cfg.bronze, cfg.table_format, BRONZE_TABLE_SCHEMA)
    landed = bronze.select(*EVENT_FIELDS, F.lit(0).cast("timestamp").alias("ingested_at"))
    SilverReplay(spark, cfg).run(landed)
    silver = read_path(spark, cfg.silver, cfg.table_format, SILVER_TABLE_SCHEMA).select(*SILVER_COLUMNS)
    GoldWriter(spark, cfg).write_batch(silver, 0)
    return spark.read.parquet(cfg.gold_top_users).select(
        "event_date", "currency", "user_id", "amount_sum", "tx_count", "rank"
    )


def run_traced(messages: DataFrame, cfg: LedgerConfig, run_no: int = 0) -> DataFrame:
    """Land topic records in Silver and quarantine as one batch, and store where each one went.

    Both tables are written from the stored trace, so they hold exactly the records that it
    says they hold, also when a stopped run is repeated under its number. Returns the trace.
    """
    spark, path = messages.sparkSession, cfg.path("trace")
    traced = trace_records(messages, cfg.allowed_currencies, cfg.source_tz).withColumnRenamed("broker_ts", "ingested_at")
    write_run(traced, path, run_no, [])
    stored = read_path(spark, path, schema=traced.schema.add("run", "long")).where(F.col("run") == run_no)
    silver = valid_rows(stored.where("outcome = 'silver'")).select(*SILVER_COLUMNS, "ingested_at")
    write_run(silver, cfg.silver, run_no, ["event_date"], cfg.table_format)
    rejected = quarantined_rows(stored).select(*QUARANTINE_COLUMNS, "ingested_at")
    write_run(rejected, cfg.quarantine, run_no, ["event_date"], cfg.table_format)
    return stored


def record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every topic record ended: in Silver, in quarantine, or as a duplicate of which record."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "trace"))
    return run_traced(read_table(spark, data_dir, "tx_messages"), cfg).select(*TRACE_COLUMNS)


def backfill_silver(
    bronze: DataFrame, silver_path: str, first: dt.date, last: dt.date, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild the Silver partitions of ``first .. last`` from all of Bronze.

    Every valid row takes part in deduplication (an id's surviving copy is
    its earliest landing, whatever its date); only the survivors dated in
    the range are written. They replace all that the Silver job's runs hold
    for those dates, also where a date has no valid rows any more, and nothing
    else. No row is late in a backfill. Returns the rows written.
    """
    spark = bronze.sparkSession
    valid = valid_rows(validate(bronze)).select(*SILVER_COLUMNS, "ingested_at")
    kept = mb.first_arrivals(valid).where(F.col("event_date").between(F.lit(first), F.lit(last)))
    in_range = kept.select(*SILVER_COLUMNS, "ingested_at")
    if path_exists(spark, silver_path):
        dates = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
        table = read_path(spark, silver_path, fmt, SILVER_TABLE_SCHEMA)
        rewrite_dates(table, silver_path, dates, lambda _: in_range.withColumn("run", F.lit(0).cast("long")), fmt)
    else:
        write_run(in_range, silver_path, 0, ["event_date"], fmt)
    return in_range.select(*SILVER_COLUMNS)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2025-06-10 .. 2025-06-12 into a Silver table; return those dates."""
    prepare_session(spark)
    bronze = read_table(spark, data_dir, "tx_bronze")
    path = shared_work_dir(spark, "backfill") + "/silver"
    backfill_silver(bronze, path, BACKFILL_FIRST, BACKFILL_LAST)
    written = spark.read.parquet(path)
    return written.where(
        F.col("event_date").between(F.lit(BACKFILL_FIRST), F.lit(BACKFILL_LAST))
    ).select(*SILVER_COLUMNS)


def publish_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver events as messages, read them back and parse them."""
    prepare_session(spark)
    silver = read_table(spark, data_dir, "tx_silver").select(*EVENT_FIELDS)
    folder = shared_work_dir(spark, "topic") + "/messages"
    return topic.roundtrip(silver, folder)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic valid events sized and timed after the Silver table."""
    prepare_session(spark)
    return synthetic.generate_like(read_table(spark, data_dir, "tx_silver"), GENERATOR_SEED)


def run_generated_feed(events: DataFrame, cfg: LedgerConfig, topic_folder: str) -> DataFrame:
    """Publish events to a topic folder and stream them through all stages; count what each holds.

    Each stage streams the table of the one before it. Amounts should add up to the same
    total everywhere, and nothing should be rejected, late or repeated.
    """
    spark = events.sparkSession
    topic.publish_in_order(events, topic_folder)
    bronze = run_bronze_stream(spark, topic_folder, cfg)
    landed = read_stream(spark, cfg.bronze, BRONZE_STREAM_SCHEMA, cfg.table_format)
    for query in start_silver(spark, landed, cfg, available_now=True):
        query.awaitTermination()
    silver = read_stream(spark, cfg.silver, SILVER_STREAM_SCHEMA, cfg.table_format)
    start_gold(spark, silver, cfg, available_now=True).awaitTermination()

    messages = parse_events(spark.read.parquet(topic_folder))
    stored = lambda path, schema: read_path(spark, path, cfg.table_format, schema)
    gold = spark.read.format(cfg.table_format).load(cfg.gold_aggregates)
    stages = {
        "topic": messages,
        "bronze": bronze,
        "silver": stored(cfg.silver, SILVER_STREAM_SCHEMA),
        "quarantine": stored(cfg.quarantine, EVENT_SCHEMA),
    }
    count = F.count(F.lit(1))
    totals = [rows.agg(count.alias("n"), F.sum("amount").alias("total")).withColumn("stage", F.lit(stage)) for stage, rows in stages.items()]
    totals.append(gold.agg(F.sum("tx_count").alias("n"), F.sum("total_amount").alias("total")).withColumn("stage", F.lit("gold")))
    report = reduce(DataFrame.unionByName, totals)
    return report.select("stage", F.coalesce("n", F.lit(0)).alias("transactions"), F.coalesce("total", F.lit(0.0)).alias("total_amount"))


def generated_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream as many generated events as Silver holds through all stages, under the environment's settings.

    Tables go to a fresh folder unless the environment names another place.
    """
    prepare_session(spark)
    folder = shared_work_dir(spark, "generated-feed")
    cfg = LedgerConfig.from_env({"DATA_ROOT": folder, **os.environ})
    return run_generated_feed(generate_transactions(spark, data_dir), cfg, f"{folder}/topic")


def quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver stage over every landed batch; return its quarantine table."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "quarantine"))
    SilverReplay(spark, cfg).run(read_table(spark, data_dir, "tx_bronze"))
    return read_path(spark, cfg.quarantine, cfg.table_format, QUARANTINE_TABLE_SCHEMA).select(
        *QUARANTINE_COLUMNS
    )


def silver_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver stage's per-landing-batch log: rows in, valid, late, written, threshold."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "silver-log"))
    log = SilverReplay(spark, cfg).run(read_table(spark, data_dir, "tx_bronze"))
    return log.select(
        "ingested_at",
        F.col("batch_no").cast("long").alias("batch_no"),
        "input_rows",
        "valid_rows",
        "max_event_ts",
        "threshold",
        "late_rows",
        "written",
    )


def silver_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver stage's stored batch metrics: rows written, late rows and rejects per reason."""
    prepare_session(spark)
    replay = SilverReplay(spark, LedgerConfig(root=shared_work_dir(spark, "silver-metrics")))
    replay.run(read_table(spark, data_dir, "tx_bronze"))
    reasons = [reason.lower() for reason in REASONS]
    return replay.metrics().select("ingested_at", F.col("written").alias("valid_rows"), "late_rows", "rejected_rows", *reasons)


def gold_top_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold writer over every Silver commit; return its top-users table."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "gold-top"))
    silver = read_table(spark, data_dir, "tx_silver")
    GoldWriter(spark, cfg, batch_col="commit_version").write_batch(silver, 0)
    return spark.read.parquet(cfg.gold_top_users).select(
        "batch_id", "event_date", "currency", "user_id", "amount_sum", "tx_count", "rank"
    )


SILVER_BACKFILL_SQL = (
    "SELECT * FROM ("
    + STREAM_DEDUP_SQL
    + ") WHERE event_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-12'"
).replace(", f.ingested_at", "")

# Publishing and parsing back gives every Silver event unchanged.
PUBLISH_ROUNDTRIP_SQL = "SELECT transaction_id, user_id, amount, currency, timestamp FROM tx_silver"
