"""Corrections of stored tables: erasing a user, merging late rows, judging rejects again.

Each correction rewrites only the dates that it changes and then restates those
dates in Gold. Rows added to Silver get a run number below zero, so they never meet
the runs of the Silver job. Every correction may be stopped and run again: rows reach
their new place before they leave the old one, and ids already in Silver are not added.

Streams that follow a table's files take rewritten files for new rows. Stop the jobs
that read the table before a correction and start them on new checkpoints after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, ensure_checkpoint_dir, prepare_session, shared_work_dir
from paylake.operators import microbatch as mb
from paylake.operators.quality import quarantined_rows, valid_rows, validate
from paylake.plans.stream_reports import BRONZE_JUDGED_SQL, FIRST_COPY_SQL
from paylake.schemas import QUARANTINE_TABLE_SCHEMA, SILVER_COLUMNS, SILVER_TABLE_SCHEMA
from paylake.sources.sinks import dates_with, path_exists, rewrite_dates, write_run
from paylake.sources.tables import read_path, read_table
from paylake.streaming.gold import GoldWriter
from paylake.streaming.silver import SilverReplay

# Currencies accepted when quarantined rows are judged again.
WIDENED_CURRENCIES = "USD,ARS,EUR,BRL,GBP"
# A date whose Gold rows no longer follow from Silver, under a name of its own.
NOTED_DATES = "note string, event_date date"


def stored_silver(spark: SparkSession, cfg: LedgerConfig) -> DataFrame:
    return read_path(spark, cfg.silver, cfg.table_format, SILVER_TABLE_SCHEMA)


def note_dates(spark: SparkSession, cfg: LedgerConfig, dates: list) -> None:
    """Note, before Silver changes, which dates Gold must be restated for."""
    if dates:
        noted = spark.createDataFrame([(uuid.uuid4().hex, date) for date in dates], NOTED_DATES)
        noted.write.mode("append").parquet(cfg.path("state/dates_to_restate"))


def restate_noted(spark: SparkSession, cfg: LedgerConfig) -> None:
    """Restate Gold for every noted date, also those that a stopped correction left."""
    path, done_path = cfg.path("state/dates_to_restate"), cfg.path("state/dates_restated")
    if not path_exists(spark, path):
        return
    noted = spark.read.schema(NOTED_DATES).parquet(path)
    if path_exists(spark, done_path):
        noted = noted.join(spark.read.schema(NOTED_DATES).parquet(done_path), "note", "left_anti")
    notes = noted.collect()
    if notes:
        cumulative = path_exists(spark, cfg.gold_user_batches)
        dates = list({r["event_date"] for r in notes})
        GoldWriter(spark, cfg, cumulative).restate(stored_silver(spark, cfg), dates)
        spark.createDataFrame(notes, NOTED_DATES).write.mode("append").parquet(done_path)


def add_to_silver(spark: SparkSession, cfg: LedgerConfig, rows: DataFrame) -> DataFrame:
    """Add valid rows whose transaction id Silver lacks, one per id, the earliest landed; return those added.

    Silver's ids are probed by the new rows' ids, so Silver itself is not shuffled.
    Gold is restated for the dates that gained rows.
    """
    ensure_checkpoint_dir(spark)
    new = mb.first_arrivals(rows.select(*SILVER_COLUMNS, "ingested_at")).checkpoint(eager=True)
    silver = stored_silver(spark, cfg)
    run_no = min(silver.agg(F.min("run")).first()[0] or 0, 0) - 1
    known = silver.select("transaction_id").join(new.select("transaction_id"), "transaction_id", "left_semi")
    new = new.join(known.distinct(), "transaction_id", "left_anti").checkpoint(eager=True)
    dates = [r[0] for r in new.select("event_date").distinct().collect()]
    if dates:
        note_dates(spark, cfg, dates)
        write_run(new.select(*SILVER_COLUMNS, "ingested_at"), cfg.silver, run_no, ["event_date"], cfg.table_format)
    restate_noted(spark, cfg)
    return new


def merge_late_rows(spark: SparkSession, cfg: LedgerConfig, bronze: DataFrame) -> DataFrame:
    """Merge the valid rows that the Silver job dropped as late; return those added.

    The job's own log says which rows were late. A second run adds nothing.
    """
    log = SilverReplay(spark, cfg).log()
    thresholds = log.groupBy("ingested_at").agg(F.max_by(F.struct("batch_no", "threshold"), "run").alias("at"))
    thresholds, n_batches = mb.materialize_summary(thresholds.select("ingested_at", "at.*"))
    judged = mb.judge_lateness(validate(bronze, cfg.allowed_currencies, cfg.source_tz), thresholds, n_batches)
    return add_to_silver(spark, cfg, valid_rows(judged.where("late"))).select(*SILVER_COLUMNS)


def reprocess_quarantine(spark: SparkSession, cfg: LedgerConfig, allowed: str | Sequence[str]) -> DataFrame:
    """Judge quarantined rows again under other accepted currencies; return the rows added to Silver.

    Rows that pass are added to Silver unless it has their id, and then leave the
    quarantine. The others stay, repeats included, with the reason they fail for now.
    """
    table = read_path(spark, cfg.quarantine, cfg.table_format, QUARANTINE_TABLE_SCHEMA)
    stored = {"old_reason": F.col("validation_reason"), "stored_date": F.col("event_date")}
    judged = validate(
        table.withColumns(stored).drop("event_ts_utc", "validation_reason", "raw_payload"), allowed, cfg.source_tz
    )
    added = add_to_silver(spark, cfg, valid_rows(judged))
    dates = dates_with(judged, ~F.col("validation_reason").eqNullSafe(F.col("old_reason")))
    rest = lambda rows: quarantined_rows(rows).withColumn("event_date", F.col("stored_date")).select(*table.columns)
    rewrite_dates(judged, cfg.quarantine, [r["event_date"] for r in dates], rest, cfg.table_format)
    return added.select(*SILVER_COLUMNS)


def erase_user(spark: SparkSession, cfg: LedgerConfig, user_id: str) -> DataFrame:
    """Delete a user's rows from Bronze, quarantine and Silver; report rows removed and left per date.

    Rows belong to the user if their id, without spaces around it, is exactly
    ``user_id``. Gold is restated from the Silver rows that are left. Raises if a row
    of the user remains. A second run removes nothing.
    """
    tables = {"bronze": cfg.bronze, "quarantine": cfg.quarantine, "silver": cfg.silver}
    own = F.coalesce(F.trim("user_id") == F.lit(user_id), F.lit(False))
    report = []
    for name, path in tables.items():
        table = spark.read.format(cfg.table_format).load(path)
        found = dates_with(table, own)
        dates = [r["event_date"] for r in found]
        if name == "silver":
            note_dates(spark, cfg, dates)
        rewrite_dates(table, path, dates, lambda rows: rows.where(~own), cfg.table_format)
        report += [(name, r["event_date"], r["wanted"], r["n_rows"] - r["wanted"]) for r in found]
        if found and not spark.read.format(cfg.table_format).load(path).where(own).isEmpty():
            raise RuntimeError(f"{name} still holds rows of the erased user")
    restate_noted(spark, cfg)
    return spark.createDataFrame(report, "table_name string, event_date date, rows_removed long, rows_left long")


def _silver_of(spark: SparkSession, data_dir: str, purpose: str) -> tuple[LedgerConfig, DataFrame]:
    """Tables that the Silver job makes of all of Bronze."""
    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, purpose))
    bronze = read_table(spark, data_dir, "tx_bronze")
    SilverReplay(spark, cfg).run(bronze)
    return cfg, bronze


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job, then merge what it dropped as late; return the merged rows."""
    cfg, bronze = _silver_of(spark, data_dir, "late-merge")
    return merge_late_rows(spark, cfg, bronze)


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job, accept more currencies, judge its rejects again; return Silver."""
    cfg, _ = _silver_of(spark, data_dir, "reprocess")
    reprocess_quarantine(spark, cfg, WIDENED_CURRENCIES)
    return stored_silver(spark, cfg).select(*SILVER_COLUMNS)


# Late rows whose id no row in time has, one per id, the earliest landed.
SILVER_LATE_MERGE_SQL = BRONZE_JUDGED_SQL + FIRST_COPY_SQL.format(
    extra="", source="judged", late=" AND late AND transaction_id NOT IN"
    " (SELECT transaction_id FROM judged WHERE validation_reason IS NULL AND NOT late)"
)

# The transaction ids that Silver holds once rejects in BRL and GBP are accepted.
QUARANTINE_REPROCESS_IDS_SQL = (
    BRONZE_JUDGED_SQL
    + """
SELECT DISTINCT transaction_id FROM judged
WHERE (validation_reason IS NULL AND NOT late)
   OR (validation_reason = 'CURRENCY_INVALID' AND currency IN ('BRL', 'GBP') AND event_ts_utc IS NOT NULL)
"""
)
