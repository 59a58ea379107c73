"""Per-micro-batch reports of the Silver stream, computed over landed Bronze.

Bronze rows with equal ``ingested_at`` form one micro-batch of the Silver
stream. These reports give, for every landing batch, what the stream does
with it: lateness, deduplication, rows written and rejects, all from one
evaluation of the stream's semantics (``paylake.operators.microbatch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import prepare_session
from paylake.functions.rules import REASONS
from paylake.plans.bronze_reports import BRONZE_VALIDATED_SQL
from paylake.operators import microbatch as mb
from paylake.operators.quality import valid_rows, validate
from paylake.schemas import EVENT_FIELDS
from paylake.sources.tables import read_table


def _replay(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    prepare_session(spark)
    return mb.replay(validate(read_table(spark, data_dir, "tx_bronze")))


def watermark_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows, valid rows, latest event, threshold, late rows."""
    r = _replay(spark, data_dir)
    return mb.late_per_batch(r["summary"], r["judged"]).select(
        "ingested_at",
        F.col("batch_no").cast("long").alias("batch_no"),
        "input_rows",
        "valid_rows",
        "max_event_ts",
        "threshold",
        "late_rows",
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows the Silver stream drops as late, with their threshold."""
    r = _replay(spark, data_dir)
    return r["judged"].where(F.col("late")).select(
        "transaction_id", "event_ts_utc", "ingested_at", "threshold"
    )


def silver_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each landing batch adds to Silver."""
    r = _replay(spark, data_dir)
    return mb.written_per_batch(r["summary"], r["kept"]).select(
        "ingested_at", F.col("written").alias("valid_rows")
    )


def quarantine_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per landing batch and reason; rejects are never late or deduplicated."""
    prepare_session(spark)
    validated = validate(read_table(spark, data_dir, "tx_bronze"))
    per_reason = (
        validated.where(F.col("validation_reason").isNotNull())
        .groupBy("ingested_at", "validation_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    per_batch = per_reason.groupBy("ingested_at").agg(
        F.sum("rejected_rows").alias("batch_rejected")
    )
    return per_reason.join(per_batch, "ingested_at")


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows in = written + quarantined + duplicates + late."""
    r = _replay(spark, data_dir)
    counts = mb.late_per_batch(mb.written_per_batch(r["summary"], r["kept"]), r["judged"])
    return counts.select(
        "ingested_at",
        "input_rows",
        "written",
        (F.col("input_rows") - F.col("valid_rows")).alias("quarantined"),
        (F.col("valid_rows") - F.col("late_rows") - F.col("written")).alias("duplicates"),
        F.col("late_rows").alias("late"),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every valid id across batches, with no late drop."""
    prepare_session(spark)
    valid = valid_rows(validate(read_table(spark, data_dir, "tx_bronze")))
    kept = mb.first_arrivals(valid.select(*EVENT_FIELDS, "event_ts_utc", "event_date", "ingested_at"))
    return kept.select(*EVENT_FIELDS, "event_ts_utc", "event_date", "ingested_at")


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup with per-id state kept only within the watermark; ids may pass again."""
    r = _replay(spark, data_dir)
    kept = mb.bounded_first_arrivals(r["judged"])
    return kept.select(*EVENT_FIELDS, "event_ts_utc", "event_date", "ingested_at")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the Silver stream writes over the whole Bronze table."""
    r = _replay(spark, data_dir)
    return r["kept"].select(*EVENT_FIELDS, "event_ts_utc", "event_date")


# The same per-batch semantics in SQL: batches numbered in landing order,
# thresholds from the running maximum of batches up to n-2, first non-late
# arrival per id.
BRONZE_JUDGED_SQL = (
    BRONZE_VALIDATED_SQL.rstrip()
    + """,
batches AS (
  SELECT ingested_at, count(*) AS input_rows, CAST(count_if(validation_reason IS NULL) AS BIGINT) AS valid_rows,
         max(CASE WHEN validation_reason IS NULL THEN event_ts_utc END) AS max_event_ts
  FROM validated GROUP BY ingested_at),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY ingested_at) - 1 AS batch_no,
         max(max_event_ts) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 2 HOURS AS threshold
  FROM batches),
judged AS (
  SELECT v.*, n.batch_no, n.threshold,
         v.validation_reason IS NULL AND coalesce(v.event_ts_utc <= n.threshold, false) AS late
  FROM validated v JOIN numbered n USING (ingested_at))
"""
)

WATERMARK_PER_BATCH_SQL = (
    BRONZE_JUDGED_SQL
    + """
SELECT n.ingested_at, n.batch_no, n.input_rows, n.valid_rows, n.max_event_ts, n.threshold,
       (SELECT count(*) FROM judged j WHERE j.ingested_at = n.ingested_at AND j.late) AS late_rows
FROM numbered n
"""
)

STREAM_LATE_ROWS_SQL = (
    BRONZE_JUDGED_SQL
    + """
SELECT transaction_id, event_ts_utc, ingested_at, threshold FROM judged WHERE late
"""
)

QUARANTINE_BATCH_METRICS_SQL = (
    BRONZE_JUDGED_SQL
    + """
SELECT ingested_at, validation_reason, count(*) AS rejected_rows,
       CAST(sum(count(*)) OVER (PARTITION BY ingested_at) AS BIGINT) AS batch_rejected
FROM validated WHERE validation_reason IS NOT NULL
GROUP BY ingested_at, validation_reason
"""
)

_KEPT = """
, kept AS (
  SELECT transaction_id, min(ingested_at) AS ingested_at
  FROM judged WHERE validation_reason IS NULL AND NOT late
  GROUP BY transaction_id)
"""

SILVER_BATCH_METRICS_SQL = (
    BRONZE_JUDGED_SQL
    + _KEPT
    + """
SELECT n.ingested_at, (SELECT count(*) FROM kept k WHERE k.ingested_at = n.ingested_at) AS valid_rows
FROM numbered n
"""
)

BRONZE_SILVER_RECONCILIATION_SQL = (
    BRONZE_JUDGED_SQL
    + _KEPT
    + """
, per_batch AS (
  SELECT n.ingested_at, n.input_rows, n.valid_rows,
         (SELECT count(*) FROM kept k WHERE k.ingested_at = n.ingested_at) AS written,
         (SELECT count(*) FROM judged j WHERE j.ingested_at = n.ingested_at AND j.late) AS late
  FROM numbered n)
SELECT ingested_at, input_rows, written, input_rows - valid_rows AS quarantined,
       valid_rows - late - written AS duplicates, late
FROM per_batch
"""
)

SILVER_IDS_SQL = BRONZE_JUDGED_SQL + _KEPT + "SELECT transaction_id, ingested_at FROM kept"

SILVER_REPLAY_LOG_SQL = (
    BRONZE_JUDGED_SQL
    + _KEPT
    + """
SELECT n.ingested_at, n.batch_no, n.input_rows, n.valid_rows, n.max_event_ts, n.threshold,
       (SELECT count(*) FROM judged j WHERE j.ingested_at = n.ingested_at AND j.late) AS late_rows,
       (SELECT count(*) FROM kept k WHERE k.ingested_at = n.ingested_at) AS written
FROM numbered n
"""
)

SILVER_METRICS_TABLE_SQL = (
    BRONZE_JUDGED_SQL
    + _KEPT
    + """
SELECT ingested_at, (SELECT count(*) FROM kept k WHERE k.ingested_at = j.ingested_at) AS valid_rows,
       CAST(count_if(late) AS BIGINT) AS late_rows, count(validation_reason) AS rejected_rows,
       """
    + ", ".join(f"CAST(count_if(coalesce(validation_reason = '{r}', false)) AS BIGINT) AS {r.lower()}" for r in REASONS)
    + """
FROM judged j GROUP BY ingested_at
"""
)

# Whole Silver rows: the kept copy of an id is the smallest
# (ingested_at, user_id, amount, currency, timestamp, event_ts_utc, event_date)
# among its earliest non-late valid copies, as the job orders them.
FIRST_COPY_SQL = """
SELECT transaction_id, f.user_id, f.amount, f.currency, f.timestamp, f.event_ts_utc,
       f.event_date{extra}
FROM (
  SELECT transaction_id,
         min(struct_pack(ingested_at := ingested_at, user_id := user_id, amount := amount,
                         currency := currency, timestamp := timestamp,
                         event_ts_utc := event_ts_utc,
                         event_date := CAST(event_ts_utc AS DATE))) AS f
  FROM {source} WHERE validation_reason IS NULL{late}
  GROUP BY transaction_id)
"""

SILVER_JOB_SQL = BRONZE_JUDGED_SQL + FIRST_COPY_SQL.format(extra="", source="judged", late=" AND NOT late")

STREAM_DEDUP_SQL = BRONZE_VALIDATED_SQL + FIRST_COPY_SQL.format(
    extra=", f.ingested_at", source="validated", late=""
)
