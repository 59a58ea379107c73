"""Jobs over the Bronze table and the raw topic records.

Parsing, normalisation, validation and the data-quality reports the Silver
stage depends on. Each function takes a session and the folder holding the
ledger tables. The SQL constants state the same results over views named
after the tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import prepare_session
from paylake.functions.timestamps import ISO_TIMESTAMP_PATTERN
from paylake.operators import fields, ingest, quality
from paylake.schemas import EVENT_FIELDS
from paylake.sources.tables import read_table

# Source zone used by the UTC-conversion report.
REPORT_SOURCE_TZ = "America/Argentina/Buenos_Aires"
# Allow-list text of the allow-list report, written as an operator might.
REPORT_ALLOW_LIST = " usd, ARS ,eur,,"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, name)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five event fields parsed from every topic record."""
    return ingest.parse_events(_table(spark, data_dir, "tx_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's text and whether it is JSON."""
    return ingest.decode_messages(_table(spark, data_dir, "tx_messages"))


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that are not one JSON object, with their original text."""
    return ingest.malformed_messages(_table(spark, data_dir, "tx_messages"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, records, gaps and redeliveries per topic partition."""
    return ingest.offset_gap_report(_table(spark, data_dir, "tx_messages"))


def bronze_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and UTC date parsed from the raw timestamp text."""
    bronze = _table(spark, data_dir, "tx_bronze")
    return ingest.add_event_time(bronze).select("timestamp", "event_ts", "event_date")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze fields after trimming ids and normalising the currency."""
    return quality.normalize(_table(spark, data_dir, "tx_bronze")).select(*EVENT_FIELDS)


def utc_event_time(spark: SparkSession, data_dir: str, source_tz: str = REPORT_SOURCE_TZ) -> DataFrame:
    """Event time shifted from a configured source zone to UTC."""
    shifted = quality.to_utc(_table(spark, data_dir, "tx_bronze"), source_tz)
    return shifted.select(
        "timestamp", "event_ts_utc", F.to_date("event_ts_utc").alias("event_date")
    )


def currency_allow_list(spark: SparkSession, data_dir: str, allowed: str = REPORT_ALLOW_LIST) -> DataFrame:
    """Each distinct currency value, its normal form and its verdict."""
    return quality.currency_allow_list(_table(spark, data_dir, "tx_bronze"), allowed)


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate(_table(spark, data_dir, "tx_bronze"))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze row with its first failing validation rule, or none."""
    return _validated(spark, data_dir).select(*EVENT_FIELDS, "event_ts_utc", "validation_reason")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that pass every rule, dated by UTC event time."""
    return quality.valid_rows(_validated(spark, data_dir)).select(
        *EVENT_FIELDS, "event_ts_utc", "event_date"
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected Bronze rows with reason, JSON payload and unshifted date."""
    return quality.quarantined_rows(_validated(spark, data_dir)).select(
        *EVENT_FIELDS, "event_ts_utc", "validation_reason", "raw_payload", "event_date"
    )


def split_valid_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the valid and quarantine branches."""
    return quality.branch_counts(_validated(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected Bronze rows per validation reason."""
    return quality.reason_counts(_validated(spark, data_dir))


def dq_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Bronze date: rows in, valid, rejects per reason, duplicates, reject rate."""
    return quality.dq_daily_metrics(_table(spark, data_dir, "tx_bronze"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ids that arrive more than once, with copies, versions and span."""
    return quality.duplicate_transactions(_table(spark, data_dir, "tx_bronze"))


def late_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay percentiles per landing day."""
    return quality.late_arrival_quantiles(_table(spark, data_dir, "tx_bronze"))


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that producers send, with its JSON types and period, to see schema drift."""
    return fields.message_field_report(_table(spark, data_dir, "tx_messages"))


# ---- SQL statements of the same results -------------------------------------

_PARSED_TS = (
    f"CASE WHEN regexp_full_match(timestamp, '{ISO_TIMESTAMP_PATTERN[1:-1]}') "
    "THEN TRY_CAST(timestamp AS TIMESTAMPTZ) END"
)

# Date of an event by its timestamp text as sent.
EVENT_DATE_SQL = f"CAST({_PARSED_TS} AS DATE)"

BRONZE_EVENT_TIME_SQL = f"""
SELECT timestamp, {_PARSED_TS} AS event_ts, CAST({_PARSED_TS} AS DATE) AS event_date
FROM tx_bronze
"""

NORMALIZE_EVENTS_SQL = """
SELECT trim(transaction_id, ' ') AS transaction_id, trim(user_id, ' ') AS user_id,
       amount, upper(trim(currency, ' ')) AS currency, timestamp
FROM tx_bronze
"""

UTC_EVENT_TIME_SQL = f"""
SELECT timestamp, shifted AS event_ts_utc, CAST(shifted AS DATE) AS event_date FROM (
  SELECT timestamp,
         timezone('{REPORT_SOURCE_TZ}', timezone('UTC', {_PARSED_TS})) AS shifted
  FROM tx_bronze)
"""

CURRENCY_ALLOW_LIST_SQL = """
SELECT currency, upper(trim(currency, ' ')) AS currency_norm,
       coalesce(upper(trim(currency, ' ')) IN ('USD', 'ARS', 'EUR'), false) AS allowed
FROM (SELECT DISTINCT currency FROM tx_bronze)
"""

BRONZE_VALIDATED_SQL = f"""
WITH normalized AS (
  SELECT trim(transaction_id, ' ') AS transaction_id, trim(user_id, ' ') AS user_id,
         amount, upper(trim(currency, ' ')) AS currency, timestamp, ingested_at,
         {_PARSED_TS} AS event_ts_utc
  FROM tx_bronze),
validated AS (
  SELECT *, CASE
      WHEN coalesce(transaction_id, '') = '' THEN 'MISSING_TRANSACTION_ID'
      WHEN coalesce(user_id, '') = '' THEN 'MISSING_USER_ID'
      WHEN amount IS NULL THEN 'AMOUNT_NULL'
      WHEN amount <= 0 THEN 'AMOUNT_NON_POSITIVE'
      WHEN coalesce(currency, '') NOT IN ('USD', 'ARS', 'EUR') THEN 'CURRENCY_INVALID'
      WHEN event_ts_utc IS NULL THEN 'TIMESTAMP_INVALID' END AS validation_reason
  FROM normalized)
"""

VALIDATE_EVENTS_SQL = (
    BRONZE_VALIDATED_SQL
    + """
SELECT transaction_id, user_id, amount, currency, timestamp, event_ts_utc, validation_reason
FROM validated
"""
)

VALID_ROWS_SQL = (
    BRONZE_VALIDATED_SQL
    + """
SELECT transaction_id, user_id, amount, currency, timestamp, event_ts_utc,
       CAST(event_ts_utc AS DATE) AS event_date
FROM validated WHERE validation_reason IS NULL
"""
)

SPLIT_VALID_REJECTED_SQL = (
    BRONZE_VALIDATED_SQL
    + """
SELECT 'valid' AS branch, CAST(count_if(validation_reason IS NULL) AS BIGINT) AS n_rows FROM validated
UNION ALL
SELECT 'quarantine', CAST(count_if(validation_reason IS NOT NULL) AS BIGINT) FROM validated
"""
)

REJECT_REASON_COUNTS_SQL = (
    BRONZE_VALIDATED_SQL
    + """
SELECT validation_reason, count(*) AS count FROM validated
WHERE validation_reason IS NOT NULL GROUP BY validation_reason
"""
)

DQ_DAILY_METRICS_SQL = (
    BRONZE_VALIDATED_SQL
    + """
, dated AS (SELECT *, CAST(event_ts_utc AS DATE) AS event_date FROM validated)
SELECT event_date, count(*) AS input_rows,
       CAST(count_if(validation_reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(count_if(validation_reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'MISSING_TRANSACTION_ID') AS BIGINT) AS missing_transaction_id,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'MISSING_USER_ID') AS BIGINT) AS missing_user_id,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'AMOUNT_NULL') AS BIGINT) AS amount_null,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'AMOUNT_NON_POSITIVE') AS BIGINT) AS amount_non_positive,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'CURRENCY_INVALID') AS BIGINT) AS currency_invalid,
       CAST(count_if(validation_reason IS NOT DISTINCT FROM 'TIMESTAMP_INVALID') AS BIGINT) AS timestamp_invalid,
       CAST(count_if(validation_reason IS NULL)
         - count(DISTINCT CASE WHEN validation_reason IS NULL THEN transaction_id END) AS BIGINT) AS duplicate_rows,
       count_if(validation_reason IS NOT NULL) / count(*) AS reject_rate
FROM dated GROUP BY event_date
"""
)

DUPLICATE_TRANSACTIONS_SQL = (
    BRONZE_VALIDATED_SQL
    + """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (user_id, CASE WHEN isnan(amount) THEN 'nan' ELSE CAST(amount AS VARCHAR) END,
                       currency, event_ts_utc)) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM validated WHERE validation_reason IS NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""
)

OFFSET_GAP_REPORT_SQL = """
SELECT topic_part, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS redelivered,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM tx_messages GROUP BY topic_part
"""
