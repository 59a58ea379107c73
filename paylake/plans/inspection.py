"""Inspection reports over the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import prepare_session
from paylake.operators import profile
from paylake.sources.tables import LEDGER_TABLES, read_table


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "tx_silver")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each ledger table."""
    prepare_session(spark)
    return profile.row_counts({t: read_table(spark, data_dir, t) for t in LEDGER_TABLES})


def partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Silver event dates, ascending."""
    return profile.partition_values(_silver(spark, data_dir))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per event date and their share."""
    return profile.partition_row_counts(_silver(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten Silver rows with the smallest transaction ids."""
    return profile.preview(_silver(spark, data_dir), 10, "transaction_id")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver table's schema, preview, row count and partitions in one report."""
    return profile.profile(_silver(spark, data_dir), 10, "transaction_id")


def data_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a scan of Silver reads, with rows and bytes per file."""
    return profile.data_files(_silver(spark, data_dir))


def silver_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row that breaks a validation or deduplication promise."""
    return profile.silver_integrity_check(_silver(spark, data_dir))


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in LEDGER_TABLES
)

PARTITION_VALUES_SQL = "SELECT DISTINCT event_date FROM tx_silver"

PARTITION_ROW_COUNTS_SQL = """
SELECT event_date, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM tx_silver GROUP BY event_date
"""

TABLE_PREVIEW_SQL = "SELECT * FROM tx_silver ORDER BY transaction_id LIMIT 10"

SILVER_INTEGRITY_CHECK_SQL = """
SELECT 'duplicate_id' AS check_name, transaction_id, amount, event_date FROM tx_silver
WHERE transaction_id IN (SELECT transaction_id FROM tx_silver GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'untrimmed_id', transaction_id, amount, event_date FROM tx_silver
WHERE transaction_id = '' OR user_id = '' OR transaction_id <> trim(transaction_id, ' ')
   OR user_id <> trim(user_id, ' ')
UNION ALL
SELECT 'non_finite_amount', transaction_id, amount, event_date FROM tx_silver
WHERE isnan(amount) OR abs(amount) = 'inf'::DOUBLE
UNION ALL
SELECT 'non_positive_amount', transaction_id, amount, event_date FROM tx_silver WHERE amount <= 0
UNION ALL
SELECT 'bad_currency', transaction_id, amount, event_date FROM tx_silver
WHERE coalesce(currency NOT IN ('USD', 'ARS', 'EUR'), true)
UNION ALL
SELECT 'date_mismatch', transaction_id, amount, event_date FROM tx_silver
WHERE event_date IS DISTINCT FROM CAST(event_ts_utc AS DATE)
"""
