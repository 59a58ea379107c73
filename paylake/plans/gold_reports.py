"""Gold jobs and reports over Silver commits and appended Gold rows.

Silver rows carry the commit (``commit_version``) that appended them; each
commit is one Gold micro-batch and its version is the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.operators import gold
from paylake.sources.tables import read_path, read_table, stream_table
from paylake.streaming.day_close import DayClose
from paylake.streaming.gold import GoldWriter, start_gold

GOLD_AGG_COLUMNS = [
    "batch_id",
    "event_date",
    "currency",
    "total_amount",
    "tx_count",
    "avg_amount",
    "unique_users",
]

GOLD_AGG_SCHEMA = (
    "batch_id long, event_date date, currency string, total_amount double, tx_count long, avg_amount double, unique_users long"
)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "tx_silver")


def gold_batch_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of each commit alone, appended with no batch column."""
    return gold.batch_aggregates(_silver(spark, data_dir), "commit_version").drop("commit_version")


def gold_batch_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top users of each commit alone, appended with no batch column."""
    return gold.batch_top_users(_silver(spark, data_dir), 10, "commit_version").drop(
        "commit_version"
    )


def _writer(spark: SparkSession, cumulative: bool) -> GoldWriter:
    cfg = LedgerConfig(root=shared_work_dir(spark, "gold"))
    return GoldWriter(spark, cfg, cumulative=cumulative, batch_col="commit_version")


def run_gold_stream(spark: SparkSession, data_dir: str, cfg: LedgerConfig) -> DataFrame:
    """Stream the Silver commits that are there now into Gold; return the totals table.

    A run takes the files that the checkpoint of ``cfg`` does not know yet, all in one
    trigger, since the files of a commit arrive together. Each commit is a batch of its own.
    """
    writer = GoldWriter(spark, cfg, batch_col="commit_version")
    start_gold(spark, stream_table(spark, data_dir, "tx_silver"), cfg, available_now=True, writer=writer).awaitTermination()
    return read_path(spark, cfg.gold_aggregates, cfg.table_format, GOLD_AGG_SCHEMA)


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every Silver commit into new Gold tables; return the totals table."""
    prepare_session(spark)
    return run_gold_stream(spark, data_dir, LedgerConfig(root=shared_work_dir(spark, "gold"))).select(*GOLD_AGG_COLUMNS)


def gold_replay_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every commit to the Gold writer twice; the table is unchanged."""
    silver = _silver(spark, data_dir)
    writer = _writer(spark, cumulative=False)
    writer.write_batch(silver, 0)
    writer.write_batch(silver, 0)
    return spark.read.parquet(writer.cfg.gold_aggregates).select(*GOLD_AGG_COLUMNS)


def _cumulative(spark: SparkSession, data_dir: str) -> GoldWriter:
    silver = _silver(spark, data_dir)
    writer = _writer(spark, cumulative=True)
    writer.write_batch(silver, 0)
    return writer


def gold_cumulative_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day totals per currency kept by the cumulative Gold writer."""
    writer = _cumulative(spark, data_dir)
    return spark.read.parquet(writer.cfg.gold_cumulative_aggregates).select(
        "event_date", "currency", "total_amount", "tx_count", "avg_amount", "distinct_users"
    )


def gold_cumulative_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day top users kept by the cumulative Gold writer."""
    writer = _cumulative(spark, data_dir)
    return spark.read.parquet(writer.cfg.gold_cumulative_top_users).select(
        "event_date", "currency", "user_id", "amount_sum", "tx_count", "rank"
    )


def gold_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of each day as published when it was complete, with later arrivals as corrections."""
    silver = _silver(spark, data_dir)
    books = DayClose(spark, LedgerConfig(root=shared_work_dir(spark, "day-close")))
    books.run(silver)
    return books.report()


def gold_rollup_from_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """True daily totals rebuilt from appended per-batch Gold rows."""
    prepare_session(spark)
    return gold.rollup_from_appends(read_table(spark, data_dir, "gold_daily_appends"))


def gold_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold batches appended more than once, and whether the copies agree."""
    prepare_session(spark)
    return gold.replay_audit(read_table(spark, data_dir, "gold_daily_appends"))


# Money sums in SQL: the exact decimal sum of each amount's decimal spelling.
# NaN is recognised by its text, which holds for every NaN bit pattern.
_MONEY = """CASE WHEN count_if((CAST({c} AS VARCHAR) ILIKE '%nan%')) > 0 THEN 'nan'::DOUBLE
  WHEN count_if({c} = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
  ELSE CAST(sum(CASE WHEN NOT (CAST({c} AS VARCHAR) ILIKE '%nan%') AND abs({c}) <> 'inf'::DOUBLE
                     THEN TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)) END) AS DOUBLE) END"""

GOLD_BATCH_AGGREGATES_SQL = f"""
SELECT event_date, currency, {_MONEY.format(c='amount')} AS total_amount, count(*) AS tx_count,
       ({_MONEY.format(c='amount')}) / count(*) AS avg_amount, count(user_id) AS unique_users
FROM tx_silver GROUP BY commit_version, event_date, currency
"""

GOLD_JOB_SQL = f"""
SELECT commit_version AS batch_id, event_date, currency, {_MONEY.format(c='amount')} AS total_amount,
       count(*) AS tx_count, ({_MONEY.format(c='amount')}) / count(*) AS avg_amount,
       count(user_id) AS unique_users
FROM tx_silver GROUP BY commit_version, event_date, currency
"""

GOLD_BATCH_TOP_USERS_SQL = f"""
SELECT event_date, currency, user_id, amount_sum, tx_count, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY commit_version, event_date, currency
                                    ORDER BY klass DESC, CASE WHEN klass = 0 THEN exact_sum END DESC)
                  AS INTEGER) AS rank
  FROM (SELECT commit_version, event_date, currency, user_id,
               {_MONEY.format(c='amount')} AS amount_sum, count(*) AS tx_count,
               CASE WHEN count_if((CAST(amount AS VARCHAR) ILIKE '%nan%')) > 0 THEN 2
                    WHEN count_if(amount = 'inf'::DOUBLE) > 0 THEN 1 ELSE 0 END AS klass,
               sum(CASE WHEN NOT (CAST(amount AS VARCHAR) ILIKE '%nan%') AND amount <> 'inf'::DOUBLE
                        THEN TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)) END) AS exact_sum
        FROM tx_silver GROUP BY commit_version, event_date, currency, user_id))
WHERE rank <= 10
"""

GOLD_CUMULATIVE_AGGREGATES_SQL = f"""
SELECT event_date, currency, {_MONEY.format(c='amount')} AS total_amount, count(*) AS tx_count,
       ({_MONEY.format(c='amount')}) / count(*) AS avg_amount,
       count(DISTINCT user_id) AS distinct_users
FROM tx_silver GROUP BY event_date, currency
"""

GOLD_ROLLUP_FROM_APPENDS_SQL = f"""
WITH counted AS (
  SELECT event_date, currency, total_amount, tx_count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, event_date, currency
                                 ORDER BY written_at) AS rn
    FROM gold_daily_appends WHERE batch_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT event_date, currency, total_amount, tx_count FROM gold_daily_appends WHERE batch_id IS NULL)
SELECT event_date, currency, {_MONEY.format(c='total_amount')} AS total_amount,
       sum(tx_count)::BIGINT AS tx_count,
       ({_MONEY.format(c='total_amount')}) / sum(tx_count) AS avg_amount, count(*) AS appends
FROM counted GROUP BY event_date, currency
"""

GOLD_REPLAY_AUDIT_SQL = """
SELECT batch_id, event_date, currency, count(*) AS copies,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       count(DISTINCT (CASE WHEN (CAST(total_amount AS VARCHAR) ILIKE '%nan%') THEN 'nan' ELSE CAST(total_amount AS VARCHAR) END,
                       tx_count,
                       CASE WHEN (CAST(avg_amount AS VARCHAR) ILIKE '%nan%') THEN 'nan' ELSE CAST(avg_amount AS VARCHAR) END,
                       unique_users)) = 1 AS values_agree
FROM gold_daily_appends WHERE batch_id IS NOT NULL
GROUP BY batch_id, event_date, currency HAVING count(*) > 1
"""

GOLD_TOP_USERS_JOB_SQL = (
    GOLD_BATCH_TOP_USERS_SQL.replace(
        "SELECT event_date, currency, user_id, amount_sum, tx_count, rank FROM (",
        "SELECT commit_version AS batch_id, event_date, currency, user_id, amount_sum, tx_count, rank FROM (",
    )
)


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's daily counts and totals against the Gold rollup, with differences."""
    prepare_session(spark)
    return gold.reconcile_with_silver(
        read_table(spark, data_dir, "tx_silver"), read_table(spark, data_dir, "gold_daily_appends")
    )


GOLD_SILVER_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT event_date, currency, count(*) AS silver_tx_count,
         {_MONEY.format(c='amount')} AS silver_total
  FROM tx_silver GROUP BY event_date, currency),
g AS ({GOLD_ROLLUP_FROM_APPENDS_SQL})
SELECT coalesce(s.event_date, g.event_date) AS event_date, coalesce(s.currency, g.currency) AS currency,
       coalesce(silver_tx_count, 0) AS silver_tx_count, coalesce(g.tx_count, 0) AS gold_tx_count,
       coalesce(g.tx_count, 0) - coalesce(silver_tx_count, 0) AS tx_count_diff,
       coalesce(silver_total, 0.0) AS silver_total, coalesce(g.total_amount, 0.0) AS gold_total,
       coalesce(g.total_amount, 0.0) - coalesce(silver_total, 0.0) AS total_diff
FROM s FULL OUTER JOIN g ON s.event_date = g.event_date AND s.currency = g.currency
"""

GOLD_DAY_CLOSE_SQL = """
WITH commits AS (SELECT commit_version, max(event_ts_utc) AS latest FROM tx_silver GROUP BY commit_version),
watermarks AS (
  SELECT commit_version, max(latest) OVER (ORDER BY commit_version) - INTERVAL 2 HOURS AS watermark FROM commits),
closed AS (
  SELECT event_date, min(commit_version) AS closed_by
  FROM (SELECT DISTINCT event_date FROM tx_silver)
  LEFT JOIN watermarks ON watermark >= event_date + INTERVAL 1 DAY
  GROUP BY event_date)
SELECT event_date, currency, closed_by,
       CAST(count_if(coalesce(commit_version <= closed_by, true)) AS BIGINT) AS tx_count,
       coalesce(sum(amount) FILTER (coalesce(commit_version <= closed_by, true)), 0) AS total_amount,
       CAST(count_if(coalesce(commit_version > closed_by, false)) AS BIGINT) AS later_count,
       coalesce(sum(amount) FILTER (commit_version > closed_by), 0) AS later_amount
FROM tx_silver JOIN closed USING (event_date) GROUP BY event_date, currency, closed_by
"""
