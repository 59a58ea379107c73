"""Reports over the Silver table: daily totals, rankings, mixes, estimates.

Each function takes a session and the folder holding the ledger tables and
returns a DataFrame; nothing is collected. The SQL constants state the same
results in portable SQL over a view named ``tx_silver`` and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.config import prepare_session
from paylake.operators import activity, analytics
from paylake.sources.tables import read_table


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "tx_silver")


def aggregates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per currency: sum, count, mean, and the non-NULL user count."""
    return analytics.aggregates_daily(_silver(spark, data_dir))


def aggregates_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per currency with a true distinct-user count."""
    return analytics.aggregates_daily_distinct(_silver(spark, data_dir))


def aggregates_daily_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per currency in exact cents (NaN and Infinity left out)."""
    return analytics.aggregates_daily_exact(_silver(spark, data_dir))


def user_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and transaction count per day, currency and user."""
    return analytics.user_daily_totals(_silver(spark, data_dir))


def rank_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user dense-ranked by daily volume within day and currency."""
    return analytics.rank_users_daily(_silver(spark, data_dir))


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users among the ten largest distinct daily volumes per day and currency."""
    return analytics.top_users_daily(_silver(spark, data_dir))


def top_users_daily_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top users per day and currency ranked on exact cent sums."""
    return analytics.top_users_daily_exact(_silver(spark, data_dir))


def top_users_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top users per currency over every date held in Silver."""
    return analytics.top_users_period(_silver(spark, data_dir))


def user_totals_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and currency: volume, count, first and last event, active days."""
    return analytics.user_totals_period(_silver(spark, data_dir))


def currency_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's share of the day's transaction count."""
    return analytics.currency_share_daily(_silver(spark, data_dir))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per day and currency."""
    return analytics.approx_distinct_users_daily(_silver(spark, data_dir))


def amount_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of finite amounts per day and currency."""
    return analytics.amount_quantiles_daily(_silver(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 1% of their currency's transactions over the period."""
    return analytics.heavy_users(_silver(spark, data_dir))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected double charges: equal user, currency and amount again within five minutes."""
    return analytics.repeated_charges(_silver(spark, data_dir))


REPEATED_CHARGES_SQL = """
WITH starts AS (
  SELECT *, coalesce(event_ts_utc > lag(event_ts_utc) OVER charge + INTERVAL 5 MINUTES, true) AS starts
  FROM tx_silver WHERE CAST(amount AS VARCHAR) NOT ILIKE '%nan%' AND abs(amount) <> 'inf'::DOUBLE
  WINDOW charge AS (PARTITION BY user_id, currency, amount ORDER BY event_ts_utc, transaction_id)),
series AS (
  SELECT *, count_if(starts) OVER (PARTITION BY user_id, currency, amount ORDER BY event_ts_utc, transaction_id) AS series
  FROM starts)
SELECT user_id, currency, amount, min(event_ts_utc) AS first_event_ts, max(event_ts_utc) AS last_event_ts, count(*) AS charges
FROM series GROUP BY user_id, currency, amount, series HAVING count(*) >= 2
"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of each day, of the last 7 and 30 days, and new users."""
    return activity.active_users_rolling(_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who come back in the weeks after their first transaction, by starting week."""
    return activity.cohort_retention(_silver(spark, data_dir))


def spending_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments at which a user's spending in a currency within 24 hours rises above 1,000."""
    return activity.spending_limit_alerts(_silver(spark, data_dir))


ACTIVE_USERS_ROLLING_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM tx_silver),
active AS (SELECT DISTINCT user_id, event_date AS seen, min(event_date) OVER (PARTITION BY user_id) AS first_seen FROM tx_silver)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users
FROM days LEFT JOIN active ON seen <= event_date AND seen > event_date - 30 GROUP BY event_date
"""

COHORT_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM tx_silver),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
calendar AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weeks)
SELECT cohort_week, CAST((calendar.week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       count(DISTINCT cohorts.user_id) AS cohort_users, count(DISTINCT weeks.user_id) AS active_users
FROM cohorts JOIN calendar ON calendar.week >= cohort_week
LEFT JOIN weeks ON weeks.user_id = cohorts.user_id AND weeks.week = calendar.week GROUP BY ALL
"""

SPENDING_LIMIT_ALERTS_SQL = """
WITH moments AS (
  SELECT user_id, currency, event_ts_utc, count(*) AS n, sum(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10))) AS own
  FROM tx_silver WHERE CAST(amount AS VARCHAR) NOT ILIKE '%nan%' AND abs(amount) <> 'inf'::DOUBLE
  GROUP BY user_id, currency, event_ts_utc),
totals AS (
  SELECT *, sum(own) OVER period AS total, sum(n) OVER period AS rows_24h FROM moments
  WINDOW period AS (PARTITION BY user_id, currency ORDER BY event_ts_utc
                    RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW))
SELECT user_id, currency, event_ts_utc AS alert_ts, CAST(total AS DOUBLE) AS amount_24h, CAST(rows_24h AS BIGINT) AS tx_count_24h
FROM totals WHERE total > 1000 AND total - own <= 1000
"""


# Exact money: each amount enters by its decimal spelling, summed as a decimal.
_EXACT = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10))"
_FINITE = "(NOT (CAST(amount AS VARCHAR) ILIKE '%nan%') AND abs(amount) <> 'inf'::DOUBLE)"
_MONEY_SUM = f"""CASE
  WHEN count(amount) = 0 THEN NULL
  WHEN count_if((CAST(amount AS VARCHAR) ILIKE '%nan%')) > 0
    OR (count_if(amount = 'inf'::DOUBLE) > 0 AND count_if(amount = '-inf'::DOUBLE) > 0)
    THEN 'nan'::DOUBLE
  WHEN count_if(amount = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
  WHEN count_if(amount = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE
  ELSE CAST(coalesce(sum(CASE WHEN {_FINITE} THEN {_EXACT} END), 0) AS DOUBLE) END"""

AGGREGATES_DAILY_SQL = f"""
SELECT event_date, currency, {_MONEY_SUM} AS total_amount,
       count(*) AS tx_count, ({_MONEY_SUM}) / count(*) AS avg_amount,
       count(user_id) AS unique_users
FROM tx_silver GROUP BY event_date, currency
"""

AGGREGATES_DAILY_DISTINCT_SQL = f"""
SELECT event_date, currency, {_MONEY_SUM} AS total_amount,
       count(*) AS tx_count, ({_MONEY_SUM}) / count(*) AS avg_amount,
       count(DISTINCT user_id) AS distinct_users
FROM tx_silver GROUP BY event_date, currency
"""

_CENTS = f"CASE WHEN {_FINITE} THEN round({_EXACT}, 2) END"

AGGREGATES_DAILY_EXACT_SQL = f"""
SELECT event_date, currency,
       CAST(sum({_CENTS}) AS DECIMAL(28,2)) AS total_amount,
       count(*) AS tx_count, count({_CENTS}) AS finite_count,
       CASE WHEN count({_CENTS}) > 0
            THEN CAST(sum({_CENTS}) AS DOUBLE) / count({_CENTS}) END AS avg_amount
FROM tx_silver GROUP BY event_date, currency
"""

USER_DAILY_TOTALS_SQL = f"""
SELECT event_date, currency, user_id, {_MONEY_SUM} AS amount_sum, count(*) AS tx_count
FROM tx_silver GROUP BY event_date, currency, user_id
"""

# Sort key that orders NaN above +Infinity above finite sums, like Spark; only
# finite sums are told apart by value, so equal infinite sums tie.
_RANKED_USERS = f"""
WITH per_user AS (
  SELECT {{keys}}, user_id, {_MONEY_SUM} AS amount_sum, count(*) AS tx_count,
         CASE WHEN count_if((CAST(amount AS VARCHAR) ILIKE '%nan%')) > 0 THEN 4
              WHEN count_if(amount = 'inf'::DOUBLE) > 0 THEN 3 ELSE 2 END AS klass,
         sum(CASE WHEN {_FINITE} THEN {_EXACT} END) AS exact_sum
  FROM tx_silver GROUP BY {{keys}}, user_id)
SELECT {{keys}}, user_id, amount_sum, tx_count,
       CAST(dense_rank() OVER (PARTITION BY {{keys}}
                               ORDER BY klass DESC, CASE WHEN klass = 2 THEN exact_sum END DESC)
            AS INTEGER) AS rank
FROM per_user
"""

RANK_USERS_DAILY_SQL = _RANKED_USERS.format(keys="event_date, currency")

TOP_USERS_DAILY_SQL = (
    "SELECT * FROM (" + _RANKED_USERS.format(keys="event_date, currency") + ") WHERE rank <= 10"
)

TOP_USERS_PERIOD_SQL = "SELECT * FROM (" + _RANKED_USERS.format(keys="currency") + ") WHERE rank <= 10"

TOP_USERS_DAILY_EXACT_SQL = f"""
SELECT * FROM (
  SELECT event_date, currency, user_id, amount_sum, tx_count,
         CAST(dense_rank() OVER (PARTITION BY event_date, currency
                                 ORDER BY amount_sum DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT event_date, currency, user_id,
               CAST(sum({_CENTS}) AS DECIMAL(28,2)) AS amount_sum, count(*) AS tx_count
        FROM tx_silver GROUP BY event_date, currency, user_id))
WHERE rank <= 10
"""

USER_TOTALS_PERIOD_SQL = f"""
SELECT user_id, currency, {_MONEY_SUM} AS amount_sum, count(*) AS tx_count,
       min(event_ts_utc) AS first_event_ts, max(event_ts_utc) AS last_event_ts,
       count(DISTINCT event_date) AS active_days
FROM tx_silver GROUP BY user_id, currency
"""

CURRENCY_SHARE_DAILY_SQL = """
SELECT event_date, currency, count(*) AS tx_count,
       CAST(sum(count(*)) OVER (PARTITION BY event_date) AS BIGINT) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM tx_silver GROUP BY event_date, currency
"""

HEAVY_USERS_SQL = """
SELECT currency, user_id, est_share FROM (
  SELECT currency, user_id,
         count(*) / sum(count(*)) OVER (PARTITION BY currency) AS est_share
  FROM tx_silver GROUP BY currency, user_id)
WHERE est_share >= 0.01
"""


def commit_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from event time to Silver commit per commit day: mean, percentiles, maximum."""
    return analytics.commit_latency_daily(_silver(spark, data_dir))
