"""Repeatable synthetic transaction events for load tests.

Every field is a pure function of ``(seed, row number)`` computed with
Spark's hash functions, so the rows do not depend on how ``spark.range``
splits the work, a retried task writes the same rows, and no random state
lives on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Users are drawn from 1000..9999 and amounts from 5.00..5000.00, in cents.
USER_MIN, USER_MAX = 1000, 9999
CENTS_MIN, CENTS_MAX = 500, 500000
# Default spread of event times after the start, in seconds (30 days).
DEFAULT_SPAN_SECONDS = 30 * 24 * 3600


def _draw(seed: int, salt: str, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` from the row number, seed and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
    return F.pmod(h, F.lit(modulus))


def _uuid4(seed: int) -> Column:
    """A version-4 UUID text from a SHA-256 of the seed and row number."""
    h = F.sha2(F.concat_ws(":", F.lit("uuid"), F.lit(seed), F.col("id").cast("string")), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def generate(
    spark: SparkSession,
    rows: int,
    seed: int,
    start_micros: int,
    span_seconds: int = DEFAULT_SPAN_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` valid USD events starting at or after ``start_micros`` (UTC)."""
    start_s = -(-start_micros // 1_000_000)
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    ts = F.timestamp_seconds(F.lit(start_s) + _draw(seed, "ts", span_seconds))
    cents = F.lit(CENTS_MIN) + _draw(seed, "amount", CENTS_MAX - CENTS_MIN + 1)
    return base.select(
        _uuid4(seed).alias("transaction_id"),
        (F.lit(USER_MIN) + _draw(seed, "user", USER_MAX - USER_MIN + 1)).cast("string").alias("user_id"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(12,2)").cast("double").alias("amount"),
        F.lit("USD").alias("currency"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
    )


def generate_like(silver: DataFrame, seed: int, span_seconds: int = DEFAULT_SPAN_SECONDS) -> DataFrame:
    """As many events as ``silver`` holds, starting at its earliest event time."""
    stats = silver.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("event_ts_utc")).alias("t0")
    ).first()
    n, t0 = int(stats["n"]), stats["t0"]
    if t0 is None:
        t0 = 0
    return generate(silver.sparkSession, n, seed, int(t0), span_seconds)
