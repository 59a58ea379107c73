"""Normalisation, validation and data-quality reports of the Silver stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.rules import (
    REASONS,
    currency_allowed,
    default_rules,
    first_failing,
    parse_allow_list,
)
from paylake.functions.text import json_payload
from paylake.functions.timestamps import (
    parse_event_time,
    seconds_between,
    shift_from_zone,
    utc_date,
)
from paylake.schemas import EVENT_FIELDS


def normalize(events: DataFrame) -> DataFrame:
    """Trim both ids; trim and upper-case the currency.

    Only U+0020 spaces are trimmed, so a tab-led id keeps its tab. Ids keep
    their case. Amount and timestamp are left as sent. Idempotent.
    """
    return events.withColumns(
        {
            "transaction_id": F.trim(F.col("transaction_id")),
            "user_id": F.trim(F.col("user_id")),
            "currency": F.upper(F.trim(F.col("currency"))),
        }
    )


def to_utc(events: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Add ``event_ts_utc``: the parsed timestamp shifted from ``source_tz``."""
    return events.withColumn(
        "event_ts_utc", shift_from_zone(parse_event_time(F.col("timestamp")), source_tz)
    )


def validate(
    events: DataFrame,
    allowed: str | Sequence[str] | None = None,
    source_tz: str = "UTC",
    rules=None,
) -> DataFrame:
    """Normalise, derive UTC time and add the first failing rule's reason."""
    codes = parse_allow_list(allowed)
    rules = rules if rules is not None else default_rules(codes)
    return to_utc(normalize(events), source_tz).withColumn(
        "validation_reason", first_failing(rules)
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Rows with no failing rule, dated by their UTC event time."""
    return (
        validated.where(F.col("validation_reason").isNull())
        .drop("validation_reason")
        .withColumn("event_date", utc_date(F.col("event_ts_utc")))
    )


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Rejected rows with their reason, a JSON payload and a date.

    The payload holds the five event fields with their normalised values,
    NULL fields left out. The date is that of the timestamp text parsed
    without any zone shift, NULL when it does not parse.
    """
    return (
        validated.where(F.col("validation_reason").isNotNull())
        .withColumn("raw_payload", json_payload(EVENT_FIELDS))
        .withColumn("event_date", utc_date(parse_event_time(F.col("timestamp"))))
    )


def split_valid_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and quarantine branches; each input row is in exactly one."""
    return valid_rows(validated), quarantined_rows(validated)


def branch_counts(validated: DataFrame) -> DataFrame:
    """Row count of each branch, both branches always present."""
    reason = F.col("validation_reason")
    totals = validated.agg(
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason.isNotNull()).alias("quarantine"),
    )
    return totals.selectExpr(
        "stack(2, 'valid', valid, 'quarantine', quarantine) as (branch, n_rows)"
    )


def reason_counts(validated: DataFrame) -> DataFrame:
    """Rejected rows per reason; reasons that never occur are absent."""
    return (
        validated.where(F.col("validation_reason").isNotNull())
        .groupBy("validation_reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def currency_allow_list(bronze: DataFrame, allowed: str | Sequence[str] | None = None) -> DataFrame:
    """For each distinct currency value seen, its normal form and verdict."""
    codes = parse_allow_list(allowed)
    norm = F.upper(F.trim(F.col("currency")))
    return (
        bronze.select("currency")
        .distinct()
        .withColumn("currency_norm", norm)
        .withColumn("allowed", currency_allowed(F.col("currency_norm"), codes))
    )


def dq_daily_metrics(bronze: DataFrame, allowed=None, source_tz: str = "UTC") -> DataFrame:
    """Per Bronze date: rows in, valid, rejects per reason, duplicates, rate.

    Rows are dated by their unshifted timestamp; unparseable ones share the
    NULL date. ``duplicate_rows`` is the valid rows minus the distinct ids
    among them. One scan feeds a two-level aggregation: first per date and
    valid id (every rejected row of a date shares one NULL key), then per
    date, where the non-NULL keys are exactly the distinct valid ids.
    """
    checked = validate(bronze, allowed, source_tz).withColumn(
        "event_date", utc_date(parse_event_time(F.col("timestamp")))
    )
    reason = F.col("validation_reason")
    valid_id = F.when(reason.isNull(), F.col("transaction_id"))
    per_id = checked.groupBy("event_date", valid_id.alias("valid_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(reason.isNull()).alias("valid"),
        *[F.count_if(reason == F.lit(r)).alias(r.lower()) for r in REASONS],
    )
    per_date = per_id.groupBy("event_date").agg(
        F.sum("n").alias("input_rows"),
        F.sum("valid").alias("valid_rows"),
        *[F.sum(r.lower()).alias(r.lower()) for r in REASONS],
        F.count("valid_id").alias("distinct_ids"),
    )
    return per_date.select(
        "event_date",
        "input_rows",
        "valid_rows",
        (F.col("input_rows") - F.col("valid_rows")).alias("rejected_rows"),
        *[r.lower() for r in REASONS],
        (F.col("valid_rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        ((F.col("input_rows") - F.col("valid_rows")) / F.col("input_rows")).alias("reject_rate"),
    )


def duplicate_transactions(bronze: DataFrame, allowed=None, source_tz: str = "UTC") -> DataFrame:
    """Valid ids that arrive more than once, with copies, versions and span.

    ``versions`` counts distinct (user, amount, currency, event time)
    combinations; grouping treats NaN as equal to NaN. Versions are found by
    grouping on the id and the version fields first, then on the id, so a
    hot id is pre-aggregated before the second shuffle.
    """
    valid = valid_rows(validate(bronze, allowed, source_tz))
    per_version = valid.groupBy(
        "transaction_id", "user_id", "amount", "currency", "event_ts_utc"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrival_quantiles(
    bronze: DataFrame, allowed=None, source_tz: str = "UTC", accuracy: int = 10000
) -> DataFrame:
    """Arrival-delay percentiles per landing day, to choose a watermark.

    Delay is landing time minus event time in seconds. Percentiles come
    from Spark's mergeable quantile sketch; with the default accuracy the
    rank error is at most n / 10000.
    """
    valid = valid_rows(validate(bronze, allowed, source_tz)).withColumn(
        "delay", seconds_between(F.col("ingested_at"), F.col("event_ts_utc"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            q.alias("q"),
            F.max("delay").alias("max_delay_s"),
        )
        .select(
            "ingest_date",
            "n_rows",
            F.col("q")[0].alias("p50_s"),
            F.col("q")[1].alias("p90_s"),
            F.col("q")[2].alias("p99_s"),
            "max_delay_s",
        )
    )
