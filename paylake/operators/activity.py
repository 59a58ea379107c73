"""What users do over time: activity per day, return by week, spending within a period.

An account with a large share of all rows collapses before any window: activity is first
reduced to one row per user and day, and spending is summed over short blocks of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import PARTS, exact_sum, is_finite, money_aggs, money_total


def active_users_rolling(silver: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar day, the distinct users of the last ``spans`` days, and the new ones.

    A user counts from a day of activity until the span has passed or the next day of
    activity takes over. So each active day adds one user and takes one off later, and
    running totals over the calendar give exact distinct counts without copying a user
    to every day of a span. Rows without a user or a date take no part.
    """
    days = silver.select("user_id", "event_date").dropna().distinct()
    own = Window.partitionBy("user_id").orderBy("event_date")
    day, following = F.col("event_date"), F.lead("event_date").over(own)
    days = days.select("event_date", following.alias("following"), F.lag("event_date").over(own).isNull().alias("new"))
    counts = [f"users_{span}d" for span in spans]

    def change(at: Column, new: Column, changes: list[int]) -> Column:
        return F.struct(at.alias("event_date"), new.cast("int").alias("new"), *[F.lit(c).alias(n) for c, n in zip(changes, counts)])

    comes = change(day, F.col("new"), [1] * len(spans))
    leaves = [
        change(F.least(F.date_add(day, span), "following"), F.lit(0), [-int(span == other) for other in spans]) for span in spans
    ]
    changes = days.select(F.inline(F.array(comes, *leaves))).groupBy("event_date").agg(
        F.sum("new").alias("new_users"), *[F.sum(c).alias(c) for c in counts]
    )
    period = silver.where("user_id IS NOT NULL").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    calendar = period.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    # One row per calendar day, so a single window is small.
    so_far = Window.orderBy("event_date")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
    return calendar.join(changes, "event_date", "left").select(
        "event_date", *[total(c) for c in counts], F.coalesce("new_users", F.lit(0)).alias("new_users")
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Per week in which users started and week since then, how many of them were active.

    Weeks begin on Monday. Weeks in which nobody of a cohort came back are listed with 0.
    """
    week = F.trunc("event_date", "week").alias("week")
    weeks = silver.select("user_id", week).dropna().distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_users"), F.max("week").alias("week"))
    # One row per pair of weeks, so a single window is small.
    last = F.max("week").over(Window.partitionBy())
    cohorts = (
        active.withColumn("last", last)
        .where("weeks_later = 0")
        .select(
            "cohort_week",
            F.col("active_users").alias("cohort_users"),
            F.explode(F.sequence(F.lit(0), F.floor(F.date_diff("last", "cohort_week") / 7).cast("int"))).alias("weeks_later"),
        )
    )
    return cohorts.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users")
    )


def _above(limit: int) -> Column:
    """Whether a money sum, given by its parts, is above a whole limit, without rounding."""
    whole, fraction = exact_sum()
    exact = (whole > limit) | ((whole == limit) & (fraction > 0))
    return F.when(F.coalesce("m_huge", F.lit(0.0)) != 0, money_total() > limit).otherwise(exact)


def spending_limit_alerts(silver: DataFrame, limit: int = 1000, hours: int = 24) -> DataFrame:
    """Moments at which a user's spending in a currency within ``hours`` rises above ``limit``.

    Rows of one user, currency and time count together; NaN and infinite amounts take no
    part. A moment's total covers the time up to it, without what is ``hours`` old. It is
    a running sum in which every amount is taken off again when its time is up, so the work
    grows with the rows and not with the rows per period. Time is cut into blocks of one
    period, and a block also gets the amounts of the one before: a busy account becomes
    many tasks.
    """
    keys, parts, period = ["user_id", "currency"], [*PARTS, "tx_count"], hours * 3_600_000_000
    moments = silver.where(is_finite(F.col("amount"))).groupBy(*keys, "event_ts_utc").agg(
        *money_aggs(F.col("amount")), F.count(F.lit(1)).alias("tx_count")
    )
    at, sums = F.unix_micros("event_ts_utc"), [F.col(p) for p in parts]
    block = F.floor(at / period)

    def change(in_block: Column, time: Column, own: bool, values: list[Column]) -> Column:
        named = [v.alias(p) for v, p in zip(values, parts)]
        return F.struct(in_block.alias("block"), time.alias("at"), F.lit(own).alias("own"), *named)

    changes = moments.select(
        *keys,
        "event_ts_utc",
        F.inline(
            F.array(
                change(block, at, True, sums),
                change(block + 1, at, False, sums),
                change(block + 1, at + period, False, [-s for s in sums]),
            )
        ),
    )
    # Changes at the same time belong together, which is how a range of values counts them.
    up_to_now = Window.partitionBy(*keys, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    now = {p: F.sum(p).over(up_to_now) for p in parts}
    without_own = [(now[p] - F.coalesce(p, F.lit(0))).alias(p) for p in parts]
    totals = changes.select(*keys, "event_ts_utc", "own", *without_own, *[now[p].alias(f"now_{p}") for p in parts]).where("own")
    totals = totals.withColumn("was_above", _above(limit)).select(
        *keys, "event_ts_utc", "was_above", *[F.col(f"now_{p}").alias(p) for p in parts]
    )
    return totals.where(_above(limit) & ~F.col("was_above")).select(
        *keys, F.col("event_ts_utc").alias("alert_ts"), money_total().alias(f"amount_{hours}h"),
        F.col("tx_count").alias(f"tx_count_{hours}h"),
    )
