"""Gold-style analytics over Silver rows.

All volume sums go through ``paylake.functions.money`` so that totals and
ranks are identical however the rows are partitioned. Per-user totals are
always aggregated before any window: the hot account that makes a large
share of all transactions collapses to one row per group in the map-side
partial aggregation, and windows only ever see one row per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.config import DEFAULT_TOP_K, ensure_checkpoint_dir
from paylake.functions.money import (
    is_finite,
    merge_money_aggs,
    money_aggs,
    money_order_desc,
    money_rank_keys,
    money_total,
    sum_cents,
)

DAY_CURRENCY = ["event_date", "currency"]
USER_DAY = ["event_date", "currency", "user_id"]


def aggregates_daily(silver: DataFrame) -> DataFrame:
    """Daily totals per currency, as the Gold stage defines them.

    ``unique_users`` counts rows with a non-NULL user; it is not a distinct
    count (see ``aggregates_daily_distinct``).
    """
    return (
        silver.groupBy(*DAY_CURRENCY)
        .agg(
            *money_aggs(F.col("amount")),
            F.count(F.lit(1)).alias("tx_count"),
            F.count("user_id").alias("unique_users"),
        )
        .select(
            *DAY_CURRENCY,
            money_total().alias("total_amount"),
            "tx_count",
            (money_total() / F.col("tx_count")).alias("avg_amount"),
            "unique_users",
        )
    )


def user_totals(silver: DataFrame, keys: list[str] = USER_DAY) -> DataFrame:
    """Per-key money partials and row counts (the mergeable form)."""
    return silver.groupBy(*keys).agg(
        *money_aggs(F.col("amount")), F.count(F.lit(1)).alias("tx_count")
    )


def aggregates_daily_distinct(silver: DataFrame) -> DataFrame:
    """Daily totals per currency with a true distinct-user count.

    Aggregates per user first, then per day and currency: the distinct count
    is the number of user rows, and the sums merge exactly.
    """
    per_user = user_totals(silver)
    return (
        per_user.groupBy(*DAY_CURRENCY)
        .agg(
            *merge_money_aggs(),
            F.sum("tx_count").alias("tx_count"),
            F.count("user_id").alias("distinct_users"),
        )
        .select(
            *DAY_CURRENCY,
            money_total().alias("total_amount"),
            "tx_count",
            (money_total() / F.col("tx_count")).alias("avg_amount"),
            "distinct_users",
        )
    )


def user_daily_totals(silver: DataFrame) -> DataFrame:
    """Amount sum and transaction count per day, currency and user."""
    return user_totals(silver).select(
        *USER_DAY, money_total().alias("amount_sum"), "tx_count"
    )


def rank_by_volume(per_user: DataFrame, group: list[str]) -> DataFrame:
    """Dense rank of users by exact volume, largest first, within ``group``."""
    w = Window.partitionBy(*group).orderBy(*money_order_desc())
    return per_user.withColumn("rank", F.dense_rank().over(w).cast("int"))


def distributed_dense_rank(rows: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """Dense rank of ``keys`` (descending) within ``group``, without whole-group tasks.

    A window partitioned by ``group`` sorts each group in one task, so a
    group's size bounds the job. Here the distinct key values are
    range-partitioned on ``(group, keys)``: each range partition ranks its
    slice locally, the per-partition counts of each group (a table of at
    most partitions x groups rows) give each slice its offset, and the ranks
    are joined back to the rows. Every step is bounded by a range partition.
    """
    desc = [F.col(k).desc() for k in keys]
    distinct = rows.select(*group, *keys).distinct()
    sliced = distinct.repartitionByRange(*[F.col(g) for g in group], *desc).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Both uses below must see the same slices, so the sliced values are stored once.
    ensure_checkpoint_dir(rows.sparkSession)
    sliced = sliced.checkpoint()
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*desc))
    )
    counts = local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = local.join(offsets.select("_slice", *group, "_offset"), ["_slice", *group]).select(
        *group, *keys, (F.col("_offset") + F.col("_local")).cast("int").alias("rank")
    )
    return rows.join(ranked, [*group, *keys])


def rank_users_daily(silver: DataFrame) -> DataFrame:
    """Every user ranked by daily volume within day and currency.

    With no cut, a per-group window would sort every user of a day and
    currency in one task; the distributed dense rank spreads that work.
    """
    per_user = user_totals(silver).withColumns(money_rank_keys())
    ranked = distributed_dense_rank(per_user, DAY_CURRENCY, ["mk_class", "mk_huge", "mk_whole", "mk_fraction"])
    return ranked.select(*USER_DAY, money_total().alias("amount_sum"), "tx_count", "rank")


def top_users(
    silver: DataFrame, k: int = DEFAULT_TOP_K, group: list[str] = DAY_CURRENCY
) -> DataFrame:
    """Users whose volume is among the ``k`` largest distinct sums of a group.

    Equal sums share a rank, so a group can return more than ``k`` users.
    The rank filter is planned as a window group limit, which also runs
    before the shuffle and keeps only candidate rows per map partition.
    """
    keys = group + ["user_id"]
    ranked = rank_by_volume(user_totals(silver, keys), group)
    return ranked.where(F.col("rank") <= k).select(
        *keys, money_total().alias("amount_sum"), "tx_count", "rank"
    )


def top_users_daily(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_users(silver, k, DAY_CURRENCY)


def top_users_period(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top users per currency over every date held."""
    return top_users(silver, k, ["currency"])


def aggregates_daily_exact(silver: DataFrame) -> DataFrame:
    """Daily totals in exact two-decimal money.

    Amounts are rounded half away from zero to cents; NaN and Infinity
    are left out of the sum and mean but counted in ``tx_count``. A total too
    large for its type is NULL, with its mean; the counts stay right.
    """
    return (
        silver.groupBy(*DAY_CURRENCY)
        .agg(
            sum_cents(F.col("amount")).alias("total_amount"),
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(is_finite(F.col("amount"))).alias("finite_count"),
        )
        .withColumn(
            "avg_amount",
            F.when(
                F.col("finite_count") > 0,
                F.col("total_amount").cast("double") / F.col("finite_count"),
            ),
        )
    )


def top_users_daily_exact(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top users per day and currency ranked on exact cent sums."""
    per_user = silver.groupBy(*USER_DAY).agg(
        sum_cents(F.col("amount")).alias("amount_sum"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    w = Window.partitionBy(*DAY_CURRENCY).orderBy(F.col("amount_sum").desc_nulls_last())
    return per_user.withColumn("rank", F.dense_rank().over(w).cast("int")).where(
        F.col("rank") <= k
    )


def user_totals_period(silver: DataFrame) -> DataFrame:
    """Per user and currency: volume, count, first and last time, active days.

    Aggregated per user, currency and date first, so active days are the
    number of date rows and no set of dates is ever collected.
    """
    per_day = silver.groupBy("user_id", "currency", "event_date").agg(
        *money_aggs(F.col("amount")),
        F.count(F.lit(1)).alias("tx_count"),
        F.min("event_ts_utc").alias("first_ts"),
        F.max("event_ts_utc").alias("last_ts"),
    )
    return (
        per_day.groupBy("user_id", "currency")
        .agg(
            *merge_money_aggs(),
            F.sum("tx_count").alias("tx_count"),
            F.min("first_ts").alias("first_event_ts"),
            F.max("last_ts").alias("last_event_ts"),
            F.count("event_date").alias("active_days"),
        )
        .select(
            "user_id",
            "currency",
            money_total().alias("amount_sum"),
            "tx_count",
            "first_event_ts",
            "last_event_ts",
            "active_days",
        )
    )


def currency_share_daily(silver: DataFrame) -> DataFrame:
    """Each currency's share of the day's transaction count.

    The window runs over the aggregated rows (one per date and currency),
    never over transactions.
    """
    per_currency = silver.groupBy(*DAY_CURRENCY).agg(F.count(F.lit(1)).alias("tx_count"))
    day = Window.partitionBy("event_date")
    return per_currency.withColumn("day_count", F.sum("tx_count").over(day)).withColumn(
        "share", F.col("tx_count") / F.col("day_count")
    )


def approx_distinct_users_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and currency."""
    return (
        silver.groupBy(*DAY_CURRENCY)
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.approx_count_distinct("user_id", rsd).alias("approx"),
        )
        .select(*DAY_CURRENCY, "tx_count", F.least("approx", "tx_count").alias("approx_users"))
    )


def amount_quantiles_daily(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of finite amounts per day and currency."""
    amount = F.col("amount")
    finite = silver.where(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))))
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return (
        finite.groupBy(*DAY_CURRENCY)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *DAY_CURRENCY,
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_users(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users with at least ``min_share`` of their currency's transactions.

    Counts per user are exact and pre-aggregated map-side; the currency
    totals are derived from those counts and broadcast: Silver holds accepted
    currencies only, so they have no more rows than the allow-list has codes,
    and no currency's users meet in one task.
    """
    per_user = silver.groupBy("currency", "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_user.groupBy("currency").agg(F.sum("n").alias("total"))
    return (
        per_user.join(F.broadcast(totals), "currency")
        .withColumn("est_share", F.col("n") / F.col("total"))
        .where(F.col("est_share") >= min_share)
        .select("currency", "user_id", "est_share")
    )


def commit_latency_daily(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from event time to Silver commit, per UTC commit day.

    Exact row count, mean and maximum; median, p95 and p99 from Spark's
    mergeable quantile sketch (rank error at most n / ``accuracy``).
    """
    lag = (F.unix_micros("commit_ts") - F.unix_micros("event_ts_utc")) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (
        silver.select(F.to_date("commit_ts").alias("commit_date"), lag.alias("lag_s"))
        .groupBy("commit_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("lag_s").alias("mean_lag_s"),
            q.alias("q"),
            F.max("lag_s").alias("max_lag_s"),
        )
        .select(
            "commit_date",
            "n_rows",
            "mean_lag_s",
            F.col("q")[0].alias("p50_lag_s"),
            F.col("q")[1].alias("p95_lag_s"),
            F.col("q")[2].alias("p99_lag_s"),
            "max_lag_s",
        )
    )


def repeated_charges(silver: DataFrame, gap: str = "5 minutes", block_seconds: int = 3600) -> DataFrame:
    """Series of two or more equal charges, each at most ``gap`` after the one before.

    Charges are equal in user, currency and amount; NaN and infinite amounts take no
    part. Series are first found within blocks of time, so an account with a large
    share of all rows is spread over many tasks. Only a block's series that come within
    ``gap`` of its edges can go on in the next block: at most two per block, which are
    then joined across blocks.
    """
    charge = ["user_id", "currency", "amount"]
    step, ts = F.expr(f"INTERVAL {gap}"), F.col("event_ts_utc")
    block = F.floor(F.unix_seconds(ts) / block_seconds)
    begin = F.timestamp_seconds(F.col("block") * block_seconds)

    def series(rows: DataFrame, keys: list[str], first: str, last: str, charges: Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first, last)
        starts = F.coalesce(F.col(first) > F.lag(last).over(order) + step, F.lit(True))
        numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("_series", F.sum("_starts").over(order))
        return numbered.groupBy(*keys, "_series").agg(
            F.min(first).alias("first_event_ts"), F.max(last).alias("last_event_ts"), charges.alias("charges")
        )

    rows = silver.where(is_finite(F.col("amount"))).select(*charge, "event_ts_utc", block.alias("block"))
    local = series(rows, [*charge, "block"], "event_ts_utc", "event_ts_utc", F.count(F.lit(1)))
    ends = F.timestamp_seconds((F.col("block") + 1) * block_seconds)
    local = local.withColumn("_open", (F.col("first_event_ts") <= begin + step) | (F.col("last_event_ts") >= ends - step))
    joined = series(local.where("_open"), charge, "first_event_ts", "last_event_ts", F.sum("charges"))
    columns = [*charge, "first_event_ts", "last_event_ts", "charges"]
    return local.where("NOT _open").select(*columns).unionByName(joined.select(*columns)).where("charges >= 2")
