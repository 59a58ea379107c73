"""Gold tables: per-batch daily totals and top users, and their repair.

The Gold stage of the pipeline computes its tables over each Silver
micro-batch alone. A batch's rows are identified by ``batch_id`` so that a
replayed batch replaces its rows instead of adding them twice. The
cumulative variant keeps per-batch per-user totals as its state of record;
they merge exactly (see ``paylake.functions.money``), so whole-day results
never depend on how Silver was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.config import DEFAULT_TOP_K
from paylake.functions.money import (
    merge_money_aggs,
    money_aggs,
    money_order_desc,
    money_total,
)

DAY_CURRENCY = ["event_date", "currency"]


def batch_aggregates(silver: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """Daily totals per currency within each batch (one row per batch, day, currency)."""
    keys = ([batch_col] if batch_col else []) + DAY_CURRENCY
    return (
        silver.groupBy(*keys)
        .agg(
            *money_aggs(F.col("amount")),
            F.count(F.lit(1)).alias("tx_count"),
            F.count("user_id").alias("unique_users"),
        )
        .select(
            *keys,
            money_total().alias("total_amount"),
            "tx_count",
            (money_total() / F.col("tx_count")).alias("avg_amount"),
            "unique_users",
        )
    )


def batch_user_totals(silver: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch, day, currency and user: money partials and row count.

    This is the state of record of the cumulative Gold tables.
    """
    return silver.groupBy(batch_col, *DAY_CURRENCY, "user_id").agg(
        *money_aggs(F.col("amount")), F.count(F.lit(1)).alias("tx_count")
    )


def rank_top(per_user: DataFrame, group: list[str], k: int) -> DataFrame:
    """Dense-rank users by exact volume within ``group`` and keep rank <= k."""
    w = Window.partitionBy(*group).orderBy(*money_order_desc())
    return (
        per_user.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "user_id", money_total().alias("amount_sum"), "tx_count", "rank")
    )


def batch_top_users(
    silver: DataFrame, k: int = DEFAULT_TOP_K, batch_col: str | None = "batch_id"
) -> DataFrame:
    """Top users per day and currency within each batch alone."""
    group = ([batch_col] if batch_col else []) + DAY_CURRENCY
    per_user = silver.groupBy(*group, "user_id").agg(
        *money_aggs(F.col("amount")), F.count(F.lit(1)).alias("tx_count")
    )
    return rank_top(per_user, group, k)


def aggregates_from_user_totals(per_user: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per-batch daily totals derived from per-batch per-user totals.

    ``unique_users`` keeps its per-row meaning: the rows with a non-NULL
    user, which is the transaction count of the non-NULL user rows.
    """
    keys = [batch_col, *DAY_CURRENCY]
    return (
        per_user.groupBy(*keys)
        .agg(
            *merge_money_aggs(),
            F.sum("tx_count").alias("tx_count"),
            F.sum(F.when(F.col("user_id").isNotNull(), F.col("tx_count")).otherwise(F.lit(0))).alias(
                "unique_users"
            ),
        )
        .select(
            *keys,
            money_total().alias("total_amount"),
            "tx_count",
            (money_total() / F.col("tx_count")).alias("avg_amount"),
            "unique_users",
        )
    )


def merge_user_totals(state: DataFrame) -> DataFrame:
    """Whole-day per-user totals from per-batch state rows."""
    return state.groupBy(*DAY_CURRENCY, "user_id").agg(
        *merge_money_aggs(), F.sum("tx_count").alias("tx_count")
    )


def cumulative_aggregates(state: DataFrame) -> DataFrame:
    """Whole-day totals per currency with a true distinct-user count."""
    per_user = merge_user_totals(state)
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


def cumulative_top_users(state: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Whole-day top users per day and currency from per-batch state rows."""
    return rank_top(merge_user_totals(state), DAY_CURRENCY, k)


def rollup_from_appends(appends: DataFrame) -> DataFrame:
    """True daily totals from appended per-batch rows, each batch once.

    Copies of one append (same non-NULL batch, day and currency) count once,
    with the values of the earliest written copy; rows without a batch id
    cannot be matched and each counts. Totals are summed exactly.
    """
    keyed = appends.where(F.col("batch_id").isNotNull())
    first = (
        keyed.groupBy("batch_id", *DAY_CURRENCY)
        .agg(F.min(F.struct("written_at", "total_amount", "tx_count")).alias("_f"))
        .select(*DAY_CURRENCY, "_f.total_amount", "_f.tx_count")
    )
    unkeyed = appends.where(F.col("batch_id").isNull()).select(
        *DAY_CURRENCY, "total_amount", "tx_count"
    )
    counted = first.unionByName(unkeyed)
    return (
        counted.groupBy(*DAY_CURRENCY)
        .agg(
            *money_aggs(F.col("total_amount")),
            F.sum("tx_count").alias("tx_count"),
            F.count(F.lit(1)).alias("appends"),
        )
        .select(
            *DAY_CURRENCY,
            money_total().alias("total_amount"),
            "tx_count",
            (money_total() / F.col("tx_count")).alias("avg_amount"),
            "appends",
        )
    )


def replay_audit(appends: DataFrame) -> DataFrame:
    """Batches appended more than once, and whether their copies agree.

    Copies agree when the smallest and the largest value tuple are equal;
    Spark orders NaN equal to NaN, so NaN copies agree.
    """
    values = F.struct("total_amount", "tx_count", "avg_amount", "unique_users")
    return (
        appends.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id", *DAY_CURRENCY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select(
            "batch_id",
            *DAY_CURRENCY,
            "copies",
            "first_written_at",
            "last_written_at",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("values_agree"),
        )
    )



def reconcile_with_silver(silver: DataFrame, appends: DataFrame) -> DataFrame:
    """Silver's daily totals against the Gold rollup of appended batches.

    One row per (date, currency) present on either side, with both counts
    and totals and their differences (Gold minus Silver); a missing side
    counts as zero. Both sides are aggregated before the full outer join,
    so the join holds one row per date and currency.
    """
    s = silver.groupBy(*DAY_CURRENCY).agg(
        *money_aggs(F.col("amount")), F.count(F.lit(1)).alias("silver_tx_count")
    ).select(*DAY_CURRENCY, "silver_tx_count", money_total().alias("silver_total"))
    g = rollup_from_appends(appends).select(
        *DAY_CURRENCY,
        F.col("tx_count").alias("gold_tx_count"),
        F.col("total_amount").alias("gold_total"),
    )
    joined = s.join(g, DAY_CURRENCY, "full")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return joined.select(
        *DAY_CURRENCY,
        F.coalesce("silver_tx_count", zero_l).alias("silver_tx_count"),
        F.coalesce("gold_tx_count", zero_l).alias("gold_tx_count"),
        (F.coalesce("gold_tx_count", zero_l) - F.coalesce("silver_tx_count", zero_l)).alias("tx_count_diff"),
        F.coalesce("silver_total", zero_d).alias("silver_total"),
        F.coalesce("gold_total", zero_d).alias("gold_total"),
        (F.coalesce("gold_total", zero_d) - F.coalesce("silver_total", zero_d)).alias("total_diff"),
    )
