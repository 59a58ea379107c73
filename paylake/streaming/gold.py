"""The Gold stage: Silver micro-batches to Gold tables.

``GoldWriter.write_batch`` is the ``foreachBatch`` callback. For every batch
it writes the batch's daily totals and top users, keyed by ``batch_id`` so a
replayed batch replaces its own rows, and (optionally) it updates the
cumulative tables: it upserts the batch's per-user totals into the state of
record and recomputes the whole-day tables for the dates the batch touched.

The same callback also takes a static DataFrame holding many Silver commits
at once (a backfill or replay); each commit keeps its own ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.config import LedgerConfig, ensure_checkpoint_dir
from paylake.operators import gold
from paylake.sources.sinks import (
    in_values,
    overwrite_partitions,
    path_exists,
    replace_batches,
    replace_dates,
    write_run,
)

# Batch id of totals that were restated from Silver; it stands for all batches of a date.
RESTATED_BATCH = -1


class GoldWriter:
    """Writes Gold tables for each Silver micro-batch.

    With ``cumulative``, the per-batch per-user totals are upserted every
    batch, and the whole-day tables are refreshed every ``refresh_every``
    batches for all dates touched since the last refresh. Refreshing reads a
    day's worth of per-user state, so on a large feed a refresh every few
    micro-batches keeps the stream ahead of its input; 1 refreshes every
    batch. A refresh rewrites whole date partitions and is safe to repeat.
    """

    def __init__(self, spark: SparkSession, cfg: LedgerConfig, cumulative: bool = False,
                 batch_col: str | None = None, refresh_every: int = 1):
        self.spark = spark
        self.cfg = cfg
        self.cumulative = cumulative
        self.batch_col = batch_col
        self.refresh_every = max(1, refresh_every)
        self.touched_log = cfg.path("state/gold_touched_dates")
        self.refresh_log = cfg.path("state/gold_refreshes")

    def _with_batch_id(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if self.batch_col and self.batch_col in batch_df.columns:
            return batch_df.withColumn("batch_id", F.col(self.batch_col).cast("long"))
        return batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        rows = self._with_batch_id(batch_df, batch_id)
        # One pass over the batch: per-user totals feed the daily totals, the
        # top users and (when cumulative) the state of record.
        ensure_checkpoint_dir(self.spark)
        per_user = gold.batch_user_totals(rows, "batch_id").checkpoint(eager=True)
        replace_batches(
            self.spark,
            gold.aggregates_from_user_totals(per_user),
            self.cfg.gold_aggregates,
            fmt=self.cfg.table_format,
            materialize=False,
        )
        replace_batches(
            self.spark,
            gold.rank_top(per_user, ["batch_id", *gold.DAY_CURRENCY], self.cfg.top_k),
            self.cfg.gold_top_users,
            fmt=self.cfg.table_format,
            materialize=False,
        )
        if self.cumulative:
            self._update_cumulative(per_user, batch_id)

    def restate(self, silver: DataFrame, dates: list) -> None:
        """Let Gold hold, for these dates, what Silver holds now, as one batch per date.

        For Silver rows that were corrected after Gold had read them. ``dates`` may hold
        None; dates without Silver rows lose theirs in Gold.
        """
        if not dates:
            return
        ensure_checkpoint_dir(self.spark)
        rows = silver.where(in_values("event_date", dates)).withColumn("batch_id", F.lit(RESTATED_BATCH).cast("long"))
        per_user = gold.batch_user_totals(rows, "batch_id").checkpoint(eager=True)
        top = gold.rank_top(per_user, ["batch_id", *gold.DAY_CURRENCY], self.cfg.top_k)
        tables = {self.cfg.gold_aggregates: gold.aggregates_from_user_totals(per_user), self.cfg.gold_top_users: top}
        if self.cumulative:
            tables |= {
                self.cfg.gold_user_batches: per_user,
                self.cfg.gold_cumulative_aggregates: gold.cumulative_aggregates(per_user),
                self.cfg.gold_cumulative_top_users: gold.cumulative_top_users(per_user, self.cfg.top_k),
            }
        for path, rows in tables.items():
            replace_dates(rows, path, dates, self.cfg.table_format)

    def _update_cumulative(self, per_user: DataFrame, batch_id: int) -> None:
        fmt = self.cfg.table_format
        replace_batches(self.spark, per_user, self.cfg.gold_user_batches, fmt=fmt, materialize=False)
        write_run(per_user.select("event_date").distinct(), self.touched_log, batch_id, [])
        pending = self._pending()
        waiting = {r[0] for r in pending.select("run").distinct().collect()}
        # A batch that is written again after its refresh changes its dates at once.
        if len(waiting) >= self.refresh_every or batch_id not in waiting:
            self.refresh(waiting | {batch_id})

    def _pending(self) -> DataFrame:
        """Dates touched by batches that no refresh has covered, whatever order they came in."""
        touched = self.spark.read.parquet(self.touched_log)
        if not path_exists(self.spark, self.refresh_log):
            return touched
        covered = self.spark.read.parquet(self.refresh_log).select(F.col("covered").alias("run")).distinct()
        return touched.join(covered, "run", "left_anti")

    def refresh_pending(self) -> None:
        """Refresh the dates touched since they were last refreshed, if any (end of a run)."""
        if not self.cumulative or not path_exists(self.spark, self.touched_log):
            return
        waiting = {r[0] for r in self._pending().select("run").distinct().collect()}
        if waiting:
            self.refresh(waiting)

    def refresh(self, batches: set[int]) -> None:
        """Recompute the whole-day tables for the dates that these batches touched."""
        fmt = self.cfg.table_format
        touched = self.spark.read.parquet(self.touched_log).where(F.col("run").isin(list(batches)))
        dates = [r[0] for r in touched.select("event_date").distinct().collect()]
        state = self.spark.read.format(fmt).load(self.cfg.gold_user_batches).where(in_values("event_date", dates))
        overwrite_partitions(gold.cumulative_aggregates(state), self.cfg.gold_cumulative_aggregates, fmt=fmt)
        overwrite_partitions(
            gold.cumulative_top_users(state, self.cfg.top_k), self.cfg.gold_cumulative_top_users, fmt=fmt
        )
        covered = self.spark.createDataFrame([(b,) for b in batches], "covered long")
        write_run(covered, self.refresh_log, max(batches), [])


def start_gold(
    spark: SparkSession,
    silver_stream: DataFrame,
    cfg: LedgerConfig,
    cumulative: bool = False,
    available_now: bool = False,
    refresh_every: int = 1,
    writer: GoldWriter | None = None,
) -> StreamingQuery:
    """Start the Gold stream over a streaming Silver DataFrame."""
    writer = writer or GoldWriter(spark, cfg, cumulative, refresh_every=refresh_every)
    query = silver_stream.writeStream.foreachBatch(writer.write_batch).option(
        "checkpointLocation", cfg.checkpoint("gold")
    )
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()
