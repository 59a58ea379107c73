"""Closing the books: each day's totals are published once and never change.

A day is complete when the watermark, two hours behind the latest event seen, passes
the midnight after it. The first commit that gets it there closes the day; rows of
later commits are booked as corrections, and the published totals stay.

``DayClose.run`` takes any number of Silver commits at once and goes on where its last
run stopped. What a run writes carries its number and its log entry comes last, so a
run that was stopped is done again in full, and commits already booked are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.config import LedgerConfig, ensure_checkpoint_dir
from paylake.functions.money import PARTS_SCHEMA, merge_money_aggs, money_aggs, money_total
from paylake.operators.gold import DAY_CURRENCY
from paylake.sources.sinks import path_exists, write_run

COMMIT = "commit_version"

# Tables by their folder below the pipeline's root; each run adds a partition.
CLOSED_DAYS = "gold/closed_days"
CORRECTIONS = "gold/day_corrections"
IN_TIME = "state/day_close_in_time"
STEPS = "state/day_close_steps"
LOG = "state/day_close_log"
SCHEMAS = {
    CLOSED_DAYS: "event_date date, currency string, closed_by long, tx_count long, total_amount double, run long",
    CORRECTIONS: f"event_date date, currency string, closed_by long, {PARTS_SCHEMA}, tx_count long, run long",
    IN_TIME: f"event_date date, currency string, {PARTS_SCHEMA}, tx_count long, run long",
    STEPS: f"watermark_date date, {COMMIT} long, run long",
    LOG: f"{COMMIT} long, latest timestamp, run long",
}


class DayClose:
    """Books Silver commits into closed days, corrections and days still open."""

    def __init__(self, spark: SparkSession, cfg: LedgerConfig):
        self.spark = spark
        self.cfg = cfg

    def table(self, name: str, run_no: int | None = None) -> DataFrame:
        """One of the tables, or what it held after a run."""
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(self.cfg.path(name))
        return rows if run_no is None else rows.where(F.col("run") <= run_no)

    def _write(self, rows: DataFrame, name: str, run_no: int) -> None:
        write_run(rows, self.cfg.path(name), run_no, [])

    def _closed_by(self, dates: DataFrame, run_no: int) -> DataFrame:
        """The commit that closed each date, NULL while it is open.

        Both inputs have at most one row per day, so one window over them stays small.
        """
        steps = self.table(STEPS, run_no).select(F.col("watermark_date").alias("event_date"), F.col(COMMIT).alias("closed_by"))
        known = dates.select("event_date", F.lit(None).cast("long").alias("closed_by"), F.lit(True).alias("_asked"))
        after = Window.orderBy(F.unix_date("event_date")).rangeBetween(1, Window.unboundedFollowing)
        marked = known.unionByName(steps, allowMissingColumns=True).where(F.col("event_date").isNotNull())
        return marked.withColumn("closed_by", F.min("closed_by").over(after)).where("_asked").drop("_asked")

    def run(self, silver: DataFrame) -> None:
        """Book the commits of ``silver`` that no earlier run has booked."""
        run_no, last = 0, None
        if path_exists(self.spark, self.cfg.path(LOG)):
            last = self.table(LOG).agg(F.max("run").alias("run"), F.max(COMMIT).alias("at"), F.max("latest").alias("latest")).first()
            run_no = last["run"] + 1
            silver = silver.where(F.col(COMMIT) > last["at"])
        ensure_checkpoint_dir(self.spark)
        # One row per commit: grows with the commits, not with the rows.
        commits = silver.groupBy(COMMIT).agg(F.max("event_ts_utc").alias("latest")).checkpoint(eager=True)
        if commits.isEmpty():
            return
        prior = F.lit(last["latest"] if last else None).cast("timestamp")
        watermark = lambda latest: F.to_date(latest - F.expr(f"INTERVAL {self.cfg.watermark_delay}"))
        seen = F.greatest(F.max("latest").over(Window.orderBy(COMMIT)), prior)
        steps = commits.select(COMMIT, watermark(seen).alias("watermark_date")).groupBy("watermark_date").agg(F.min(COMMIT).alias(COMMIT))
        self._write(steps.where(F.coalesce(F.col("watermark_date") > watermark(prior), F.lit(True))), STEPS, run_no)

        closed_by = self._closed_by(silver.select("event_date").distinct(), run_no)
        late = F.coalesce(F.col(COMMIT) > F.col("closed_by"), F.lit(False))
        booked = (
            silver.join(closed_by, "event_date", "left").groupBy(*DAY_CURRENCY, "closed_by", late.alias("late"))
            .agg(*money_aggs(F.col("amount")), F.count(F.lit(1)).alias("tx_count")).checkpoint(eager=True)
        )
        self._write(booked.where("late").drop("late"), CORRECTIONS, run_no)
        self._write(booked.where("NOT late").drop("late", "closed_by"), IN_TIME, run_no)
        newly = F.col("closed_by") > F.lit(last["at"] if last else None)
        self._write(self._in_time(run_no).where(F.coalesce(newly, F.col("closed_by").isNotNull())), CLOSED_DAYS, run_no)
        self._write(commits.agg(F.max(COMMIT).alias(COMMIT), F.max("latest").alias("latest")), LOG, run_no)

    def _in_time(self, run_no: int) -> DataFrame:
        """Totals of rows that came in time, per day and currency, with the commit that closed the day."""
        rows = self.table(IN_TIME, run_no)
        merged = rows.groupBy(*DAY_CURRENCY).agg(*merge_money_aggs(), F.sum("tx_count").alias("tx_count"))
        closed_by = self._closed_by(rows.select("event_date").distinct(), run_no)
        return merged.join(closed_by, "event_date", "left").select(
            *DAY_CURRENCY, "closed_by", "tx_count", money_total().alias("total_amount")
        )

    def report(self) -> DataFrame:
        """Every day and currency: published totals, or those so far while it is open, and corrections."""
        run_no = self.table(LOG).agg(F.max("run")).first()[0]
        days = self.table(CLOSED_DAYS, run_no).drop("run").unionByName(self._in_time(run_no).where("closed_by IS NULL"))
        later = self.table(CORRECTIONS, run_no).groupBy(*DAY_CURRENCY, "closed_by").agg(
            *merge_money_aggs(), F.sum("tx_count").alias("later_count")
        )
        later = later.select(*DAY_CURRENCY, F.col("closed_by").alias("_closed_by"), "later_count", money_total().alias("later_amount"))
        return days.join(later, DAY_CURRENCY, "full").select(
            *DAY_CURRENCY, F.coalesce("closed_by", "_closed_by").alias("closed_by"),
            F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
            F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
            F.coalesce("later_count", F.lit(0)).cast("long").alias("later_count"),
            F.coalesce("later_amount", F.lit(0.0)).alias("later_amount"),
        )


def start_day_close(spark: SparkSession, silver_stream: DataFrame, cfg: LedgerConfig, available_now: bool = False) -> StreamingQuery:
    """Book a stream of Silver; each micro-batch is one commit."""
    books = DayClose(spark, cfg)
    query = silver_stream.writeStream.foreachBatch(
        lambda rows, batch_id: books.run(rows.withColumn(COMMIT, F.lit(batch_id).cast("long")))
    ).option("checkpointLocation", cfg.checkpoint("day_close"))
    return (query.trigger(availableNow=True) if available_now else query).start()
