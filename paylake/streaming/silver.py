"""The Silver stage: Bronze to Silver and quarantine.

Two ways to run the same semantics:

* ``start_silver`` is the live Structured Streaming job. Valid rows pass a
  two-hour event-time watermark and stateful deduplication on
  ``transaction_id``; rejects go to the quarantine table with their reason.
  Both sinks are Spark file sinks (exactly once, resumable from their
  checkpoints). Counts per batch are taken with ``observe`` on the writing
  queries themselves, so they describe exactly what was written.
* ``SilverReplay`` processes a backlog of landing batches in one batch job
  (see ``paylake.operators.microbatch``) and continues where its last run
  stopped: the batch log carries the watermark forward and the ids already
  in Silver are the deduplication memory.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from paylake.config import LedgerConfig
from paylake.functions.rules import REASONS
from paylake.operators import microbatch as mb
from paylake.operators.quality import quarantined_rows, valid_rows, validate
from paylake.schemas import (
    QUARANTINE_COLUMNS,
    QUARANTINE_TABLE_SCHEMA,
    SILVER_BATCH_LOG_SCHEMA,
    SILVER_COLUMNS,
    SILVER_TABLE_SCHEMA,
)
from paylake.sources.sinks import path_exists, write_run
from paylake.sources.tables import read_path


def silver_streams(
    bronze: DataFrame, cfg: LedgerConfig, bounded: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The deduplicated valid rows and the quarantined rows of a Bronze stream.

    ``bounded`` keeps each id's state only while it is within the watermark
    (``dropDuplicatesWithinWatermark``), so an id can pass again after its
    state expires; the default never forgets an id.
    """
    validated = validate(bronze, cfg.allowed_currencies, cfg.source_tz)
    valid = valid_rows(validated).select(*SILVER_COLUMNS).withWatermark(
        "event_ts_utc", cfg.watermark_delay
    )
    if bounded:
        deduped = valid.dropDuplicatesWithinWatermark(["transaction_id"])
    else:
        deduped = valid.dropDuplicates(["transaction_id"])
    return deduped, quarantined_rows(validated).select(*QUARANTINE_COLUMNS)


# State store for the deduplication state: RocksDB keeps it off the JVM heap,
# so the unbounded id memory grows on local disk rather than executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession, state_partitions: int | None = None) -> None:
    """Session settings for the stateful Silver stream.

    ``state_partitions`` sets the shuffle partition count, which a stateful
    query fixes at its first checkpoint; it has no effect on a query that
    resumes from an existing checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))


def start_silver(
    spark: SparkSession,
    bronze: DataFrame,
    cfg: LedgerConfig,
    bounded: bool = False,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the Silver and quarantine writers over a Bronze stream."""
    use_rocksdb_state(spark, state_partitions)
    deduped, rejected = silver_streams(bronze, cfg, bounded)
    deduped = deduped.observe("silver_metrics", F.count(F.lit(1)).alias("valid_rows"))
    reason = F.col("validation_reason")
    rejected = rejected.observe(
        "quarantine_metrics",
        F.count(F.lit(1)).alias("rejected_rows"),
        *[F.count_if(reason == F.lit(r)).alias(r.lower()) for r in REASONS],
    )

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = (
            df.writeStream.queryName(name)
            .format(cfg.table_format)
            .option("path", path)
            .option("checkpointLocation", cfg.checkpoint(name))
            .partitionBy("event_date")
            .outputMode("append")
        )
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()

    return start(deduped, cfg.silver, "silver"), start(rejected, cfg.quarantine, "quarantine")


def batch_metrics(progress: StreamingQueryProgress) -> dict:
    """Observed metrics and late-row drops of one batch of a Silver or quarantine writer."""
    observed = {}
    for row in progress.observedMetrics.values():
        observed |= row.asDict()
    late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
    return {"batch_id": progress.batchId, "late_rows": late, **observed}


class BatchMetrics(StreamingQueryListener):
    """Stores the metrics of every batch of the live Silver job, as the job reports them.

    Register it with ``spark.streams.addListener`` before the job starts. The writers of
    Silver and of the quarantine have a table each, with one row per batch: a batch that
    is run again replaces its row, and rows of earlier runs stay. Spark reports a batch
    shortly after it has ended; ``wait_for`` returns once a query's last one is stored.
    """

    TABLES = {
        "silver": "batch_id long, late_rows long, valid_rows long",
        "quarantine": f"batch_id long, rejected_rows long, {', '.join(f'{r.lower()} long' for r in REASONS)}",
    }

    def __init__(self, spark: SparkSession, cfg: LedgerConfig):
        self.spark = spark
        self.cfg = cfg
        self.stored: dict[str, int] = {}

    def _path(self, name: str) -> str:
        return self.cfg.path(f"metrics/{name}_batches")

    def read(self, name: str) -> DataFrame:
        """The stored metrics of ``silver`` or ``quarantine``."""
        return read_path(self.spark, self._path(name), schema=f"{self.TABLES[name]}, run long").drop("run")

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Wait until the last batch of a stopped query is stored."""
        until = time.monotonic() + seconds
        last = max((p.batchId for p in query.recentProgress if p.observedMetrics), default=-1)
        while self.stored.get(query.name, -1) < last:
            if time.monotonic() > until:
                raise TimeoutError(f"metrics of the last batch of {query.name} are not stored")
            time.sleep(0.1)

    def onQueryProgress(self, event) -> None:
        name, progress = event.progress.name, event.progress
        if name not in self.TABLES:
            return
        # A trigger that found no new data reports the next batch, without metrics.
        if progress.observedMetrics:
            metrics, schema = batch_metrics(progress), self.TABLES[name]
            row = tuple(metrics.get(column.split()[0], 0) for column in schema.split(", "))
            write_run(self.spark.createDataFrame([row], schema).coalesce(1), self._path(name), progress.batchId, [])
            self.stored[name] = progress.batchId

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...


class SilverReplay:
    """Resumable batch evaluation of the Silver stream over landed Bronze rows.

    Each run takes the landing batches newer than the last one processed,
    writes its Silver and quarantine rows under ``run=<n>`` (so a failed
    run is simply run again) and appends one log row per landing batch.
    The last batch may have been half landed, so the next run reads it again,
    adds what is new in it and logs its totals anew: of several log rows of
    one batch, that of the latest run holds.
    """

    def __init__(self, spark: SparkSession, cfg: LedgerConfig):
        self.spark = spark
        self.cfg = cfg
        self.log_path = cfg.path("state/silver_batches")

    def log(self) -> DataFrame | None:
        """The log of all runs so far, or None before the first."""
        if not path_exists(self.spark, self.log_path):
            return None
        return read_path(self.spark, self.log_path, "parquet", SILVER_BATCH_LOG_SCHEMA)

    def metrics(self) -> DataFrame:
        """What the job did with each landing batch, as its runs logged it; the latest run holds."""
        log = self.log()
        fields = [c for c in log.columns if c not in ("ingested_at", "run")]
        return log.groupBy("ingested_at").agg(F.max_by(F.struct(*fields), "run").alias("b")).select("ingested_at", "b.*")

    def _not_quarantined(self, rejected: DataFrame, run_no: int, last_at: int) -> DataFrame:
        """Rejected rows without those of the batch read again that earlier runs wrote.

        Rejected rows have no key and may be equal, so copies are counted. Amounts are
        compared as text, which keeps the sign of a zero.
        """
        if not path_exists(self.spark, self.cfg.quarantine):
            return rejected
        again = F.unix_micros("ingested_at") == F.lit(last_at)
        earlier = read_path(
            self.spark, self.cfg.quarantine, self.cfg.table_format, QUARANTINE_TABLE_SCHEMA
        ).where(again & (F.col("run") < run_no))
        as_text = F.col("amount").cast("string")
        rest = (
            rejected.where(again)
            .withColumn("amount", as_text)
            .exceptAll(earlier.select(*rejected.columns).withColumn("amount", as_text))
            .withColumn("amount", F.col("amount").cast("double"))
        )
        return rejected.where(~again).unionByName(rest)

    def run(self, bronze: DataFrame) -> DataFrame:
        """Process the new landing batches of the whole Bronze table; returns this run's per-batch log."""
        log = self.log()
        run_no, prior = 0, None
        if log is not None:
            last = log.agg(
                F.max("run").alias("run"), F.max(F.unix_micros("ingested_at")).alias("at")
            ).first()
        if log is not None and last["run"] is not None:
            run_no = int(last["run"]) + 1
            prior = log.select("ingested_at", "max_event_ts")
            bronze = bronze.where(F.unix_micros("ingested_at") >= F.lit(last["at"]))
        validated = validate(bronze, self.cfg.allowed_currencies, self.cfg.source_tz)
        result = mb.replay(validated, self.cfg.watermark_delay, prior)
        # Judging a row again costs less than keeping all of Bronze on the executors' disks.
        judged = result["judged"]
        kept = result["kept"]
        fmt = self.cfg.table_format
        if path_exists(self.spark, self.cfg.silver):
            kept = kept.checkpoint(eager=True)
            earlier = (
                read_path(self.spark, self.cfg.silver, fmt, SILVER_TABLE_SCHEMA)
                .where(F.col("run") < run_no)
                .select("transaction_id")
            )
            # Ids of this run already in Silver: the scan of Silver's id column
            # probes this run's ids (the smaller side), so Silver is not shuffled.
            seen = earlier.join(kept.select("transaction_id"), "transaction_id", "left_semi")
            kept = kept.join(seen.distinct(), "transaction_id", "left_anti")
        write_run(
            kept.select(*SILVER_COLUMNS, "ingested_at"), self.cfg.silver, run_no, ["event_date"], fmt
        )
        rejected = quarantined_rows(judged).select(*QUARANTINE_COLUMNS, "ingested_at")
        of_runs = F.col("run").between(0, run_no)
        written = read_path(self.spark, self.cfg.silver, fmt, SILVER_TABLE_SCHEMA).where(of_runs)
        if prior is not None:
            rejected = self._not_quarantined(rejected, run_no, last["at"])
            written = written.where(F.unix_micros("ingested_at") >= F.lit(last["at"]))
        write_run(rejected, self.cfg.quarantine, run_no, ["event_date"], fmt)
        refused = read_path(self.spark, self.cfg.quarantine, fmt, QUARANTINE_TABLE_SCHEMA).where(of_runs)
        batch_log = mb.late_per_batch(mb.written_per_batch(result["summary"], written), judged)
        batch_log = mb.rejected_per_batch(batch_log, refused)
        write_run(batch_log, self.log_path, run_no, [])
        return read_path(self.spark, self.log_path, "parquet", SILVER_BATCH_LOG_SCHEMA).where(F.col("run") == run_no)
