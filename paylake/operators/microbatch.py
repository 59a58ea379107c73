"""The Silver stream's micro-batch semantics, evaluated as one batch job.

The Silver stream sees Bronze one landing batch at a time (rows with equal
``ingested_at``), in landing order. Two pieces of state cross batches:

* the watermark: batch ``n`` drops valid rows whose event time is at or
  before the largest valid event time of batches ``0 .. n-2`` minus the
  delay (the stream moves its watermark one batch after it sees the data,
  and applies the new value one batch later still);
* the deduplication memory: an id written once never passes again, so the
  surviving copy of an id is its first non-late arrival.

Both have a closed form over the whole feed, so a backlog of thousands of
landing batches is processed with a handful of shuffles instead of
thousands of micro-batches: one aggregation per landing batch (a small
table, one row per batch), a running maximum over that small table, a join
of every row with its batch's threshold, and one aggregation per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.config import DEFAULT_WATERMARK_DELAY, ensure_checkpoint_dir
from paylake.functions.rules import REASONS
from paylake.operators.quality import valid_rows
from paylake.schemas import EVENT_FIELDS

BATCH_KEY = "ingested_at"
# Largest batch summary (one row per landing batch) joined by broadcast; a
# month of two-minute landings is about 21,600 rows.
MAX_BROADCAST_BATCHES = 2_000_000


def batch_summary(validated: DataFrame) -> DataFrame:
    """One row per landing batch: rows in, valid rows, latest valid event."""
    valid = F.col("validation_reason").isNull()
    return validated.groupBy(BATCH_KEY).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.max(F.when(valid, F.col("event_ts_utc"))).alias("max_event_ts"),
    )


def with_thresholds(
    summary: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY, prior: DataFrame | None = None
) -> DataFrame:
    """Number the batches and give each its late threshold.

    ``prior`` holds batches already processed by an earlier run (columns
    ``ingested_at``, ``max_event_ts``); they continue the numbering and the
    running maximum, and are not returned. A batch may be in ``prior`` several
    times and in ``summary`` as well: it counts once, and is returned then.

    The window has no partition key: it runs over the batch summary, one
    row per landing batch, whose size follows the landing schedule and not
    the data volume.
    """
    rows = summary.withColumn("_prior", F.lit(False))
    if prior is not None:
        rows = prior.select(BATCH_KEY, "max_event_ts", F.lit(True).alias("_prior")).unionByName(
            rows, allowMissingColumns=True
        )
        totals = [F.max(c).alias(c) for c in summary.columns if c != BATCH_KEY]
        rows = rows.groupBy(BATCH_KEY).agg(*totals, F.min("_prior").alias("_prior"))
    order = Window.orderBy(BATCH_KEY)
    upto_two_before = order.rowsBetween(Window.unboundedPreceding, -2)
    numbered = rows.withColumn("batch_no", F.row_number().over(order) - 1).withColumn(
        "threshold",
        F.max("max_event_ts").over(upto_two_before) - F.expr(f"INTERVAL {delay}"),
    )
    return numbered.where(~F.col("_prior")).drop("_prior")


def materialize_summary(thresholds: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the per-batch summary and count its rows.

    The summary is small and read by several consumers; checkpointing it to
    the cluster's checkpoint folder computes it once, cuts its lineage and
    gives the row count that decides whether it may be broadcast.
    """
    ensure_checkpoint_dir(thresholds.sparkSession)
    saved = thresholds.checkpoint(eager=True)
    return saved, saved.count()


def judge_lateness(validated: DataFrame, thresholds: DataFrame, n_batches: int | None = None) -> DataFrame:
    """Attach each row's batch number and threshold, and flag late valid rows.

    The threshold side has one row per landing batch. It is broadcast when
    its counted size is within ``MAX_BROADCAST_BATCHES``, so a landing batch
    holding a large share of the rows never lands in one join task; beyond
    that bound the join shuffles on the batch key.
    """
    side = thresholds.select(BATCH_KEY, "batch_no", "threshold")
    if n_batches is not None and n_batches <= MAX_BROADCAST_BATCHES:
        side = F.broadcast(side)
    return validated.join(side, BATCH_KEY).withColumn(
        "late",
        F.col("validation_reason").isNull()
        & F.coalesce(F.col("event_ts_utc") <= F.col("threshold"), F.lit(False)),
    )


def first_arrivals(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep one row per key: the copy from the earliest landing batch.

    Copies within that batch are ordered by their field values, so the
    choice is the same on every run. The aggregation is partial on the map
    side, so a hot key reaches the shuffle as one row per partition.
    """
    fields = [c for c in rows.columns if c not in (key, BATCH_KEY)]
    best = F.min(F.struct(F.col(BATCH_KEY), *[F.col(c) for c in fields])).alias("_first")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in [BATCH_KEY] + fields]
    )


def replay(
    validated: DataFrame,
    delay: str = DEFAULT_WATERMARK_DELAY,
    prior: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Evaluate the Silver stream over landed Bronze rows.

    Returns ``summary`` (per batch, with number and threshold), ``judged``
    (every row with its batch, threshold and late flag) and ``kept`` (the
    first non-late arrival of each valid id, with its ``ingested_at``).
    """
    thresholds, n_batches = materialize_summary(
        with_thresholds(batch_summary(validated), delay, prior)
    )
    judged = judge_lateness(validated, thresholds, n_batches)
    candidates = valid_rows(judged.where(~F.col("late"))).select(
        *EVENT_FIELDS, "event_ts_utc", "event_date", BATCH_KEY
    )
    return {"summary": thresholds, "judged": judged, "kept": first_arrivals(candidates)}


def written_per_batch(summary: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows each batch adds to Silver, zero for batches that add none."""
    written = kept.groupBy(BATCH_KEY).agg(F.count(F.lit(1)).alias("written"))
    return summary.join(written, BATCH_KEY, "left").withColumn(
        "written", F.coalesce(F.col("written"), F.lit(0).cast("long"))
    )


def late_per_batch(summary: DataFrame, judged: DataFrame) -> DataFrame:
    late = judged.groupBy(BATCH_KEY).agg(F.count_if(F.col("late")).alias("late_rows"))
    return summary.join(late, BATCH_KEY, "left").withColumn(
        "late_rows", F.coalesce(F.col("late_rows"), F.lit(0).cast("long"))
    )


def rejected_per_batch(summary: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Quarantined rows of each batch, in all and per reason, zero where there are none."""
    reason = F.col("validation_reason")
    counts = {"rejected_rows": F.count(F.lit(1)), **{r.lower(): F.count_if(reason == r) for r in REASONS}}
    rejected = quarantined.groupBy(BATCH_KEY).agg(*[count.alias(name) for name, count in counts.items()])
    return summary.join(rejected, BATCH_KEY, "left").na.fill(0, list(counts))


def bounded_first_arrivals(judged: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY) -> DataFrame:
    """Deduplicate with state kept only within the watermark.

    Mirrors ``dropDuplicatesWithinWatermark`` on the Silver stream: late rows
    are dropped first; within a batch an id passes once; an id kept earlier
    passes again in batch ``n`` when its kept copy's event time plus the delay
    is at or before batch ``n``'s late threshold (its state was evicted).

    Each id is first reduced to one candidate per landing batch, so an id's
    candidates number at most the landing batches. They are folded in batch
    order with Spark's ``aggregate`` higher-order function, carrying the
    expiry of the last kept copy, so the walk runs in the JVM.
    """
    cols = [*EVENT_FIELDS, "event_ts_utc", "event_date", BATCH_KEY]
    fields = [c for c in cols if c != "transaction_id"]
    candidates = valid_rows(judged.where(~F.col("late"))).select(*cols, "batch_no", "threshold")
    per_batch = (
        candidates.groupBy("transaction_id", "batch_no", "threshold")
        .agg(F.min(F.struct(*[F.col(c) for c in [BATCH_KEY] + [f for f in fields if f != BATCH_KEY]])).alias("_c"))
        .select(
            "transaction_id",
            F.struct(
                "batch_no",
                "threshold",
                (F.col("_c.event_ts_utc") + F.expr(f"INTERVAL {delay}")).alias("expires_at"),
                *[F.col(f"_c.{f}").alias(f) for f in fields],
            ).alias("cand"),
        )
    )
    walked = per_batch.groupBy("transaction_id").agg(
        F.array_sort(F.collect_list("cand")).alias("cands")
    )

    def step(acc, cand):
        passes = acc["expires"].isNull() | (
            cand["threshold"].isNotNull() & (acc["expires"] <= cand["threshold"])
        )
        return F.when(
            passes,
            F.struct(
                cand["expires_at"].alias("expires"),
                F.concat(acc["kept"], F.array(cand)).alias("kept"),
            ),
        ).otherwise(acc)

    start = F.struct(
        F.lit(None).cast("timestamp").alias("expires"),
        F.filter(F.col("cands"), lambda c: F.lit(False)).alias("kept"),
    )
    kept = walked.select(
        "transaction_id",
        F.explode(F.aggregate("cands", start, step, lambda acc: acc["kept"])).alias("k"),
    )
    return kept.select("transaction_id", *[F.col(f"k.{f}").alias(f) for f in fields]).select(*cols)
