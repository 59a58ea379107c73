"""What became of each topic record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.config import ensure_checkpoint_dir
from paylake.operators.ingest import RECORD_KEY, distinct_records, parse_events
from paylake.operators.quality import validate

TRACE_COLUMNS = [*RECORD_KEY, "transaction_id", "outcome", "validation_reason", "kept_part", "kept_offset"]


def trace_records(messages: DataFrame, allowed: str | Sequence[str] | None = None, source_tz: str = "UTC") -> DataFrame:
    """Every record once, with its judged event and its ``outcome``.

    A record that fails a rule goes to ``quarantine``. Of the valid records of a transaction
    the earliest by broker time, partition and offset goes to ``silver`` and the others are
    each a ``duplicate``; ``kept_part`` and ``kept_offset`` name that earliest record. The earliest
    records are found by an aggregation that is partial on the map side and joined back,
    so that a transaction sent very often can be split over tasks. Records are parsed and
    judged once, into a checkpoint.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    judged = validate(parse_events(distinct_records(messages), keep=[*RECORD_KEY, "broker_ts"]), allowed, source_tz)
    judged = judged.checkpoint(eager=True)
    valid = judged.where("validation_reason IS NULL")
    kept = valid.groupBy("transaction_id").agg(F.min(F.struct("broker_ts", *RECORD_KEY)).alias("kept")).select(
        "transaction_id", F.col("kept.topic_part").alias("kept_part"), F.col("kept.msg_offset").alias("kept_offset")
    )
    is_kept = (F.col("topic_part") == F.col("kept_part")) & (F.col("msg_offset") == F.col("kept_offset"))
    landed = valid.join(kept, "transaction_id").withColumn("outcome", F.when(is_kept, "silver").otherwise("duplicate"))
    rejected = judged.where("validation_reason IS NOT NULL").withColumn("outcome", F.lit("quarantine"))
    return landed.unionByName(rejected, allowMissingColumns=True)
