"""paylake: a Spark-native medallion pipeline for payment transactions.

Raw topic records land in a Bronze table, are normalised and validated into a
deduplicated Silver table (rejects go to a quarantine table with a reason),
and Gold tables keep daily totals per currency and the top users by volume.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs in batch jobs, in
Structured Streaming queries and inside ``foreachBatch`` callbacks.
"""

from paylake.config import LedgerConfig, prepare_session

__all__ = ["LedgerConfig", "prepare_session"]
