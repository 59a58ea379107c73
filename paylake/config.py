"""Pipeline settings and session preparation.

One config object derives every table and checkpoint path from a root, so the
three stages can never disagree about where a table lives.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Currencies the Silver stage accepts, as the allow-list text is written in settings.
DEFAULT_ALLOWED_CURRENCIES = "USD,ARS,EUR"
# Event-time lateness the Silver stream tolerates before dropping a valid row.
DEFAULT_WATERMARK_DELAY = "2 hours"
# Number of distinct volume ranks kept in the top-users reports.
DEFAULT_TOP_K = 10


@dataclass(frozen=True)
class LedgerConfig:
    """Paths and parameters of one deployment of the pipeline."""

    root: str
    source_tz: str = "UTC"
    allowed_currencies: str = DEFAULT_ALLOWED_CURRENCIES
    watermark_delay: str = DEFAULT_WATERMARK_DELAY
    top_k: int = DEFAULT_TOP_K
    table_format: str = "parquet"
    topic_servers: str = "localhost:9094"
    topic: str = "transactions"
    starting_offsets: str = "earliest"
    security_protocol: str = "PLAINTEXT"
    bronze_partition: str = "event_date"
    # Folders that do not follow from the root.
    bronze_path: str | None = None
    silver_path: str | None = None
    quarantine_path: str | None = None
    gold_path: str | None = None
    bronze_checkpoint: str | None = None
    silver_checkpoint: str | None = None
    gold_checkpoint: str | None = None

    @classmethod
    def from_env(cls, environ: dict | None = None) -> "LedgerConfig":
        """Settings from environment variables, as the pipeline's jobs are launched.

        ``DATA_ROOT`` (default ``data/<ENV>``, ``ENV`` default ``dev``) roots every
        table and checkpoint; ``SOURCE_TIMEZONE``, ``ALLOWED_CURRENCIES``,
        ``KAFKA_BOOTSTRAP_SERVERS``, ``KAFKA_TOPIC``, ``KAFKA_SECURITY_PROTOCOL``,
        ``STARTING_OFFSETS``, ``TABLE_FORMAT`` and ``BRONZE_PARTITION_COL`` override the
        other defaults. ``BRONZE_OUTPUT_PATH``, ``SILVER_OUTPUT_PATH``,
        ``QUARANTINE_OUTPUT_PATH`` and ``GOLD_OUTPUT_PATH`` place single tables, and
        ``BRONZE_CHECKPOINT_PATH``, ``SILVER_CHECKPOINT_PATH`` and
        ``GOLD_CHECKPOINT_PATH`` the checkpoints of single stages.
        """
        env = os.environ if environ is None else environ
        root = env.get("DATA_ROOT") or f"data/{env.get('ENV', 'dev')}"
        return cls(
            root=root,
            source_tz=env.get("SOURCE_TIMEZONE", "UTC"),
            allowed_currencies=env.get("ALLOWED_CURRENCIES", DEFAULT_ALLOWED_CURRENCIES),
            topic_servers=env.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9094"),
            topic=env.get("KAFKA_TOPIC", "transactions"),
            starting_offsets=env.get("STARTING_OFFSETS", "earliest"),
            security_protocol=env.get("KAFKA_SECURITY_PROTOCOL", "PLAINTEXT"),
            table_format=env.get("TABLE_FORMAT", "parquet"),
            bronze_partition=env.get("BRONZE_PARTITION_COL", "event_date"),
            bronze_path=env.get("BRONZE_OUTPUT_PATH"),
            silver_path=env.get("SILVER_OUTPUT_PATH"),
            quarantine_path=env.get("QUARANTINE_OUTPUT_PATH"),
            gold_path=env.get("GOLD_OUTPUT_PATH"),
            bronze_checkpoint=env.get("BRONZE_CHECKPOINT_PATH"),
            silver_checkpoint=env.get("SILVER_CHECKPOINT_PATH"),
            gold_checkpoint=env.get("GOLD_CHECKPOINT_PATH"),
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.bronze_path or self.path("bronze/transactions")

    @property
    def silver(self) -> str:
        return self.silver_path or self.path("silver/transactions")

    @property
    def quarantine(self) -> str:
        return self.quarantine_path or self.path("quarantine/transactions")

    @property
    def gold_aggregates(self) -> str:
        return self.gold_table("aggregates_daily")

    @property
    def gold_top_users(self) -> str:
        return self.gold_table("top_users_daily")

    @property
    def gold_user_batches(self) -> str:
        return self.gold_table("user_batch_totals")

    @property
    def gold_cumulative_aggregates(self) -> str:
        return self.gold_table("aggregates_daily_cumulative")

    @property
    def gold_cumulative_top_users(self) -> str:
        return self.gold_table("top_users_daily_cumulative")

    def gold_table(self, name: str) -> str:
        return f"{(self.gold_path or self.path('gold')).rstrip('/')}/{name}"

    def checkpoint(self, query: str) -> str:
        """Checkpoint folder of a stage's query; the quarantine is written by the Silver stage."""
        stage = {"quarantine": "silver"}.get(query, query)
        folder = getattr(self, f"{stage}_checkpoint", None)
        return f"{folder.rstrip('/')}/{query}" if folder else self.path(f"checkpoints/{query}")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Event dates are UTC calendar dates, so the session zone is UTC. ANSI mode
    stays on: parsing uses the ``try_`` functions, which return NULL instead
    of raising. Partition overwrites only replace the partitions written.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


# Folders chosen for local-mode sessions that name no checkpoint directory.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that write tables or cut lineage put their output here. The folder
    comes from ``spark.checkpoint.dir``; only a local-mode session without
    that setting gets a temporary folder, so tests can run anywhere.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = base or _LOCAL_WORK_DIRS.get(spark.sparkContext.applicationId)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that jobs can write their tables and checkpoints there"
            )
        base = tempfile.mkdtemp(prefix="paylake-")
        _LOCAL_WORK_DIRS[spark.sparkContext.applicationId] = base
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder, chosen as in ``shared_work_dir``."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        shared_work_dir(spark, "checkpoint")
