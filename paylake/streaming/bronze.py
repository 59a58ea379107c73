"""The Bronze stage: topic records to the Bronze table.

The stage reads the transaction topic (Kafka in a deployment, or a folder
holding an export of the topic's records) as a stream, and for every
micro-batch:

1. skips records that earlier batches have landed, so re-reading a topic from
   the start never lands a record twice, and one that arrives late still lands;
2. collapses redelivered copies of a record (same partition and offset);
3. parses and dates the events (``paylake.operators.ingest``);
4. appends them under ``event_date=<d>/run=<batch id>`` and then records the
   highest offset per partition it landed.

Landed files are never replaced: a batch that is tried again adds only the records
its failed attempt did not land. The Silver stream, which takes every new file for
new data, therefore reads each record once.

A NULL event date goes to Spark's default partition, so no record is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paylake.config import LedgerConfig
from paylake.operators.ingest import RECORD_KEY, bronze_rows, distinct_records
from paylake.schemas import BRONZE_TABLE_SCHEMA, OFFSETS_LOG_SCHEMA
from paylake.sources.sinks import append_run, path_exists, run_exists, write_run
from paylake.sources.tables import read_path

# Columns of a topic record, as the Kafka source gives them (renamed).
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("topic_part", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("broker_ts", TimestampType(), True),
        StructField("msg_key", BinaryType(), True),
        StructField("msg_value", BinaryType(), True),
        StructField(
            "headers",
            ArrayType(
                StructType(
                    [StructField("key", StringType(), True), StructField("value", BinaryType(), True)]
                )
            ),
            True,
        ),
    ]
)


def topic_options(cfg: LedgerConfig) -> dict[str, str]:
    """Kafka source options: earliest offsets, tolerate offsets that expired."""
    return {
        "kafka.bootstrap.servers": cfg.topic_servers,
        "kafka.security.protocol": cfg.security_protocol,
        "subscribe": cfg.topic,
        "startingOffsets": cfg.starting_offsets,
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }


def read_topic(spark: SparkSession, cfg: LedgerConfig) -> DataFrame:
    """The topic as a stream of records (needs Spark's Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**topic_options(cfg)).load()
    return raw.select(
        F.col("partition").alias("topic_part"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("headers"),
    )


def read_topic_export(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A folder of exported topic records (Parquet) as a stream of records."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


class BronzeIngest:
    """``foreachBatch`` callback that lands topic records in Bronze exactly once."""

    def __init__(self, spark: SparkSession, cfg: LedgerConfig):
        self.spark = spark
        self.cfg = cfg
        self.offsets_path = cfg.path("state/bronze_offsets")

    def committed_offsets(self, before_run: int) -> DataFrame | None:
        """Highest landed offset per topic partition, over earlier runs."""
        if not path_exists(self.spark, self.offsets_path):
            return None
        log = read_path(self.spark, self.offsets_path, "parquet", OFFSETS_LOG_SCHEMA).where(
            F.col("run") < before_run
        )
        return log.groupBy("topic_part").agg(F.max("max_offset").alias("committed"))

    def _not_landed(self, records: DataFrame, committed: DataFrame) -> DataFrame:
        """Records that earlier runs have not landed.

        Most lie above the highest landed offset of their partition. The others are looked
        up in Bronze: it is probed by their keys and not shuffled.
        """
        marked = records.join(committed, "topic_part", "left").withColumn(
            "again", F.coalesce(F.col("msg_offset") <= F.col("committed"), F.lit(False))
        ).drop("committed")
        again = marked.where("again").select(*RECORD_KEY).distinct()
        if again.isEmpty():
            return marked.where("NOT again").drop("again")
        bronze = read_path(self.spark, self.cfg.bronze, self.cfg.table_format, BRONZE_TABLE_SCHEMA)
        landed = bronze.select(*RECORD_KEY).join(again, RECORD_KEY, "left_semi")
        return marked.join(landed.distinct(), RECORD_KEY, "left_anti").drop("again")

    def _not_in_failed_attempt(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records that a failed attempt of this batch has not landed; reads that run's files only."""
        if not run_exists(self.spark, self.cfg.bronze, batch_id, [self.cfg.bronze_partition], self.cfg.table_format):
            return records
        bronze = read_path(self.spark, self.cfg.bronze, self.cfg.table_format, BRONZE_TABLE_SCHEMA)
        return records.join(bronze.where(F.col("run") == batch_id).select(*RECORD_KEY), RECORD_KEY, "left_anti")

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        committed = self.committed_offsets(batch_id)
        if committed is not None:
            records = self._not_landed(records, committed)
        records = self._not_in_failed_attempt(records, batch_id)
        landed = bronze_rows(
            distinct_records(records.select(*TOPIC_RECORD_SCHEMA.fieldNames())),
            keep=RECORD_KEY + ["broker_ts"],
        )
        append_run(landed, self.cfg.bronze, batch_id, [self.cfg.bronze_partition], self.cfg.table_format)
        written = read_path(self.spark, self.cfg.bronze, self.cfg.table_format, BRONZE_TABLE_SCHEMA)
        offsets = (
            written.where(F.col("run") == batch_id)
            .groupBy("topic_part")
            .agg(F.max("msg_offset").alias("max_offset"))
        )
        write_run(offsets, self.offsets_path, batch_id, [])


def start_bronze(
    spark: SparkSession, records: DataFrame, cfg: LedgerConfig, available_now: bool = False
) -> StreamingQuery:
    """Start the Bronze stream over a stream of topic records."""
    ingest = BronzeIngest(spark, cfg)
    writer = records.writeStream.foreachBatch(ingest.write_batch).option(
        "checkpointLocation", cfg.checkpoint("bronze")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
