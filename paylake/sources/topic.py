"""Publishing events to the transaction topic, and reading them back.

A message is one unkeyed UTF-8 JSON object of the five event fields, NULL
fields left out. In a deployment the messages go to Kafka; offline they go
to a folder of text files, one message per line, which the same parser
reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import LedgerConfig
from paylake.functions.text import json_payload
from paylake.functions.timestamps import parse_event_time
from paylake.operators.ingest import parse_events
from paylake.schemas import EVENT_FIELDS


def to_messages(events: DataFrame) -> DataFrame:
    """One ``value`` per event: its JSON text. No key."""
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(json_payload(EVENT_FIELDS), "UTF-8").alias("value"),
    )


def publish_to_kafka(events: DataFrame, cfg: LedgerConfig) -> None:
    """Write the messages to the topic (needs Spark's Kafka connector)."""
    (
        to_messages(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", cfg.topic_servers)
        .option("kafka.security.protocol", cfg.security_protocol)
        .option("topic", cfg.topic)
        .save()
    )


def publish_to_folder(events: DataFrame, folder: str) -> None:
    """Write the messages as text files, one JSON object per line."""
    to_messages(events).select(F.decode("value", "UTF-8").alias("value")).write.mode(
        "overwrite"
    ).text(folder)


def publish_in_order(events: DataFrame, folder: str) -> None:
    """Write the messages in order of their timestamp text, as an export of the topic's records.

    Each writing task is a topic partition and numbers its records from 0. Spark sorts
    by range, so no task holds all messages.
    """
    ordered = events.orderBy("timestamp", "transaction_id").withColumn("_place", F.monotonically_increasing_id())
    (
        ordered.select(
            F.shiftright("_place", 33).cast("int").alias("topic_part"),
            F.col("_place").bitwiseAND((1 << 33) - 1).alias("msg_offset"),
            parse_event_time(F.col("timestamp")).alias("broker_ts"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.encode(json_payload(EVENT_FIELDS), "UTF-8").alias("msg_value"),
        )
        .write.mode("append")
        .parquet(folder)
    )


def read_folder_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by ``publish_to_folder``, as ``msg_value`` bytes."""
    return spark.read.text(folder).select(F.encode("value", "UTF-8").alias("msg_value"))


def roundtrip(events: DataFrame, folder: str) -> DataFrame:
    """Publish events to a folder and parse the messages back."""
    publish_to_folder(events, folder)
    return parse_events(read_folder_messages(events.sparkSession, folder))
