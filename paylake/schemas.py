"""Schemas of the event and of every ledger table, each defined once."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paylake.functions.rules import REASONS

EVENT_FIELDS = ["transaction_id", "user_id", "amount", "currency", "timestamp"]

# The five fields of a transaction event as the topic carries it.
EVENT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("currency", StringType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

BRONZE_COLUMNS = EVENT_FIELDS + ["event_ts", "event_date"]
SILVER_COLUMNS = EVENT_FIELDS + ["event_ts_utc", "event_date"]
QUARANTINE_COLUMNS = EVENT_FIELDS + [
    "event_ts_utc",
    "validation_reason",
    "raw_payload",
    "event_date",
]

# Landed Bronze rows as the Silver stage reads them.
BRONZE_LANDED_SCHEMA = StructType(
    EVENT_SCHEMA.fields + [StructField("ingested_at", TimestampType(), True)]
)

# Silver rows, partitioned by event_date.
SILVER_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("event_ts_utc", TimestampType(), True),
        StructField("event_date", DateType(), True),
    ]
)

# The Bronze table as the Silver stream reads it: the landed event fields
# and the partition columns the Bronze writer adds.
BRONZE_STREAM_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("event_ts", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("run", LongType(), True),
    ]
)

# The Silver table as the Gold stream reads it.
SILVER_STREAM_SCHEMA = SILVER_SCHEMA

# Tables as the pipeline's own jobs write them (partition columns last), read
# back under these schemas so that a table with no rows yet still reads.
BRONZE_TABLE_SCHEMA = StructType(
    [
        StructField("topic_part", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("broker_ts", TimestampType(), True),
    ]
    + EVENT_SCHEMA.fields
    + [
        StructField("event_ts", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("run", LongType(), True),
    ]
)

SILVER_TABLE_SCHEMA = StructType(
    SILVER_SCHEMA.fields[:-1]
    + [
        StructField("ingested_at", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("run", LongType(), True),
    ]
)

QUARANTINE_TABLE_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("event_ts_utc", TimestampType(), True),
        StructField("validation_reason", StringType(), True),
        StructField("raw_payload", StringType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("run", LongType(), True),
    ]
)

OFFSETS_LOG_SCHEMA = StructType(
    [
        StructField("topic_part", IntegerType(), True),
        StructField("max_offset", LongType(), True),
        StructField("run", LongType(), True),
    ]
)

# What the Silver job did with each batch; the six reasons add up to the rejected rows.
SILVER_BATCH_LOG_SCHEMA = StructType(
    [
        StructField("ingested_at", TimestampType(), True),
        StructField("input_rows", LongType(), True),
        StructField("valid_rows", LongType(), True),
        StructField("max_event_ts", TimestampType(), True),
        StructField("batch_no", IntegerType(), True),
        StructField("threshold", TimestampType(), True),
        StructField("written", LongType(), True),
        StructField("late_rows", LongType(), True),
        StructField("rejected_rows", LongType(), True),
        *[StructField(reason.lower(), LongType(), True) for reason in REASONS],
        StructField("run", LongType(), True),
    ]
)
