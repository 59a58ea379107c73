"""Start one pipeline stage as a long-running streaming job, or inspect data.

    python -m paylake bronze         # topic -> Bronze
    python -m paylake silver         # Bronze -> Silver + quarantine
    python -m paylake gold           # Silver -> Gold (add --cumulative for whole-day tables)
    python -m paylake publish        # generated events -> topic (--events N, --topic-export FOLDER)
    python -m paylake close          # Silver -> totals of closed days and their corrections
    python -m paylake profile PATH   # schema, preview, row count and partitions of a table
    python -m paylake decode PATH    # exported topic records as text, flagged when not JSON

Settings come from environment variables (see ``LedgerConfig.from_env``).
``--available-now`` processes what is there and stops, for scheduled runs.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from paylake.config import LedgerConfig, prepare_session
from paylake.operators.ingest import decode_messages
from paylake.operators.profile import profile
from paylake.operators.synthetic import generate
from paylake.schemas import BRONZE_STREAM_SCHEMA, SILVER_STREAM_SCHEMA
from paylake.sources.tables import read_stream
from paylake.sources.topic import publish_in_order, publish_to_kafka
from paylake.streaming.bronze import read_topic, read_topic_export, start_bronze
from paylake.streaming.day_close import start_day_close
from paylake.streaming.gold import GoldWriter, start_gold
from paylake.streaming.silver import BatchMetrics, start_silver


def print_report(spark: SparkSession, what: str, path: str | None, rows: int) -> None:
    """Print a table profile, or decoded topic records, for a person to read."""
    if not path:
        raise SystemExit(f"{what} needs a PATH")
    if what == "profile":
        report = profile(spark.read.parquet(path), 10)
    else:
        report = decode_messages(spark.read.parquet(path)).orderBy("topic_part", "msg_offset")
    report.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paylake")
    parser.add_argument("stage", choices=["bronze", "silver", "gold", "close", "publish", "profile", "decode"])
    parser.add_argument("path", nargs="?", help="table folder for profile, record export for decode")
    parser.add_argument("--rows", type=int, default=20, help="rows to print for profile and decode")
    parser.add_argument(
        "--available-now", action="store_true", help="process what is available, then stop"
    )
    parser.add_argument(
        "--cumulative", action="store_true", help="also keep whole-day Gold tables"
    )
    parser.add_argument(
        "--bounded-dedup", action="store_true", help="keep Silver dedup state only within the watermark"
    )
    parser.add_argument("--topic-export", help="folder of topic records to use instead of Kafka")
    parser.add_argument("--events", type=int, default=1000, help="generated events to publish")
    parser.add_argument(
        "--refresh-every", type=int, default=1, help="refresh whole-day Gold tables every N batches"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="shuffle partitions of a new Silver stream's dedup state"
    )
    args = parser.parse_args(argv)

    spark = prepare_session(SparkSession.builder.appName(f"paylake-{args.stage}").getOrCreate())
    cfg = LedgerConfig.from_env()
    if args.stage in ("profile", "decode"):
        print_report(spark, args.stage, args.path, args.rows)
        return
    if args.stage == "publish":
        # Every call makes other events.
        now = time.time_ns() // 1000
        events = generate(spark, args.events, now, now, span_seconds=1)
        publish_in_order(events, args.topic_export) if args.topic_export else publish_to_kafka(events, cfg)
        return
    if args.stage == "bronze":
        records = read_topic_export(spark, args.topic_export) if args.topic_export else read_topic(spark, cfg)
        queries = [start_bronze(spark, records, cfg, args.available_now)]
    elif args.stage == "silver":
        spark.streams.addListener(metrics := BatchMetrics(spark, cfg))
        bronze = read_stream(spark, cfg.bronze, BRONZE_STREAM_SCHEMA, cfg.table_format)
        queries = list(
            start_silver(spark, bronze, cfg, args.bounded_dedup, args.available_now, args.state_partitions)
        )
    elif args.stage == "close":
        silver = read_stream(spark, cfg.silver, SILVER_STREAM_SCHEMA, cfg.table_format)
        queries = [start_day_close(spark, silver, cfg, args.available_now)]
    else:
        silver = read_stream(spark, cfg.silver, SILVER_STREAM_SCHEMA, cfg.table_format)
        writer = GoldWriter(spark, cfg, args.cumulative, refresh_every=args.refresh_every)
        queries = [start_gold(spark, silver, cfg, args.cumulative, args.available_now, writer=writer)]
    if args.available_now:
        for q in queries:
            q.awaitTermination()
            if args.stage == "silver":
                metrics.wait_for(q)
        if args.stage == "gold":
            writer.refresh_pending()
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
