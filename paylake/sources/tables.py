"""Batch access to the ledger tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.sources.sinks import is_folder

LEDGER_TABLES = ["tx_messages", "tx_bronze", "tx_silver", "gold_daily_appends"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one ledger table, with partition discovery."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One ledger table, a folder of files or a single file, as a stream of its files."""
    path, reader = table_path(data_dir, name), spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked by its name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan a table folder written by one of the pipeline's jobs.

    With its declared ``schema`` a folder that holds no rows yet reads as
    an empty table instead of failing schema inference. Delta tables know
    their schema and accept no other.
    """
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table folder as a stream of its new files, under a declared schema.

    Declaring the schema (partition columns included) lets a stream start
    before the table has any data.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "delta":
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
