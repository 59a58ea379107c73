"""Table inspection: counts, partitions, previews, files and integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import is_finite


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """Number of rows, every row counted; tagged with a table name if given."""
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    if name is None:
        return counted
    return counted.select(F.lit(name).alias("table_name"), "n_rows")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [row_count(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def partition_column(df: DataFrame) -> str | None:
    """The date column a table is partitioned by: event_date, else ingestion_date."""
    for candidate in ("event_date", "ingestion_date"):
        if candidate in df.columns:
            return candidate
    return None


def partition_values(df: DataFrame) -> DataFrame:
    """Distinct partition dates, ascending, NULL first.

    Tables with neither date column yield a one-row report saying so.
    """
    col = partition_column(df)
    if col is None:
        spark = df.sparkSession
        return spark.createDataFrame(
            [("no event_date or ingestion_date column",)], "report string"
        )
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def partition_row_counts(df: DataFrame, col: str = "event_date") -> DataFrame:
    """Rows per partition value and its share of the table.

    The share's denominator is a window over the per-date counts (one row
    per date), never over the table's rows.
    """
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return per.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def preview(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (binary string order), else any ``n``."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)


def data_files(df: DataFrame) -> DataFrame:
    """The data files a scan of ``df`` reads, with rows and bytes per file."""
    return df.select("_metadata.file_path", "_metadata.file_size").groupBy(
        "file_path", "file_size"
    ).agg(F.count(F.lit(1)).alias("rows"))


def profile(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """Schema, preview, row count and sorted partitions as one report.

    Rows are ``(section, position, name, value)``: ``schema`` rows name each
    column and its type, ``preview`` rows hold a row as JSON text,
    ``row_count`` holds the count and ``partition`` rows the sorted dates.
    The count and the partitions come from one per-partition count.
    """
    spark = df.sparkSession
    schema_rows = spark.createDataFrame(
        [("schema", i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "section string, position long, name string, value string",
    )
    shown = preview(df, n, order_by)
    sort_key = order_by or df.columns[0]
    previews = shown.select(
        F.lit("preview").alias("section"),
        F.row_number().over(Window.orderBy(F.col(sort_key).asc_nulls_first())).cast("long").alias(
            "position"
        ),
        F.lit(None).cast("string").alias("name"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"),
    )
    col = partition_column(df)
    per_partition = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")) if col else None
    counted = per_partition.agg(F.sum("n_rows").alias("n_rows")) if col else row_count(df)
    count = counted.select(
        F.lit("row_count").alias("section"),
        F.lit(0).cast("long").alias("position"),
        F.lit("rows").alias("name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("string").alias("value"),
    )
    parts = [schema_rows, previews, count]
    if col is not None:
        parts.append(
            per_partition.select(
                F.lit("partition").alias("section"),
                F.row_number().over(Window.orderBy(F.col(col).asc_nulls_first())).cast("long").alias(
                    "position"
                ),
                F.lit(col).alias("name"),
                F.col(col).cast("string").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Currencies a Silver row may carry, exactly as stored.
SILVER_CURRENCIES = ["USD", "ARS", "EUR"]


def silver_integrity_check(silver: DataFrame, currencies=SILVER_CURRENCIES) -> DataFrame:
    """Every Silver row that breaks a promise of validation or deduplication.

    One output row per failing (check, row): ``duplicate_id``,
    ``untrimmed_id``, ``non_finite_amount``, ``non_positive_amount``,
    ``bad_currency`` and ``date_mismatch``. Each row is checked once in a
    single pass that lists its failing checks; duplicate ids come from one
    aggregation joined back, which pre-aggregates a hot id instead of
    gathering it in one window partition.
    """
    tid, uid, amount = F.col("transaction_id"), F.col("user_id"), F.col("amount")
    rows = silver.select("transaction_id", "user_id", "amount", "currency", "event_ts_utc", "event_date")
    dup_ids = (
        rows.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("transaction_id", F.lit(True).alias("_dup"))
    )
    flagged = rows.join(dup_ids, "transaction_id", "left")

    def untrimmed(c):
        return (c == "") | (c != F.trim(c))

    checks = {
        "duplicate_id": F.coalesce(F.col("_dup"), F.lit(False)),
        "untrimmed_id": F.coalesce(untrimmed(tid) | untrimmed(uid), F.lit(False)),
        "non_finite_amount": F.coalesce(~is_finite(amount), F.lit(False)),
        "non_positive_amount": F.coalesce(amount <= 0, F.lit(False)),
        "bad_currency": ~F.coalesce(F.col("currency").isin(list(currencies)), F.lit(False)),
        "date_mismatch": ~F.col("event_date").eqNullSafe(F.to_date("event_ts_utc")),
    }
    failing = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda c: c.isNotNull(),
    )
    return flagged.select(
        F.explode(failing).alias("check_name"), "transaction_id", "amount", "event_date"
    )
