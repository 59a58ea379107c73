"""Table writes that are safe to repeat.

Parquet folders have no transactions, so every write here is shaped to give
the same table when it is run again after a failure:

* ``write_run`` writes one run's rows into their own ``run=<n>`` partitions
  (below the date partition) with dynamic partition overwrite, so a rerun
  of run ``n`` replaces exactly what the failed attempt wrote;
* ``append_run`` adds rows to a run's partitions and replaces no file, for tables
  that a stream reads; the caller leaves out what is there already;
* ``rewrite_dates`` changes stored rows by rewriting only the dates that hold
  them;
* ``replace_batches`` rewrites the date partitions a batch touches, keeping
  other batches' rows and replacing this batch's rows;
* ``overwrite_partitions`` replaces whole date partitions and leaves all
  other dates untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylake.config import ensure_checkpoint_dir


def _locate(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def in_values(column: str, values: list) -> Column:
    """Whether a column has one of the values, NULL being a value like any other."""
    found = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in values else found


def _empty_folders(spark: SparkSession, folders: list[str], schema: StructType, fmt: str) -> None:
    """Replace the rows of single partition folders by none; a folder stays, with an empty file."""
    nothing = spark.createDataFrame([], schema)
    for folder in folders:
        nothing.write.format(fmt).mode("overwrite").save(folder)


def _data_schema(df: DataFrame, partition_cols: list[str]) -> StructType:
    return StructType([f for f in df.schema.fields if f.name not in partition_cols])


def write_run(
    df: DataFrame,
    path: str,
    run_no: int,
    partition_cols: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write one run's rows under ``<partition>/run=<run_no>``, replacing a failed attempt.

    Partitions that only the failed attempt wrote are emptied first, so a rerun may
    put its rows elsewhere.
    """
    cols = list(["event_date"] if partition_cols is None else partition_cols) + ["run"]
    if fmt != "delta":
        left = _run_folders(df.sparkSession, path, run_no, len(cols) - 1)
        _empty_folders(df.sparkSession, left, _data_schema(df, cols), fmt)
    _write_dynamic(df.withColumn("run", F.lit(run_no).cast("long")), path, cols, fmt)


def _run_folders(spark: SparkSession, path: str, run_no: int, levels: int) -> list[str]:
    """The folders of one run, below ``levels`` other partition columns."""
    fs, pattern = _locate(spark, path.rstrip("/") + "/*" * levels + f"/run={run_no}")
    return [status.getPath().toString() for status in fs.globStatus(pattern) or []]


def run_exists(spark: SparkSession, path: str, run_no: int, partition_cols: list[str], fmt: str = "parquet") -> bool:
    """Whether a table may hold rows of this run."""
    if fmt == "delta":
        return path_exists(spark, path)
    return bool(_run_folders(spark, path, run_no, len(partition_cols)))


def append_run(df: DataFrame, path: str, run_no: int, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Add rows to one run's ``<partition>/run=<run_no>`` partitions; files that are there stay."""
    rows = df.withColumn("run", F.lit(run_no).cast("long"))
    rows.write.format(fmt).mode("append").partitionBy(*partition_cols, "run").save(path)


def _partition_folder(path: str, values: dict) -> str:
    """The folder of one partition, named as Spark names it."""
    parts = [f"{name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for name, v in values.items()]
    return "/".join([path.rstrip("/"), *parts])


def dates_with(table: DataFrame, wanted: Column) -> list[Row]:
    """Dates that hold ``wanted`` rows: ``event_date``, all its rows (``n_rows``) and those ``wanted``."""
    hit = F.coalesce(wanted, F.lit(False))
    per_date = table.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(hit).alias("wanted"))
    return per_date.where(F.col("wanted") > 0).collect()


def rewrite_dates(table: DataFrame, path: str, dates: list, rewrite: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> None:
    """Rewrite the rows that a table written by runs holds for ``dates``; files of other dates stay.

    ``table`` is the table as read from ``path``, and ``rewrite`` gives the new rows of those
    dates. Spark writes them beside the table and moves them in when all are written, so the
    files being read stay until then.
    """
    if not dates:
        return
    cols = ["event_date", "run"]
    touched = table.where(in_values("event_date", dates))
    before = {tuple(r) for r in touched.select(*cols).distinct().collect()}
    rows = rewrite(touched)
    left = {tuple(r) for r in rows.select(*cols).distinct().collect()}
    _write_dynamic(rows, path, cols, fmt)
    emptied = [_partition_folder(path, dict(zip(cols, values))) for values in before - left]
    _empty_folders(table.sparkSession, emptied, _data_schema(rows, cols), fmt)


def replace_dates(df: DataFrame, path: str, dates: list, fmt: str = "parquet") -> None:
    """Let ``dates`` of a table partitioned by ``event_date`` hold the rows of ``df`` and no others."""
    spark = df.sparkSession
    left = {r[0] for r in df.select("event_date").distinct().collect()}
    _write_dynamic(df, path, ["event_date"], fmt)
    emptied = [_partition_folder(path, {"event_date": date}) for date in dates if date not in left]
    _empty_folders(spark, [f for f in emptied if path_exists(spark, f)], _data_schema(df, ["event_date"]), fmt)


def _write_dynamic(df: DataFrame, path: str, partition_cols: list[str], fmt: str) -> None:
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str = "event_date", fmt: str = "parquet"
) -> None:
    """Replace the partitions present in ``df``; other partitions stay."""
    _write_dynamic(df, path, [partition_col], fmt)


def replace_batches(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    batch_col: str = "batch_id",
    partition_col: str = "event_date",
    fmt: str = "parquet",
    materialize: bool = True,
) -> None:
    """Upsert whole batches: rows of a batch id already stored are replaced.

    Only the partitions the new rows touch are read and rewritten. The merged
    rows are checkpointed to the cluster's checkpoint folder before the
    overwrite, so the write never reads the files it replaces. ``rows`` is
    checkpointed first unless the caller says it is cheap to recompute
    (``materialize=False``, e.g. when it derives from a checkpoint).
    """
    ensure_checkpoint_dir(spark)
    if materialize:
        rows = rows.checkpoint(eager=True)
    if path_exists(spark, path):
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
        old = spark.read.format(fmt).load(path).where(in_values(partition_col, touched))
        kept = old.join(rows.select(batch_col).distinct(), batch_col, "left_anti")
        merged = kept.unionByName(rows.select(*old.columns)).checkpoint(eager=True)
    else:
        merged = rows
    overwrite_partitions(merged, path, partition_col, fmt)
