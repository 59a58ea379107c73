"""Compaction of a date-partitioned Parquet table.

Streaming writers leave many small files per date partition (one per task,
per micro-batch). Compaction rewrites each partition that has more files
than its size needs into files near a target size, without changing a row.

All partitions are rewritten in one distributed job into a staging folder
inside the table (folders starting with ``_`` are invisible to readers);
then each rewritten partition folder is swapped in with two renames, so a
reader lists either the old or the new files of a partition, never both.
The old files are kept under ``_compaction/<id>/old`` for the operator to
remove once no reader needs them. They hold what they held, also rows that are
erased from the table later.

In a table whose jobs write ``<partition>/run=<n>``, the runs of a partition
become one, under the highest number among them. Compact partitions that no job
writes to at the time. The new files bear the time of the newest old one, so a
stream over the table passes over them once they are older than its
``maxFileAge`` (seven days if not set); compact only such partitions where a
stream reads the table.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
# Marks a compaction whose swaps are all done.
_ENDED = "ended"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def partition_layout(spark: SparkSession, path: str, partition_col: str) -> list[dict]:
    """Folder name, value text, data files, bytes, newest file time and highest run of each partition."""
    fs, jvm = _fs(spark, path)
    out = []
    prefix = partition_col + "="
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix):
            continue
        files, found = [], fs.listFiles(status.getPath(), True)
        while found.hasNext():
            file = found.next()
            if not file.getPath().getName().startswith(("_", ".")):
                files.append(file)
        folders = {f.getPath().getParent().getName() for f in files}
        out.append(
            {
                "dir": name,
                "value": unquote(name[len(prefix):]),
                "files": len(files),
                "bytes": sum(f.getLen() for f in files),
                "newest": max((f.getModificationTime() for f in files), default=0),
                "run": max((int(f[4:]) for f in folders if f.startswith("run=")), default=None),
            }
        )
    return out


def finish_interrupted_swaps(spark: SparkSession, path: str) -> list[str]:
    """Complete partition swaps that a stopped compaction left half done.

    A partition whose folder was moved aside but not replaced gets the
    compacted folder when it was fully written, otherwise its old folder
    back. Compactions that ended are left alone, so a partition removed after
    one stays removed. Returns the partitions restored.
    """
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(f"{path.rstrip('/')}/_compaction")
    restored = []
    if not fs.exists(root):
        return restored
    for run in fs.listStatus(root):
        old_root = Path(run.getPath(), "old")
        if not fs.exists(old_root) or fs.exists(Path(run.getPath(), _ENDED)):
            continue
        for moved in fs.listStatus(old_root):
            name = moved.getPath().getName()
            live = Path(f"{path.rstrip('/')}/{name}")
            if fs.exists(live):
                continue
            new_dir = Path(run.getPath(), f"new/{name}")
            fs.rename(new_dir if fs.exists(new_dir) else moved.getPath(), live)
            restored.append(name)
        fs.create(Path(run.getPath(), _ENDED)).close()
    return restored


def compact_table(
    spark: SparkSession,
    path: str,
    partition_col: str = "event_date",
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    fmt: str = "parquet",
) -> list[dict]:
    """Compact every partition holding more files than its bytes need.

    Returns the partitions rewritten, with their file counts before and the
    number of files they were rewritten into. A swap left half done by an
    earlier, stopped compaction is completed first.
    """
    finish_interrupted_swaps(spark, path)
    plan = []
    for p in partition_layout(spark, path, partition_col):
        want = max(1, math.ceil(p["bytes"] / target_file_bytes))
        if p["files"] > want:
            plan.append({**p, "target_files": want})
    if not plan:
        return []
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}/_compaction/{run}"
    targets = spark.createDataFrame(
        [(p["value"], p["target_files"], p["run"]) for p in plan], "_value string, _n int, _run long"
    )
    by_run = any(p["run"] is not None for p in plan)
    layout = [partition_col, "run"] if by_run else [partition_col]
    # A row's place in its file spreads equal rows too, and is the same when a task runs again.
    place = ["_metadata.file_path", *(["_metadata.row_index"] if fmt == "parquet" else [])]
    inference_key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(inference_key, "true")
    spark.conf.set(inference_key, "false")
    try:
        table = spark.read.format(fmt).load(path)
        data_cols = [c for c in table.columns if c not in layout]
        null_value = "__HIVE_DEFAULT_PARTITION__"
        keyed = table.select(
            "*", F.coalesce(F.col(partition_col), F.lit(null_value)).alias("_value"), F.xxhash64(*place).alias("_place")
        ).join(F.broadcast(targets), "_value")
        if by_run:
            keyed = keyed.withColumn("run", F.col("_run"))
        bucket = F.pmod("_place", F.col("_n"))
        total = sum(p["target_files"] for p in plan)
        (
            keyed.withColumn("_bucket", bucket)
            .repartition(total, partition_col, "_bucket")
            .select(*data_cols, *layout)
            .write.format(fmt)
            .partitionBy(*layout)
            .save(f"{staging}/new")
        )
    finally:
        spark.conf.set(inference_key, previous)
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(f"{staging}/old"))
    for p in plan:
        new_dir = Path(f"{staging}/new/{p['dir']}")
        live = Path(f"{path.rstrip('/')}/{p['dir']}")
        if not fs.exists(new_dir):
            raise RuntimeError(f"compacted files for {p['dir']} are missing; table left as it was")
        written = fs.listFiles(new_dir, True)
        while written.hasNext():
            fs.setTimes(written.next().getPath(), p["newest"], -1)
        fs.rename(live, Path(f"{staging}/old/{p['dir']}"))
        fs.rename(new_dir, live)
    fs.create(Path(f"{staging}/{_ENDED}")).close()
    return [
        {"partition": p["dir"], "files_before": p["files"], "files_after": p["target_files"]}
        for p in plan
    ]

