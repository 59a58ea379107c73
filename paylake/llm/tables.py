"""Reading corpus tables and passing intermediate tables between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.config import shared_work_dir
from paylake.sources.tables import read_table

# Rows of one Arrow batch: bounds what a Python worker holds when texts are long.
ARROW_ROWS = 500
# Bits for each key in the bitmap of ``rows_with_keys``: about one row in 32 without a key passes it.
KEY_BITS = 32
# Bits of the largest bitmap, 32 MB. With very many keys more rows pass; the join after it decides.
MOST_BITS = 1 << 28

__all__ = ["prepare_text_session", "read_table", "row_identity", "rows_with_keys", "written"]


def prepare_text_session(spark: SparkSession) -> SparkSession:
    """Keep Arrow batches of long texts small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later jobs start from the files, so a lost executor repeats none of the work
    behind them, and joins may split the table's hot keys again.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, a written table: a left semi join for wide rows.

    A bitmap of hashed keys goes to every executor first. Most rows without a key are
    left out by it where they are read, so only the others are shuffled for the join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(max(1, min(MOST_BITS, KEY_BITS * keys.count()))))
    block, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmap = keys.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), bit.bitwiseAND(7).cast("int")) == 1
    likely = rows.join(F.broadcast(bitmap), (block == F.col("block")) & is_set, "left_semi")
    return likely.join(keys, key, "left_semi")


def row_identity(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns ``row_id`` and ``row_check`` that lead results back to the rows of a text.

    They are the halves of a 128-bit digest of id and text. Rows that share both have
    equal texts for all practical purposes, so ids may be NULL or repeated.
    """
    known = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    digest = F.md5(F.concat(known, F.lit(" "), F.coalesce(F.col(text), F.lit(""))))
    halves = [F.conv(F.substring(digest, start, 16), 16, -10).cast("long") for start in (1, 17)]
    return [halves[0].alias("row_id"), halves[1].alias("row_check")]
