"""Quality rules judged per document and per host, in DataFrame functions only.

Each document is measured and fails a rule or not. Failures are added up by host,
and a host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to them, so a few bad pages do not condemn a small host. Documents that
fail a rule go, and all documents of a host whose shrunk rate passes the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import read_table, written

MIN_WORDS = 20
# Words of a text that may lie in repeated windows, in percent, and the window length (a power of two).
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Signs of markup and lists for every hundred words, and repeated lines of all lines in percent.
MAX_SYMBOL_PERCENT = 50
MAX_DUPLICATE_LINE_PERCENT = 50
# Shrunk share of failing documents above which a host is rejected.
MAX_HOST_FAILURES = 0.5

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"


def _let(value: Column, use) -> Column:
    """Compute an array once and use it many times inside other array functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""
    sorted_windows = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def starts(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["hash"] == x["hash"], F.lit(False))
        met = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(met, lambda x: x["at"]))

    def total(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    return _let(_let(sorted_windows, starts), total)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``REPEAT_WINDOW`` words that the text holds twice or more."""

    def doubled(length: int):
        """From the hashes of all runs of ``length`` words to those of runs twice as long."""

        def join(runs: Column) -> Column:
            later = F.slice(runs, length + 1, F.size(runs))
            return F.zip_with(F.slice(runs, 1, F.size(later)), later, lambda a, b: F.xxhash64(a, b))

        return join

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_covered_words(windows))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for length in (1, 2, 4):
        runs = _let(runs, doubled(length))
    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(_let(runs, count))


def measure_documents(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, and whether it fails the base rules."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    # Each array is a column of its own, so that it is computed once.
    split = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").alias("host"),
        words.alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    too_many = (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines")
    )
    return counted.withColumn("base_failed", base_failed).withColumn("failed", base_failed | too_many).drop("n_lines")


def judge_hosts(measured: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior whose moments match the spread of all hosts."""
    hosts = measured.where("host IS NOT NULL").groupBy("host")
    hosts = written(hosts.agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("bad")), "hosts")
    sums = hosts.agg(F.count("*"), F.sum("n"), F.sum("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    count, total, bad, squares = (float(x or 0) for x in sums)
    mean = (bad + 0.5) / (total + 1)
    # Spread between hosts beyond what chance gives to hosts of these sizes.
    spread = (squares - total * mean**2 - count * mean * (1 - mean)) / max(1.0, total)
    strength = min(1e4, max(2.0, mean * (1 - mean) / max(spread, 1e-9) - 1))
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", rate.alias("host_failures"))


def apply_host_rules(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and its host's ``host_failures``.

    ``source`` names the host. Documents without a host are judged by their own text
    alone; NULL and empty texts have no words and fail them. Ids may be NULL or
    repeated; other columns are ignored.
    """
    measured = written(measure_documents(documents), "measured")
    judged = measured.join(written(judge_hosts(measured), "host-rates"), "host", "left")
    host_kept = F.coalesce(F.col("host_failures") <= MAX_HOST_FAILURES, F.lit(True))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*counts, (~F.col("failed") & host_kept).alias("kept"), "failed", "host_failures")


def document_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and come from a host that mostly does."""
    return apply_host_rules(read_table(spark, data_dir, "documents"))
