"""Removal of passages that repeat anywhere in a corpus, by seed and extend.

A passage repeats when ``window`` consecutive words also start at another place,
in the same or another document. Seeds are winnowed anchors: in every window the
short word run with the smallest hash. Equal windows have equal anchors at equal
places, so only places that share an anchor can be parts of one repeat.

1. Every document lists its anchors, each with the stretch of words around it
   that its windows cover and a hash of that stretch.
2. Places are joined on repeated anchors. Where all places of an anchor have the
   same stretch, the whole stretch repeats: the match extends to both its ends.
3. Where the stretches of an anchor differ, a repeat ends inside some of them.
   These are extended window by window; windows met twice repeat.
4. The touching windows of a document join into its maximal repeats, whose words
   are removed.

Places of an anchor are counted, never paired, so work grows with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table, row_identity, written
from paylake.llm.text_batches import document_groups, find_words, sequence_hashes, span_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 10


def _first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value in each run of ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


def anchor_stretches(hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and stretch hash of each anchor."""
    count = len(hashes) - window + 1
    if count <= 0:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = sequence_hashes(hashes, anchor)
    chosen = _first_minimum(grams, window - anchor + 1)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    whole = np.flatnonzero(np.arange(window, window + count) <= bounds[document + 1])
    chosen, document = chosen[whole], document[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(whole)))
    begins = whole[first]
    stretches = span_hashes(hashes, begins, begins + windows + window - 1)
    return document[first], begins, windows, grams[chosen[first]], stretches


def _batches(table: dict, schema: pa.Schema, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_arrays([pa.array(table[f.name], f.type) for f in schema], schema=schema).to_batches(rows)


_ANCHOR_SCHEMA = "row_id long, row_check long, first int, windows int, anchor long, stretch long"


def _list_anchors(window: int, anchor: int):
    schema = pa.schema(
        [("row_id", pa.int64()), ("row_check", pa.int64()), ("first", pa.int32())]
        + [("windows", pa.int32()), ("anchor", pa.int64()), ("stretch", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checks = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("row_id", "row_check"))
            for row, end, data, offsets in document_groups(batch.column("text")):
                words = find_words(data, offsets)
                doc, first, windows, anchors, stretches = anchor_stretches(words.hashes, words.bounds, window, anchor)
                out = {"row_id": ids[row:end][doc], "row_check": checks[row:end][doc], "first": first - words.bounds[doc]}
                out |= {"windows": windows, "anchor": anchors.view(np.int64), "stretch": stretches.view(np.int64)}
                yield from _batches(out, schema)

    return run


def _list_windows(window: int):
    """Hashes of every window of the stretches listed beside a text."""
    schema = pa.schema([("row_id", pa.int64()), ("row_check", pa.int64()), ("first", pa.int32()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checks = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("row_id", "row_check"))
            for row, end, data, offsets in document_groups(batch.column("text")):
                words = find_words(data, offsets)
                grams = sequence_hashes(words.hashes, window)
                marks = batch.column("marks").slice(row, end - row)
                doc = np.repeat(np.arange(end - row), marks.value_lengths().to_numpy(zero_copy_only=False))
                first, count = (x.to_numpy(zero_copy_only=False) for x in marks.flatten().flatten())
                place = np.repeat(np.arange(len(first)), count)
                at = first[place] + np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
                doc = doc[place]
                out = {"row_id": ids[row:end][doc], "row_check": checks[row:end][doc], "first": at}
                yield from _batches(out | {"words": grams[words.bounds[doc] + at].view(np.int64)}, schema)

    return run


def _remove_marked(window: int, keep_text: bool):
    """Drop the words covered by the marked windows of each text."""
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
    schema = pa.schema(fields + [("kept_text" if keep_text else "kept_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(*(batch.column(n) for n in ("doc_id", "text", "marks"))):
                words = (text.as_buffer() or b"") and text.as_buffer().to_pybytes().split()
                total, reach = len(words), 0
                if marks.is_valid:
                    kept = []
                    for first, count in sorted((m["first"], m["windows"]) for m in marks.as_py()):
                        kept += words[reach:first]
                        reach = max(reach, first + count + window - 1)
                    words = kept + words[reach:]
                text = b" ".join(words)
                value = text.decode() if keep_text else hashlib.sha256(text).hexdigest()
                rows.append((doc_id.as_py(), total, total - len(words), value))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _marks(places: DataFrame) -> DataFrame:
    """Marked stretches per text; copies of a text bring equal marks, which are kept once."""
    marks = F.collect_set(F.struct("first", "windows")).alias("marks")
    return places.groupBy("row_id", "row_check").agg(marks)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    keep_text: bool = False,
) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts elsewhere.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and the
    kept words joined by one space, as ``kept_text`` or as its ``kept_sha256``.
    Repeats are judged on the input: all places of a repeat lose their words.
    NULL and empty texts have no words. Repeated rows are repeats of each other.
    Ids may be NULL or repeated; other columns are ignored.
    """
    prepare_text_session(documents.sparkSession)
    texts = documents.select("doc_id", "text", *row_identity())
    anchors = texts.select("row_id", "row_check", "text").mapInArrow(_list_anchors(window, anchor), _ANCHOR_SCHEMA)
    anchors = written(anchors, "anchors")

    stretch_range = [F.count("*").alias("places"), F.min("stretch").alias("low"), F.max("stretch").alias("high")]
    shared = anchors.groupBy("anchor").agg(*stretch_range).where("places > 1")
    shared = written(shared.select("anchor", (F.col("low") != F.col("high")).alias("differ")), "shared-anchors")
    places = written(anchors.join(shared, "anchor").drop("anchor"), "anchor-places")

    # Stretches that occur once, among places of one anchor that differ: a repeat ends inside them or next to them.
    place = F.struct("row_id", "row_check", "first", "windows")
    stretches = places.where("differ").groupBy("stretch").agg(F.count("*").alias("places"), F.min(place).alias("place"))
    stretches = written(stretches, "stretches")
    single = stretches.where("places = 1").select("stretch")
    whole = places.join(single, "stretch", "left_anti").select("row_id", "row_check", "first", "windows")

    listed = texts.select("row_id", "row_check", "text").join(_marks(stretches.select("place.*")), ["row_id", "row_check"])
    windows = listed.mapInArrow(_list_windows(window), "row_id long, row_check long, first int, words long")
    windows = written(windows, "windows")
    met = windows.groupBy("words").agg(F.count("*").alias("places")).where("places > 1").select("words")
    partial = windows.join(written(met, "repeated-windows"), "words")
    partial = partial.select("row_id", "row_check", "first", F.lit(1).alias("windows"))

    marked = texts.join(_marks(whole.unionByName(partial)), ["row_id", "row_check"], "left")
    value = "kept_text" if keep_text else "kept_sha256"
    return marked.select("doc_id", "text", "marks").mapInArrow(
        _remove_marked(window, keep_text), f"doc_id long, n_words long, n_removed long, {value} string"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document once passages of 35 words that occur elsewhere are gone."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
