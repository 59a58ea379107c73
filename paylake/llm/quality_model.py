"""Text quality from hashed word n-grams, by logistic regression.

A text's features are its words, its word pairs and the shapes of both (the runs
of capitals, small letters, digits and signs a word is made of), all hashed into
one weight table. Training follows the regularised leader (FTRL-proximal), which
keeps rarely seen features near zero. A score is a sparse dot product: the mean
weight of the features of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.labelled import held_out, training_labels
from paylake.llm.tables import prepare_text_session, read_table, written
from paylake.llm.text_batches import document_groups, find_words, mix

TABLE_BITS = 18
# Labelled documents that the model is trained on at most, in this many models that are averaged.
TRAINING_ROWS = 16_000
SHARDS = 4
PASSES = 3
# How far one feature that fills a text moves its score.
SCALE = 8.0
PREDICT_FROM = 0.3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48


def _shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of the shape of every word: its kinds of characters, each run once."""
    kinds = _SHAPE[data]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[offsets < len(data)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return find_words(kinds[keep], kept[offsets]).hashes


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots, one row per word, and the word bounds of each document."""
    words = find_words(data, offsets)
    shapes = _shapes(data, offsets)
    # The first word of a document is paired with its beginning, not with another document.
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    before, shape_before = np.roll(words.hashes, 1), np.roll(shapes, 1)
    before[first] = shape_before[first] = 0
    pair = before * np.uint64(3) + words.hashes
    pair[before == words.hashes] = np.uint64(1)
    shape_pair = shape_before * np.uint64(5) + shapes
    kinds = [words.hashes, pair, shapes * np.uint64(7), shape_pair]
    slots = np.stack([mix(k) >> np.uint64(64 - TABLE_BITS) for k in kinds], axis=1).astype(np.int64)
    return slots, words.bounds


def _raw_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the features of each text; 0 for texts without words."""
    out = np.zeros(len(column))
    for row, end, data, offsets in document_groups(column):
        slots, bounds = text_features(data, offsets)
        count = np.diff(bounds)
        used = count > 0
        if used.any():
            # Each text is added up by itself, so its score is the same in any batch.
            sums = np.add.reduceat(weights[slots].sum(axis=1, dtype=np.float64), bounds[:-1][used])
            out[row:end][used] = sums / (count[used] * slots.shape[1])
    return out * SCALE


class FollowTheLeader:
    """FTRL-proximal logistic regression over hashed features; the last slot is the intercept."""

    def __init__(self, slots: int, rate: float = 0.3, smooth: float = 1.0, sparse: float = 0.002, ridge: float = 0.01):
        self.gradients, self.squares = np.zeros(slots + 1), np.zeros(slots + 1)
        self.rate, self.smooth, self.sparse, self.ridge = rate, smooth, sparse, ridge

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.sparse, 0)
        return -shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.ridge)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label
        slope = error * values
        grown = self.squares[at] + slope**2
        self.gradients[at] += slope - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = grown


def _train(table: pa.Table) -> pa.Table:
    """One model over one shard of the sample, as its nonzero weights."""
    table = table.sort_by([("order", "ascending")])
    rows = []
    labels = table["label"].to_pylist()
    for row, _, data, offsets in document_groups(table["text"].combine_chunks(), size=1):
        slots, _ = text_features(data, offsets)
        at, counts = np.unique(slots, return_counts=True)
        values = np.append(counts * (SCALE / max(1, slots.size)), 1.0)
        rows.append((np.append(at, 1 << TABLE_BITS), values, labels[row]))
    model = FollowTheLeader(1 << TABLE_BITS)
    for _ in range(PASSES):
        for row in rows:
            model.learn(*row)
    weights = model.weights()
    used = np.flatnonzero(weights)
    return pa.table({"slot": pa.array(used, pa.int64()), "weight": pa.array(weights[used], pa.float64())})


def train_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of a quality model; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1)."""
    known = training_labels(labels, "quality").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    known = F.broadcast(written(known, "quality-sample"))
    order = F.xxhash64("doc_id", "text").alias("order")
    sample = documents.join(known, "doc_id").select((F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))).alias("shard"), order, "text", "label")
    models = sample.groupBy("shard").applyInArrow(_train, "slot long, weight double")
    weights = np.zeros((1 << TABLE_BITS) + 1)
    rows = models.groupBy("slot").agg(F.sum("weight") / SHARDS).toPandas().to_numpy()
    weights[rows[:, 0].astype(int)] = rows[:, 1]
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``.

    NULL and empty texts get the score of the intercept alone. Ids may be NULL or
    repeated; other columns are ignored.
    """
    prepare_text_session(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, intercept = model.value[:-1], float(model.value[-1])
        for batch in batches:
            scores = 1 / (1 + np.exp(-np.clip(_raw_scores(batch.column("text"), table) + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, train_quality(documents, read_table(spark, data_dir, "labels")))
