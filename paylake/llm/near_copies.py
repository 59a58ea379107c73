"""Near copies of documents, by weighted samples of their word shingles.

A document is its runs of five words, weighted by how often they occur in it and how
few documents share them. Improved consistent weighted sampling draws samples that two
documents have in common as often as their weighted Jaccard similarity says. Documents
with equal samples in any band are candidates, and their exact similarity decides.

Equal texts are one node from the start. In a bucket of candidates all nodes are first
compared with one of them, then with a few. So large groups of copies cost one comparison
for each copy. Where nodes of a bucket are still in different groups, the nodes outside
its largest group are compared with all others, block by block, so no link is missed and
no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.tables import prepare_text_session, read_table, rows_with_keys, written
from paylake.llm.text_batches import document_groups, find_words, mix, sequence_hashes, span_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 3
# Document frequencies are counted in this many slots. Shingles that share a slot are counted
# together, so frequencies below about one document in a hundred are not told apart, at any size.
FREQUENCY_SLOTS = 1 << 16
# Nodes of a bucket that the others are compared with, round by round, before blocks are compared.
COMPARED_WITH = (1, 8)
# Nodes in a block; a task holds the shingles of two blocks at a time.
BLOCK_NODES = 256

_DRAW_BITS = 16
_CHUNK = 1 << 13


def document_shingles(hashes: np.ndarray, grams: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of one document and how often each occurs; a shorter text is one shingle."""
    if end - begin >= SHINGLE_WORDS:
        return np.unique(grams[begin : end - SHINGLE_WORDS + 1], return_counts=True)
    if end == begin:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return span_hashes(hashes[begin:end], np.array([0]), np.array([end - begin])), np.ones(1, dtype=np.int64)


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles and counts of each text, in order."""
    for row, end, data, offsets in document_groups(column):
        words = find_words(data, offsets)
        grams = sequence_hashes(words.hashes, SHINGLE_WORDS)
        for i in range(end - row):
            yield document_shingles(words.hashes, grams, words.bounds[i], words.bounds[i + 1])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)


@dataclass
class Weights:
    """Logarithms of inverse document frequencies by slot."""

    rarity: np.ndarray

    def of(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self.rarity[_slot(shingles)]


def shingle_weights(texts: DataFrame) -> Weights:
    """Weights from the document frequencies of the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros(FREQUENCY_SLOTS, dtype=np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for shingles, _ in shingle_sets(batch.column("text")):
                counts += np.bincount(_slot(shingles), minlength=FREQUENCY_SLOTS) if len(shingles) > 1 << 14 else 0
                if len(shingles) <= 1 << 14:
                    np.add.at(counts, _slot(shingles), 1)
        used = np.flatnonzero(counts)
        slots, values = np.append(used, -1), np.append(counts[used], documents)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(values)], ["slot", "count"])

    rows = texts.select("text").mapInArrow(run, "slot long, count long").groupBy("slot").agg(F.sum("count")).toPandas().to_numpy()
    frequency, documents = np.zeros(FREQUENCY_SLOTS), 1.0
    for slot, count in rows:
        if slot < 0:
            documents = max(1.0, float(count))
        else:
            frequency[slot] = count
    return Weights(1 + np.log((documents + 1) / (np.minimum(frequency, documents) + 1)))


class Sampler:
    """Improved consistent weighted sampling with a fixed table of random draws."""

    def __init__(self):
        draw = np.random.Generator(np.random.PCG64(20_240_229))
        size = 1 << _DRAW_BITS
        self.step = draw.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_c = np.log(draw.gamma(2.0, 1.0, size)).astype(np.float32)
        self.shift = draw.random(size, dtype=np.float32)
        self.inverse = 1 / self.step
        count = BANDS * BAND_SAMPLES
        self.factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One bucket for each band of samples."""
        logs = np.log(weights).astype(np.float32)
        best = np.full(len(self.factors), np.inf, dtype=np.float32)
        chosen = np.zeros(len(self.factors), dtype=np.uint64)
        every = np.arange(len(self.factors))
        for begin in range(0, len(shingles), _CHUNK):
            part, log = shingles[begin : begin + _CHUNK], logs[begin : begin + _CHUNK]
            draws = ((part * self.factors[:, None]) >> np.uint64(64 - _DRAW_BITS)).astype(np.int32)
            step, shift = self.step[draws], self.shift[draws]
            level = np.floor(log * self.inverse[draws] + shift)
            key = self.log_c[draws] - step * (level - shift + 1)
            at = key.argmin(axis=1)
            better = key[every, at] < best
            best[better] = key[every, at][better]
            sample = mix(part[at] + mix((level[every, at].astype(np.int64) + 1_000).view(np.uint64)))
            chosen[better] = sample[better]
        band = chosen.reshape(BANDS, BAND_SAMPLES)
        joined = np.arange(1, BANDS + 1, dtype=np.uint64)
        for column in band.T:
            joined = mix(joined * np.uint64(3) + column)
        return joined.view(np.int64)


def _bucket_rows(texts: DataFrame, weights: Weights) -> DataFrame:
    weights = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            found = []
            for shingles, counts in shingle_sets(batch.column("text")):
                found.append(sampler.buckets(shingles, weights.value.of(shingles, counts)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int64()))], ["node", "buckets"])

    return texts.select("node", "text").mapInArrow(run, "node string, buckets array<long>")


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sorted shingle sets with weights."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][left], b[1][right]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total else 0.0


def _similar(pairs: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that are similar enough."""
    weights = pairs.sparkSession.sparkContext.broadcast(weights)
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weighted(column: pa.Array):
            return ((s, weights.value.of(s, c)) for s, c in shingle_sets(column))

        for batch in batches:
            sets = zip(weighted(batch.column("text_a")), weighted(batch.column("text_b")))
            close = pa.array([weighted_similarity(a, b) >= similarity for a, b in sets], pa.bool_())
            yield batch.select(["a", "b"]).filter(close)

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a string, b string")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Nodes of each bucket dealt into blocks, once for every other block they must meet.

    Blocks of the bucket's largest group (``root``) meet only those of the other nodes,
    which come first in the numbering and meet every block.
    """
    groups = members.groupBy("bucket", "root").count()
    sizes = groups.groupBy("bucket").agg(F.max(F.struct("count", "root")).alias("largest"), F.sum("count").alias("nodes"))
    blocks = lambda nodes: F.ceil(nodes / F.lit(BLOCK_NODES)).cast("long")
    sizes = sizes.select(
        "bucket",
        F.col("largest.root").alias("largest"),
        blocks(F.col("nodes") - F.col("largest.count")).alias("outside"),
        blocks(F.col("largest.count")).alias("inside"),
    )
    inside = F.col("root") == F.col("largest")
    spread = F.xxhash64("node")
    block = F.when(inside, F.col("outside") + F.pmod(spread, F.col("inside"))).otherwise(F.pmod(spread, F.col("outside")))
    met = F.when(inside, F.col("outside")).otherwise(F.col("outside") + F.col("inside"))
    dealt = members.join(sizes, "bucket").select("bucket", "node", "root", block.alias("block"), met.alias("met"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1)))
    return dealt.select("bucket", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "root")


@dataclass
class _Node:
    block: int
    name: str
    root: str
    shingles: np.ndarray
    weights: np.ndarray


def _links_between(left: list[_Node], right: list[_Node], similarity: float) -> Iterator[tuple[str, str]]:
    """For each node on the left, one similar node on the right of every other group."""
    if not left or not right:
        return
    shingles, weights = np.concatenate([n.shingles for n in right]), np.concatenate([n.weights for n in right])
    starts = np.cumsum([0] + [len(n.shingles) for n in right[:-1]])
    totals, roots = np.add.reduceat(weights, starts), np.array([n.root for n in right])
    for node in left:
        at = np.minimum(np.searchsorted(node.shingles, shingles), len(node.shingles) - 1)
        both = np.where(node.shingles[at] == shingles, np.minimum(node.weights[at], weights), 0.0)
        common = np.add.reduceat(both, starts)
        close = np.flatnonzero((common >= similarity * (totals + node.weights.sum() - common)) & (roots != node.root))
        for i in close[np.unique(roots[close], return_index=True)[1]]:
            yield node.name, right[i].name


def _links_in_blocks(members: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join all groups of similar nodes in the same bucket."""
    weights = members.sparkSession.sparkContext.broadcast(weights)
    place = ["bucket", "left", "right"]
    rows = _block_pairs(members).join(texts, "node").repartition(*place).sortWithinPartitions(*place)

    def compared(place: tuple, nodes: list[_Node]) -> pa.RecordBatch:
        _, left, right = place
        sides = [n for n in nodes if n.block == left], [n for n in nodes if n.block == right]
        found = list(_links_between(*sides, similarity))
        return pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.string()) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in [*place, "block", "node", "root"]]
            for *key, block, node, root, (shingles, counts) in zip(*columns, shingle_sets(batch.column("text"))):
                if key != current:
                    if nodes:
                        yield compared(current, nodes)
                    current, nodes = key, []
                nodes.append(_Node(block, node, root, shingles, weights.value.of(shingles, counts)))
        if nodes:
            yield compared(current, nodes)

    return rows.select(*place, "block", "node", "root", "text").mapInArrow(run, "a string, b string")


def _joined_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the groups that ``links`` connect became one."""
    # Groups found before are single nodes of the next graph.
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    joined = links.join(root("a"), "a").join(root("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    moved = connected_components(joined).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return written(roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")), "roots")


def group_near_copies(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``root`` of every node that has near copies; ``texts`` holds ``node`` and ``text``."""
    weights = shingle_weights(texts)
    buckets = written(_bucket_rows(texts, weights).groupBy("node").agg(F.first("buckets").alias("buckets")), "buckets")
    members = buckets.select("node", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = written(rows_with_keys(members, written(crowded, "crowded-buckets"), "bucket"), "bucket-members")
    nodes = members.select("node").distinct()
    roots = written(nodes.select("node", F.col("node").alias("root")), "roots")
    candidates = rows_with_keys(texts.select("node", "text"), written(nodes, "candidates"), "node")
    candidates = written(candidates.dropDuplicates(["node"]), "candidate-texts")

    for compared in (*COMPARED_WITH, None):
        placed = members.select("bucket", "node").join(roots, "node")
        open_buckets = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        members = written(placed.join(written(open_buckets.select("bucket"), "open-buckets"), "bucket"), "open-members")
        if members.isEmpty():
            break
        if compared is None:
            links = _links_in_blocks(members, candidates, weights, similarity)
        else:
            others = members.select("bucket", F.col("node").alias("b"), F.col("root").alias("root_b"))
            slot = F.pmod(F.xxhash64("b"), F.lit(compared))
            first = others.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct("b", "root_b")).alias("first"))
            others = written(first.select("bucket", "first.*"), "compared")
            pairs = members.join(others, "bucket").where("root != root_b")
            pairs = pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
            links = _similar(pairs, candidates, weights, similarity)
        links = written(links, "links")
        if not links.isEmpty():
            roots = _joined_groups(roots, links)
    return roots


def find_near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near copies.

    Documents belong to one class when a chain of texts links them, each at least
    ``similarity`` like the next. Equal texts, empty ones too, are always together. NULL
    texts are alone. NULL ids are never a class id unless a class has no other; repeated
    ids and other columns do not matter.
    """
    prepare_text_session(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("node"), "text")
    roots = group_near_copies(rows.where("text IS NOT NULL"), similarity)
    placed = written(rows.drop("text").join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root")), "placed")
    classes = written(placed.groupBy("root").agg(F.min("doc_id").alias("class_id")), "classes")
    alone = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return placed.join(classes, "root", "left").select("doc_id", alone.alias("class_id"))


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, less all but one of each class of near copies.

    The one that stays has the smallest id; documents with NULL texts stay.
    """
    prepare_text_session(documents.sparkSession)
    columns = documents.columns
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.xxhash64(*columns).alias("row"))
    rows = documents.select(F.struct(*columns).alias("document"), F.md5("text").alias("node"), order.alias("order"), "text")
    roots = group_near_copies(rows.where("text IS NOT NULL").select("node", "text"), similarity)
    placed = rows.where("text IS NOT NULL").select("node", "order").join(roots, "node", "left")
    first = placed.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min(F.struct("order", "node")).alias("kept"))
    first = written(first.select("kept.*"), "kept-documents").select("node", F.col("order").alias("kept"))
    kept = rows.join(first, "node").where(F.col("order").eqNullSafe(F.col("kept"))).select("node", "document")
    # Rows that repeat the kept one in every column are left.
    kept = kept.dropDuplicates(["node"]).select("document.*")
    return kept.union(documents.where("text IS NULL"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return find_near_copies(read_table(spark, data_dir, "documents"))
