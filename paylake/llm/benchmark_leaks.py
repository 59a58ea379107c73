"""Benchmark passages in training documents, found with a few edits allowed.

An item of a benchmark may occur with up to a twentieth of its characters changed.
Cut into one piece more than its error budget, at least one piece is then left
unharmed, so exact hits of pieces lead to every occurrence. Each hit is verified
with Myers' bit-parallel edit distance. Case and the kind of white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table

# An item may differ in one character of this many.
CHARACTERS_PER_ERROR = 20
# Characters of benchmark text that one scan of the documents looks for; more items take more scans.
BLOCK_CHARACTERS = 32_000_000


def plain_text(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, text: str, limit: int) -> int | None:
    """Fewest edits between the pattern and any stretch of the text, if within the limit."""
    if pattern in text:
        return 0
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    every, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = every, 0, len(pattern)
    best = score
    for letter in text:
        match = masks.get(letter, 0)
        across = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(across | up) & every, up & across
        score += bool(plus & top) - bool(minus & top)
        best = min(best, score)
        plus, minus = plus << 1 & every, minus << 1 & every
        across = match | down
        up, down = minus | ~(across | plus) & every, plus & across
    return best if best <= limit else None


class ItemFinder:
    """Looks for many benchmark items in a text at once."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self._pieces = None

    def __getstate__(self):
        return {"items": self.items, "_pieces": None}

    @property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece with the items it belongs to and where it starts in them."""
        if self._pieces is None:
            places: dict[str, list[tuple[int, int]]] = {}
            for number, (_, item) in enumerate(self.items):
                count = len(item) // CHARACTERS_PER_ERROR + 1
                cuts = [len(item) * i // count for i in range(count + 1)]
                for begin, end in zip(cuts, cuts[1:]):
                    places.setdefault(item[begin:end], []).append((number, begin))
            self._pieces = ahocorasick.Automaton()
            for piece, where in places.items():
                self._pieces.add_word(piece, (len(piece), where))
            self._pieces.make_automaton()
        return self._pieces

    def find(self, text: str | None) -> dict[int, int]:
        """Ids of the items in a text, with the fewest edits any occurrence needs."""
        if not self.items:
            return {}
        text, found, tried = plain_text(text), {}, set()
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                item_id, item = self.items[number]
                begin = end + 1 - length - offset
                if found.get(item_id) == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                limit = len(item) // CHARACTERS_PER_ERROR
                near = text[max(0, begin - limit) : begin + len(item) + limit]
                errors = edit_distance_within(item, near, limit)
                if errors is not None:
                    found[item_id] = min(errors, found.get(item_id, errors))
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[ItemFinder]:
    """Finders for all items with text, each for a bounded block of them."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        item = plain_text(row.text)
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARACTERS:
            yield ItemFinder(block)
            block, size = [], 0
        block.append((row.item_id, item))
        size += len(item)
    yield ItemFinder(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``errors``.

    ``benchmark`` holds ``item_id`` and ``text``. NULL and empty texts, of documents or
    items, match nothing. Repeated rows give repeated results. Ids may be NULL; other
    columns are ignored.
    """
    prepare_text_session(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("errors", pa.int32())])

    def search(finder: ItemFinder) -> DataFrame:
        finder = documents.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                rows = [(doc, *hit) for doc, text in pairs for hit in finder.value.find(text.as_py()).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        return texts.mapInArrow(run, "doc_id long, item_id long, errors int")

    found = [search(finder) for finder in item_blocks(benchmark)]
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text holds no benchmark item."""
    prepare_text_session(documents.sparkSession)
    for finder in item_blocks(benchmark):
        finder = documents.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not finder.value.find(text.as_py()) for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
