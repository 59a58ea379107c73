"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

A text is split at white space and then by the vocabulary's pattern; a worker
encodes every distinct piece once. Pieces of similar length form the rows of padded matrices: each
round merges the leftmost pair of lowest rank in every row at once, found through
a hash table of token pairs, and rows without a pair left leave the matrix.
Token ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table

# How the vocabulary's own trainer splits texts; white space is Unicode's White_Space property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# White space, as above, for the standard library's faster matcher.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Stretches that pieces never cross: a word with one space before it, or white space on its own.
_STRETCHES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_NONE = np.int32(2**31 - 1)
# Rows above this many bytes would need too many matrix rounds; they are merged through a heap.
_MATRIX_BYTES = 256
# Stretches and pieces a worker remembers, and the matrix cells it fills at a time.
_REMEMBERED = 600_000
_CELLS = 1 << 20


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base-64 token, space, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Open-addressing hash table from two adjacent token ids to the id of their union."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, len(pairs).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int32)
        keys, values = np.array(list(pairs), dtype=np.int64), np.array(list(pairs.values()), dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            taken, first = np.unique(slots[free], return_index=True)
            self.keys[taken], self.values[taken] = keys[free[first]], values[free[first]]
            left = np.ones(len(keys), dtype=bool)
            left[free[first]] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs; a large constant where a pair is no token or has no member."""
        shape = left.shape
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        slots, out = self._slots(keys), np.full(keys.shape, _NONE, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0).ravel() & (right >= 0).ravel())
        while len(open_):
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
        return out.reshape(shape)


class BytePairEncoder:
    """Encodes texts with ranks; built from the ranks alone, so it can be sent to workers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}")
        self.ranks, self.pattern = ranks, pattern
        self.known: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "known": {}, "merged": {}}

    @cached_property
    def split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.ranks)

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        split = [_STRETCHES.findall(text) for text in texts]
        new = set().union(*split).difference(self.known)
        pieces = {stretch: self.split(stretch) for stretch in new}
        fresh = set().union(*pieces.values()).difference(self.merged)
        self.merged.update(self._merge(fresh))
        self.known.update((stretch, b"".join(map(self.merged.__getitem__, parts))) for stretch, parts in pieces.items())
        out = [b"".join(map(self.known.__getitem__, stretches)) for stretches in split]
        # The first ones met are the frequent ones; beyond the bound, later ones are forgotten again.
        for memory, added in ((self.known, new), (self.merged, fresh)):
            if len(memory) > _REMEMBERED:
                for key in added:
                    del memory[key]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The text bytes of token ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _merge(self, distinct: set[str]) -> dict[str, bytes]:
        """Token ids of each piece, merged in buckets of similar length."""
        pieces = sorted(((piece, piece.encode()) for piece in distinct), key=lambda p: len(p[1]))
        out: dict[str, bytes] = {}
        begin = 0
        while begin < len(pieces):
            width = 1 << (len(pieces[begin][1]) - 1).bit_length()
            if width > _MATRIX_BYTES:
                piece, data = pieces[begin]
                out[piece] = self._merge_long(data)
                begin += 1
                continue
            end = begin
            while end < len(pieces) and len(pieces[end][1]) <= width and (end - begin) * width < _CELLS:
                end += 1
            bucket = pieces[begin:end]
            out.update(zip((piece for piece, _ in bucket), self._merge_rows([data for _, data in bucket], width)))
            begin = end
        return out

    def _merge_rows(self, rows: list[bytes], width: int) -> list[bytes]:
        """Merge all rows of one length bucket together, one pair in each row a round."""
        lengths = np.array([len(r) for r in rows])
        data = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), dtype=np.uint8).reshape(-1, width)
        # One column of padding on the right stands for "no neighbour".
        ids = np.full((len(rows), width + 1), -1, dtype=np.int32)
        ids[:, :-1] = np.where(np.arange(width) < lengths[:, None], self.single[data], -1)
        merged = np.full((len(rows), width + 1), _NONE, dtype=np.int32)
        merged[:, :-1] = self.pairs.find(ids[:, :-1], ids[:, 1:])
        out: list[bytes] = [b""] * len(rows)
        order, columns = np.arange(len(rows)), np.arange(width + 1)
        while len(order):
            at = merged.argmin(axis=1)
            best = merged[np.arange(len(order)), at]
            done = best == _NONE
            for row, values, count in zip(order[done], ids[done], (ids[done] >= 0).sum(axis=1)):
                out[row] = values[:count].astype("<u4").tobytes()
            order, ids, merged, at, best = order[~done], ids[~done], merged[~done], at[~done], best[~done]
            if not len(order):
                break
            every = np.arange(len(order))
            # Close the gap that the right-hand member leaves.
            source = np.minimum(columns + (columns > at[:, None]), width)
            ids, merged = np.take_along_axis(ids, source, 1), np.take_along_axis(merged, source, 1)
            ids[:, -1], merged[:, -1] = -1, _NONE
            ids[every, at] = best
            merged[every, at] = self.pairs.find(best, ids[every, np.minimum(at + 1, width)])
            has_left = np.flatnonzero(at > 0)
            left = at[has_left] - 1
            merged[has_left, left] = self.pairs.find(ids[has_left, left], best[has_left])
        return out

    def _merge_long(self, data: bytes) -> bytes:
        """The same merges for one long piece: a heap yields the leftmost pair of lowest rank."""
        parts: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(data):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(data)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(data) or parts[i] + parts[after[i]] != pair:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = pair, None, after[gone]
            if after[i] < len(data):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], dtype="<u4").tobytes()


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and ``token_ids``.

    Every whole text is encoded without special tokens; their strings are plain
    text. NULL and empty texts have no tokens. Ids may be NULL or repeated.
    """
    prepare_text_session(documents.sparkSession)
    encoder = documents.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder.value.encode([t or "" for t in batch.column("text").to_pylist()])
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            columns = [batch.column("doc_id"), counts, pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for."""
    encoder = encoded.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [encoder.value.decode(ids or b"") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests show both directions are exact."""
    ranks = read_vocabulary(vocabulary_path())
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    digests = [F.sha2(c, 256).alias(f"{n}_sha256") for c, n in (("token_ids", "ids"), ("decoded", "decoded"))]
    return decoded.select("doc_id", "n_tokens", *digests)
