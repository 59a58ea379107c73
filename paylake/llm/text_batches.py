"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. Every word gets a 64-bit hash from a polynomial over its UTF-8
bytes, computed for a whole column at once from running sums, so no Python code
runs per word. Word sequences are hashed the same way over word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time: the 64-bit temporaries of a block then stay in cache.
BLOCK_BYTES = 1 << 18
# Text bytes of one group of documents; a longer document is a group of its own.
GROUP_BYTES = 1 << 22

# Odd multipliers of the byte and word polynomials; 3 modulo 8 keeps swaps of nearby terms apart.
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            step = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, step, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, step, 1 << 64))])
        return self.up[:count], self.down[:count]


_BYTE_POWERS = _Powers(_BYTE_BASE)
_WORD_POWERS = _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of consecutive documents; ``bounds[i]:bounds[i+1]`` are those of document ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and ``len(column) + 1`` offsets of a text column; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, begin: int) -> int:
    """Where the block from ``begin`` ends: at white space, so no word is split."""
    end = begin + BLOCK_BYTES
    while end < len(data):
        spaces = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
        if len(spaces):
            return end + int(spaces[0])
        end += BLOCK_BYTES
    return len(data)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the documents ``data[offsets[i]:offsets[i+1]]``, with their hashes."""
    starts, ends, hashes = [], [], []
    edges = np.unique(offsets)
    begin = 0
    while begin < len(data):
        end = _cut(data, begin)
        block = data[begin:end]
        inside = ~_IS_SPACE[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        near = edges[np.searchsorted(edges, begin) : np.searchsorted(edges, end)] - begin
        first[near] = inside[near]
        near = near[near > 0] - 1
        last[near] = inside[near]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _BYTE_POWERS.upto(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[block] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + begin)
        ends.append(e + begin)
        begin = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, dtype=kind)
    starts = join(starts, np.int64)
    return Words(data, starts, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word; runs may cross documents."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])


def span_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word run ``hashes[begins[i]:ends[i]]``."""
    up, down = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def document_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive documents of about ``size`` bytes together: first row, end row, bytes, offsets.

    Groups bound the memory of the arrays made from them; a document is never split.
    """
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
