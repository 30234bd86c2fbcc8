"""Vectorised tokens and hashes over the UTF-8 bytes of Arrow text columns.

Texts are taken straight from the Arrow buffers and handled in blocks of about
half a megabyte, so memory follows the block (or one longer text), never the
batch. White space is the ASCII white space only, which never occurs inside a
multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
U64 = np.uint64

_rng = np.random.default_rng(20240229)
#: Per-byte values and odd bases of two independent polynomial hashes modulo 2^64.
BYTE_VALUES = _rng.integers(0, 2**64, (2, 256), dtype=U64)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
#: White space and ASCII punctuation, for comparisons that ignore punctuation.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

LOWER = np.arange(256)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = [Powers(base) for base in BASES]


@dataclass
class Block:
    """Neighbouring texts of one batch: rows ``first`` to ``first + len(starts)``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def tokens(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every longest run of bytes that are not separators."""
        inside = ~separator[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        edge[self.ends] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        begin = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return begin, end, np.searchsorted(self.ends, begin, side="right")

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every line, empty ones included."""
        breaks = np.flatnonzero(self.data == 0x0A)
        begin = np.concatenate([self.starts, breaks + 1])
        end = np.concatenate([self.ends, breaks])
        row = np.concatenate([np.arange(len(self)), np.searchsorted(self.ends, breaks, side="right")])
        begin_order = np.lexsort((begin, row))
        end_order = np.lexsort((end, row))
        return begin[begin_order], end[end_order], row[begin_order]

    def hasher(self, lower: bool = False, kind: int = 0):
        """A function hashing byte ranges (arrays of starts and ends) of this block."""
        values = BYTE_VALUES[kind]
        up, down = _powers[kind].upto(len(self.data) + 1)
        table = values[LOWER] if lower else values
        total = np.zeros(len(self.data) + 1, U64)
        np.cumsum(table[self.data] * up[:-1], out=total[1:])
        return lambda begin, end: mix((total[end] - total[begin]) * down[begin])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; null counts as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[first:last + 1] - offsets[first]
        yield Block(first, data[offsets[first]:offsets[last]], bounds[:-1], bounds[1:])
        first = last


def windows(tokens: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every run of ``size`` neighbouring tokens of one row."""
    if len(tokens) < size:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    n = len(tokens) - size + 1
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    value = np.full(len(at), size, U64)
    for j in range(size):
        value = mix(value * U64(BASES[1]) + tokens[at + j])
    return value, at


def shingle_sets(block: Block, size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes, in row order.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    begin, end, rows = block.tokens(SPACE)
    tokens = block.hasher(lower)(begin, end)
    value, at = windows(tokens, rows, size)
    cuts = np.searchsorted(rows[at], np.arange(len(block) + 1))
    words = np.searchsorted(rows, np.arange(len(block) + 1))
    for k in range(len(block)):
        n = words[k + 1] - words[k]
        if 0 < n < size:
            yield windows(tokens[words[k]:words[k + 1]], rows[words[k]:words[k + 1]], n)[0]
        else:
            yield np.unique(value[cuts[k]:cuts[k + 1]])


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one row per array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
