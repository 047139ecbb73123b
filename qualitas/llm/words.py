"""Hashes of every word of an Arrow text column, computed on its UTF-8 bytes without a Python loop per word.

A word is a run of bytes other than ASCII white space.  Rows are handled in
blocks of a few megabytes, so memory does not depend on the size of a batch;
a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash of several aligned hash columns; their order matters."""
    out = np.zeros(len(parts[0]), np.uint64)
    for p in parts:
        out = (out + p.astype(np.uint64)) * _ODD
        out ^= out >> np.uint64(29)
    return mix(out)


def _letters() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_LETTERS = _letters()
_STEP = int(_ODD)
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, 4096), _powers(_BACK, 4096)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n <= len(_UP):
        return _UP, _DOWN
    up, down = _powers(_STEP, n), _powers(_BACK, n)
    if n <= 2 * BLOCK_BYTES:
        _UP, _DOWN = up, down
    return up, down


@dataclass(frozen=True)
class Block:
    """The words of rows ``first`` to ``last`` (exclusive) of a column.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` counts from
    ``first``, and ``hash`` ignores the case of ASCII letters.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; a null text has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The case-folded hash of each byte span ``start[i]:end[i]``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _block(first: int, last: int, offsets: np.ndarray, data: np.ndarray) -> Block:
    n = len(data)
    word = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.ones(n, bool)
    before[1:] = ~word[:-1]
    after = np.ones(n, bool)
    after[:-1] = ~word[1:]
    start = np.flatnonzero(word & (before | edge[:-1]))
    end = np.flatnonzero(word & (after | edge[1:])) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Block(first, last, data, offsets, start, end, row, hash_spans(data, start, end))


def blocks(column: pa.Array) -> Iterator[Block]:
    """The words of a text column, block by block; every row is in exactly one block."""
    offsets, data = text_bytes(column)
    first, rows = 0, len(column)
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, rows)
        yield _block(first, last, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter text is one shingle of all its words."""
    counts = np.bincount(block.row, minlength=block.rows)
    begins = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    n = max(0, len(block.hash) - size + 1)
    whole = np.flatnonzero(block.row[:n] == block.row[size - 1:size - 1 + n])
    run = combine(*[block.hash[whole + j] for j in range(size)])
    if not len(short):
        return block.row[whole], run
    ones = [int(mix(combine(*block.hash[b:b + c].reshape(-1, 1)))[0]) for b, c in zip(begins[short], counts[short])]
    rows = np.concatenate([block.row[whole], short])
    order = np.argsort(rows, kind="stable")
    return rows[order], np.concatenate([run, np.array(ones, np.uint64)])[order]
