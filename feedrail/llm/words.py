"""Word and shingle hashes of whole text columns, computed batch-wise on Arrow buffers.

Splitting and hashing work directly on the UTF-8 bytes of a column with array
operations: a word's hash is the difference of two running sums, and so is the
hash of any run of words. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Rows are handled in chunks of about this many bytes, so that arrays stay in cache.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs hash alike wherever they stand."""
    power, inverse = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive rows. ``first[i]:first[i + 1]`` are the words of row ``rows.start + i``."""

    rows: range
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and each row's first. Shorter rows give their whole sequence."""
        count = np.diff(self.first)
        made = np.where(count >= n, count - n + 1, np.minimum(count, 1))
        first = np.concatenate(([0], np.cumsum(made)))
        start = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], made)
        return run_hashes(self.hash, start, start + np.repeat(np.minimum(count, n), made)), first


def word_hash(word: str) -> int:
    """The hash that ``words_of`` gives to this one word."""
    return int(next(words_of(pa.array([word]), b"")).hash[0])


def words_of(column: pa.Array, separators: bytes, lower: bool = True) -> Iterator[Words]:
    """Split a text column at separator bytes; NULL counts as empty. ``lower`` folds A-Z only."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    text = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    code = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        code[65:91] = code[97:123]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        data, bounds = text[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        start = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
        end = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
        yield Words(range(at, to), data, start, end, run_hashes(code[data], start, end),
                    np.searchsorted(start, bounds))
        at = to
    # Columns of long texts would otherwise stay in the worker process.
    pa.default_memory_pool().release_unused()
