"""Array views of many texts at once, for tasks that work through Arrow batches.

A block is one byte array holding the UTF-8 of several whole texts, and the
offsets at which they start. Blocks are bounded in bytes, so a task's memory
does not depend on how many long texts meet in one Arrow batch; only a single
longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WORD_SPACES)] = True


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of consecutive rows with about `limit` bytes of text. A null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            stop = min(stop, len(texts))
            yield batch.slice(row, stop - row), data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            row = stop


def words(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~is_space[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    return starts, ends


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of `flags` between consecutive offsets, zero for an empty range."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for 2**bits positions."""
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << bits) - 1, base, np.uint64))])
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class Hashes:
    """64-bit hashes of any byte ranges of a block, in constant time for each range.

    Equal strings have equal hashes in every block, task and run.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._up, self._down = _powers(max(21, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * self._up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Hash of the string of `length` bytes at every position where one fits."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all bits (in place)."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
