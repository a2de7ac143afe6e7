"""The words of a column of texts as numpy arrays, with 64-bit hashes of words and of runs of words.

Executors get texts in Arrow batches. Here a batch's text is one byte buffer in which words are found and hashed
for all rows at once, so no Python object is made for a word. Slices keep the arrays small for any batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BYTE_STEP, WORD_STEP, CHECK_STEP = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0xA0761D6478BD642F

#: Class of each byte: 0 separates words (space, tab to carriage return), all other bytes belong to words.
WHITESPACE_SEPARATED = np.ones(256, np.uint8)
WHITESPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_STEP))


BLOCK_BITS = 16
BLOCK = 1 << BLOCK_BITS


@lru_cache(maxsize=8)
def _powers(step: int) -> np.ndarray:
    """The first ``BLOCK`` powers of a number modulo 2**64."""
    values = np.full(BLOCK, step, np.uint64)
    values[0] = 1
    return np.cumprod(values)


def _power(step: int, at: np.ndarray) -> np.ndarray:
    """``step`` to the power of each of ``at``, from two small tables, so that long texts need no longer ones."""
    large = pow(step, BLOCK, 1 << 64)
    return _powers(step)[at & (BLOCK - 1)] * _powers(large)[at >> BLOCK_BITS]


def _sums(values: np.ndarray, step: int, table: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(first, sums) per block: sums[i] adds up ``values[:first + i]``, each times its power of ``step``. With a table,
    values are looked up there first."""
    total = np.uint64(0)
    for first in range(0, max(1, len(values)), BLOCK):
        part = values[first: first + BLOCK]
        part = part if table is None else table[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(step)[: len(part)], out=sums[1:])
        sums = sums * _powers(pow(step, BLOCK, 1 << 64))[first >> BLOCK_BITS] + total
        total = sums[-1]
        yield first, sums


class RunHashes:
    """Hashes of any run ``values[first:last]``, from prefix sums: equal runs hash alike wherever they stand."""

    def __init__(self, values: np.ndarray, step: int = WORD_STEP):
        self._back = pow(step, -1, 1 << 64)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        for first, sums in _sums(values, step):
            self._prefix[first: first + len(sums)] = sums

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self._prefix[last] - self._prefix[first]) * _power(self._back, first))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same hashes for words of a text, keeping prefix sums only where words start and end."""
    at_start, at_end = np.zeros((2, len(starts)), np.uint64)
    for first, sums in _sums(data, BYTE_STEP, BYTE_VALUES):
        for places, kept in ((starts, at_start), (ends, at_end)):
            low, high = np.searchsorted(places, (first, first + len(sums)))
            kept[low:high] = sums[places[low:high] - first]
    back = pow(BYTE_STEP, -1, 1 << 64)
    for first in range(0, len(starts), BLOCK):
        part = slice(first, first + BLOCK)
        at_end[part] = mix((at_end[part] - at_start[part]) * _power(back, starts[part]))
    return at_end


class Words:
    """Words of consecutive rows. ``row_starts[i]:row_starts[i + 1]`` are the words of row i."""

    def __init__(self, column: pa.Array, classes: np.ndarray = WHITESPACE_SEPARATED, fold_case: bool = False):
        self.data, rows = _buffer(column)
        if fold_case:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)
        kinds = np.concatenate([[0], classes[self.data], [0]]).astype(np.uint8)
        edge = kinds[1:] != kinds[:-1]
        edge[rows] = True  # a row's end also ends its last word
        self.starts, self.ends = (np.flatnonzero(edge & (beside != 0)) for beside in (kinds[1:], kinds[:-1]))
        del kinds, edge
        self.row_starts = np.searchsorted(self.starts, rows)
        self.hashes = _word_hashes(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))

    def texts(self, which: np.ndarray) -> pa.Array:
        """The words at these numbers as strings."""
        size = self.ends[which] - self.starts[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.starts[which] - ends[:-1], size) + np.arange(ends[-1])
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(ends), pa.py_buffer(self.data[at])).cast(pa.string())


def joined(strings: pa.Array, starts: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """One string per row: row i joins ``strings[starts[i]:starts[i + 1]]`` (no nulls), whose bytes stand side by side already."""
    large = pa.large_binary() if kind == pa.binary() else pa.large_string()
    strings = strings.cast(large)
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset + starts] if len(strings) else np.zeros(len(starts), np.int64)
    return pa.Array.from_buffers(large, len(starts) - 1, [None, pa.py_buffer(at), data or pa.py_buffer(b"")]).cast(kind)


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each row starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[rows[0]: rows[-1]] if data is not None and rows[-1] else np.zeros(0, np.uint8)
    return text, rows - rows[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text each (a longer text gets a batch of its own)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)] if len(sizes) else []
        for first, last in zip(cuts, cuts[1:]):
            yield batch.slice(first, last - first)
