"""Words of a whole Arrow text column as numpy arrays, found and hashed byte by byte.

A word is an unbroken run of word bytes.  Which bytes these are is a table of 256 flags,
so any rule stated on ASCII characters works on UTF-8 text unchanged: bytes from 0x80 on
belong to other characters and follow one flag.  A word's key is a 64-bit polynomial hash
of its bytes, A-Z read as a-z if asked.  Everything runs over a slice of rows at once;
``slices`` keeps a slice small, so that memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 16


def _flags(stops: list[tuple[int, int]]) -> np.ndarray:
    flags = np.ones(256, dtype=bool)
    for first, last in stops:
        flags[first : last + 1] = False
    return flags


#: Every byte but the space and the control characters from tab to carriage return.
SPACED = _flags([(0x20, 0x20), (0x09, 0x0D)])
#: Digits, letters and all characters beyond ASCII.
ALPHANUMERIC = _flags([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: near-equal inputs give unrelated outputs."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


mix = _mixed
_BYTE_VALUE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)
_UP_STEP, _DOWN_STEP = pow(_BASE, _STEP, 1 << 64), pow(_INVERSE, _STEP, 1 << 64)


def _power_at(low: np.ndarray, steps: np.ndarray, places: np.ndarray) -> np.ndarray:
    """factor ** place, from a table of low powers and one of whole steps."""
    return low[places & (_STEP - 1)] * steps[places >> 16]


@dataclass
class Words:
    """The words of some rows, in order.  ``first[i]`` to ``first[i + 1]`` are row i's.

    ``start``, ``end`` and ``offsets``, where each row begins, are places in ``data``.
    """

    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def words_of(column: pa.Array, flags: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Find and hash the words of every row."""
    offsets, data = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = flags[data]
    change = inside[1:] != inside[:-1]
    # A row that begins inside a word of the row before it begins a new word.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    edges = np.flatnonzero(change)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]), kind="stable")
    start, end = edges[0::2], edges[1::2]
    values = _BYTE_VALUE[_LOWER[data]] if lower else _BYTE_VALUE[data]
    blocks = len(data) // _STEP + 2
    up = _powers(_UP_STEP, blocks)
    for at in range(0, len(data), _STEP):
        part = values[at : at + _STEP]
        part *= _UP[: len(part)]
        part *= up[at // _STEP]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    key = (total[end] - total[start]) * _power_at(_DOWN, _powers(_DOWN_STEP, blocks), start)
    return Words(offsets, np.searchsorted(start, offsets), start, end, _mixed(key), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, keys): a key for every run of ``size`` words inside a row, in order.

    A row with fewer words, but not none, has one run: all its words.
    """
    counts = words.counts
    made = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    keys = words.key.copy()
    left = np.repeat(words.first[1:], counts) - np.arange(len(keys))
    for ahead in range(1, size):
        here = left > ahead
        there = np.zeros_like(keys)
        there[: len(keys) - ahead] = words.key[ahead:]
        keys = np.where(here, keys * np.uint64(_BASE) + there, keys)
    within = np.arange(first[-1]) - np.repeat(first[:-1], made)
    return first, _mixed(keys[np.repeat(words.first[:-1], made) + within])


def slices(batch: pa.RecordBatch, text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``limit`` bytes of text, one row at least."""
    offsets, _ = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
