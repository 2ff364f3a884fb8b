"""Words of whole texts as numpy arrays, straight from Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each word gets a 64-bit hash that depends on its
bytes alone, so hashes agree between tasks, machines and runs.  Null texts have
no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
# ASCII letters and digits, and every byte of the other letters.
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[128:] = _IS_LETTER[48:58] = _IS_LETTER[65:91] = _IS_LETTER[97:123] = True

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of the base modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of several texts in order: word i of the whole has ``hashes[i]`` and
    the bytes ``start[i]:end[i]`` of ``data``; text k has words
    ``first[k]:first[k + 1]`` and bytes ``text[k]:text[k + 1]``."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text bounds of a string column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    if not len(column) or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    text = np.frombuffer(bounds, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[text[0] : text[-1]], text - text[0]


def split_words(column: pa.Array, lower: bool = True, punctuation: bool = True) -> Words:
    """Words of every text of a string column; lower folds A-Z before hashing, and
    without punctuation ASCII marks part words as white space does."""
    data, text = string_bytes(column)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = (_IS_WORD if punctuation else _IS_LETTER)[data]
    edge = np.zeros(n + 2, bool)
    edge[text + 1] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[1:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[2:])) + 1
    total = np.zeros(n + 1, np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    np.cumsum(values * _power(_BASE, n), out=total[1:])
    hashes = (total[end] - total[start]) * _power(_BASE_INVERSE, n + 1)[start]
    return Words(data, text, start, end, np.searchsorted(start, text), mix(hashes + (end - start).astype(np.uint64)))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes together (a longer text
    stands alone), so that work arrays stay small whatever the batch holds."""
    _, text = string_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(text, text[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; runs may span texts, which
    callers leave out by their positions."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    return mix((total[width:] - total[:-width]) * _power(_BASE_INVERSE, n))


def byte_window_hashes(data: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of 1, 2, ... up to ``longest`` bytes, one array a length."""
    values = _BYTE_VALUES[data]
    hashes = np.zeros(len(data), np.uint64)
    for width in range(1, min(longest, len(data)) + 1):
        hashes = hashes[: len(data) - width + 1] * np.uint64(_BASE) + values[width - 1 :]
        yield mix(hashes)


def planes(x: np.ndarray) -> bytes:
    """Numbers below 2**32 as planes of equal bytes: the high ones are mostly 0, which
    the shuffle compresses to nothing."""
    return np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``planes`` packed."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
