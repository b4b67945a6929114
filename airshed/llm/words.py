"""Vectorised word scanning over Arrow text columns.

A batch of texts is one byte buffer.  Word bounds come from a table of
separator bytes, word hashes from a polynomial over the bytes, so no Python
object is made per word.  Texts are UTF-8, whose non-ASCII characters use only
bytes from 0x80 up, so byte classes and character classes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HASH_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


class Words(NamedTuple):
    """Words of a batch in text order: bytes of the batch, bounds in them, and per text its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct inputs stay distinct."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def scan(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Bounds of every maximal run of non-separator bytes, never across two texts."""
    data, at = buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(at), np.int64))
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    out = np.zeros(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        low = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, low + HASH_BLOCK_BYTES, side="right")))
        high = words.end[to - 1]
        # Sums of code * base^position; equal words differ by a power of the base, divided out below.
        power = np.full(high - low + 1, _BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[words.data[low:high]] * power[:-1], out=total[1:])
        back = np.full(high - low + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        back = np.cumprod(back)
        begin, end = words.start[at:to] - low, words.end[at:to] - low
        out[at:to] = mix((total[end] - total[begin]) * back[begin])
        at = to
    return out


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or a single longer text."""
    _, at = buffers(batch.column(column))
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(at, at[row] + most_bytes, side="right")) - 1)
        yield batch.slice(row, to - row)
        row = to
