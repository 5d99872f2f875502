"""Hashing of words, word windows and byte windows for whole Arrow batches.

Texts arrive as one contiguous UTF-8 buffer with offsets. A polynomial
prefix sum over the buffer gives the hash of any byte range in constant time,
so words, n-grams and windows of every document in a slice are hashed with a
few array operations and no loop over documents. All arithmetic wraps modulo
2**64; hashes are finished with a bit mixer, so each bit depends on every
byte. Slices are bounded in bytes: memory does not grow with the batch, only
with the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything but ASCII letters and digits and the bytes of non-ASCII letters.
NOT_ALNUM = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])

_IDENTITY = np.arange(256)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def mix64(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Finish a hash: a bijection of 64-bit values that spreads every bit."""
    x = x ^ np.uint64(seed * 0xD6E8FEB86659FD93 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
CODES = _BYTE_CODES[_IDENTITY]
LOWER_CODES = _BYTE_CODES[_LOWER]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, 2 * len(table), SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table


class PrefixHash:
    """Constant-time hashes of ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, n)[:n], out=self.sums[1:])
        self.undo = _power(_INVERSE, n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.undo[start], seed)

    def windows(self, size: int, seed: int = 0) -> np.ndarray:
        """The hash of every run of ``size`` consecutive codes."""
        n = max(0, len(self.sums) - size)
        return mix64((self.sums[size:] - self.sums[: len(self.sums) - size]) * self.undo[:n], seed) if n else np.zeros(0, np.uint64)


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``max_bytes``, or one text.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield TextSlice(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Words:
    """Word boundaries of a slice; ``rows`` holds each row's first word."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def split_words(s: TextSlice, separators: np.ndarray = WHITESPACE) -> Words:
    """Maximal runs of bytes that are no separators, never crossing rows."""
    inside = ~separators[s.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = s.offsets[:-1][s.offsets[:-1] < s.offsets[1:]]
    begins[edge] = inside[edge]
    last = s.offsets[1:][s.offsets[:-1] < s.offsets[1:]] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, s.offsets))


def word_hashes(s: TextSlice, words: Words, codes: np.ndarray = CODES) -> np.ndarray:
    """The hash of every word. Sums over bytes take many times the bytes'
    memory, so a very long text is hashed piece by piece."""
    out, lo = np.empty(len(words.start), np.uint64), 0
    while lo < len(out):
        begin = words.start[lo]
        hi = max(lo + 1, int(np.searchsorted(words.end, begin + SLICE_BYTES, "right")))
        piece = PrefixHash(codes[s.data[begin : words.end[hi - 1]]])
        out[lo:hi] = piece.ranges(words.start[lo:hi] - begin, words.end[lo:hi] - begin)
        lo = hi
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def sliding_argmin(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``sliding_min``, with the place of the leftmost least value."""
    out, place, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        later = out[step:] < out[:-step]
        out, place = np.where(later, out[step:], out[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    return out, place


def window_starts(rows: np.ndarray, size: int) -> np.ndarray:
    """For every position, whether ``size`` items from it stay in its row."""
    ok = np.zeros(rows[-1], dtype=bool)
    full = np.diff(rows) >= size
    edges = np.zeros(rows[-1] + 1, np.int32)
    np.add.at(edges, rows[:-1][full], 1)
    np.add.at(edges, rows[1:][full] - size + 1, -1)
    ok[:] = np.cumsum(edges[:-1]) > 0
    return ok


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Mark the items that lie in any of the given ranges."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
