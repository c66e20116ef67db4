"""Vectorised splitting and hashing of texts inside Arrow batches.

A column of texts is one run of UTF-8 bytes plus offsets. The helpers here
find and hash every word of a batch with a few numpy passes over those bytes,
so that no Python object is made per word. Hashes are 64 bits wide and depend
only on the bytes, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds a Python worker's memory.
SLICE_BYTES = 4 << 20

#: Everything but the space and the control characters 0x09-0x0D is part of a word.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LANE_MASK = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _M3 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class Texts(NamedTuple):
    """Bytes of several texts, and where each begins (with the end of the last)."""

    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Byte ranges of the words of some texts, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as the empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0])


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes, one row at least."""
    for batch in batches:
        at = texts_of(batch.column(column)).offsets
        first = 0
        while first < batch.num_rows:
            after = int(np.searchsorted(at, at[first] + limit, "right")) - 1
            after = min(max(after, first + 1), batch.num_rows)
            yield batch.slice(first, after - first)
            first = after


def words_of(texts: Texts, part_of_word: np.ndarray = SPACED_WORD) -> Words:
    """Maximal runs of bytes that ``part_of_word`` marks, never across two texts."""
    inside = part_of_word[texts.data]
    n = len(inside)
    first, last = inside.copy(), inside.copy()
    if n:
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begin, end = texts.offsets[:-1], texts.offsets[1:]
        filled = end > begin
        first[begin[filled]] = inside[begin[filled]]
        last[end[filled] - 1] = inside[end[filled] - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> _SHIFT)) * _M1
    return (h ^ (h >> _SHIFT)) * _M2


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    left = ends - starts
    h = mixed((lanes[starts] & _LANE_MASK[np.minimum(left, 8)]) + left.astype(np.uint64) * _M3)
    more, done = np.flatnonzero(left > 8), 8
    while len(more):
        lane = lanes[starts[more] + done] & _LANE_MASK[np.minimum(left[more] - done, 8)]
        h[more] = mixed(h[more] * _M3 + lane)
        done += 8
        more = more[left[more] > done]
    return h ^ (h >> _SHIFT)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring spans, from the hashes of both."""
    return mixed(a * _M3 + (b ^ (b >> np.uint64(29))) + _M1)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, built by doubling shorter runs."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, covered, run, size = None, 0, words, 1
    while True:
        if length & size:
            out = run if out is None else joined(out[: len(run) - covered], run[covered:])
            covered += size
        if covered == length:
            return out[: len(words) - length + 1]
        run = joined(run[:-size], run[size:])
        size *= 2


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
