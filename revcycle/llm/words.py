"""Words of Arrow text columns as 64-bit hashes, read from their UTF-8 bytes.

All separators used here are ASCII, so words can be cut on bytes.  Everything
works on whole Arrow batches with numpy; no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.zeros(256, bool)
    for low, high in ranges:
        member[low : high + 1] = True
    return member


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
PUNCTUATION = _byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: Keeps the first n bytes of a little-endian 8-byte load.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Text bytes handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    x = x * _ODD_1
    x ^= x >> np.uint64(32)
    x *= _ODD_2
    x ^= x >> np.uint64(29)
    return x


@dataclass
class Words:
    """The words of consecutive documents: byte spans, hashes, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def document_of(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words that lies in one document."""
        if n > len(self.hashes):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        last = np.repeat(self.offsets[1:] - n, self.counts)
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return at, run_hashes(self.hashes, n)[at]


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive entries, built from runs of 1, 2, 4, ... entries."""
    total, width = np.zeros(len(hashes), np.uint64), 0
    run, size = hashes, 1
    while True:
        if n & size:
            end = len(hashes) - width - size + 1
            total = mix(total[:end] * _ODD_2 + run[width : width + end]) if width else run
            width += size
        if width == n:
            return total
        run = mix(run[:-size] * _ODD_2 + run[size:])
        size *= 2


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a text column; null counts as empty."""
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, taken eight bytes at a time."""
    loads = np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(1))
    hashes = mix(hashes ^ (loads[starts] & _FIRST_BYTES[np.minimum(left, 8)]))
    live = np.flatnonzero(left > 8)
    at, left = starts[live] + 8, left[live] - 8
    while len(live):
        hashes[live] = mix(hashes[live] ^ (loads[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Cut a text column into words; ``lower`` folds A-Z first.  Null has no words."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        ends = utf8(batch[column])[1][1:]
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto
