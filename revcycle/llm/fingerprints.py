"""Fingerprints of texts from polynomial prefix hashes.

With the hashes of all prefixes of a text at hand, the hash of any span takes
one subtraction and one multiplication.  So a fingerprint can look at every
span of a text, two spans can be compared at once, and the longest common
extension of two places is found by binary search.  Arithmetic is modulo the
prime 2^61 - 1: with a power of two, some texts with a regular pattern have equal
hashes whatever the base.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from revcycle.llm.words import mix, utf8

MODULUS = (1 << 61) - 1
BASE = 0x1142543DE82EF95
#: Bytes of the spans that a fingerprint samples.
SPAN = 16
#: Smallest span hashes kept in a fingerprint, one for each residue.
BINS = 128
#: Positions handled at once; powers are stored for so many and put together beyond.
BLOCK = 1 << 15

_HALF, _QUARTER, _ALL = np.uint64(31), np.uint64(30), np.uint64(61)
_P = np.uint64(MODULUS)


def _reduce(x: np.ndarray) -> np.ndarray:
    """Any 64-bit numbers modulo the prime."""
    x = (x & _P) + (x >> _ALL)
    return np.where(x >= _P, x - _P, x)


def _shift(x: np.ndarray) -> np.ndarray:
    """2^31 times numbers below 2^63, not fully reduced: at most 2^61 + 2^33, as 2^61 equals 1."""
    return (x >> _QUARTER) + ((x & np.uint64((1 << 30) - 1)) << _HALF)


def multiply(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo the prime, from halves of 31 bits; 2^62 equals 2."""
    low = np.uint64((1 << 31) - 1)
    a1, a0, b1, b0 = a >> _HALF, a & low, b >> _HALF, b & low
    return _reduce(np.uint64(2) * a1 * b1 + _shift(a1 * b0 + a0 * b1) + a0 * b0)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, multiply(powers, np.uint64(pow(base, len(powers), MODULUS)))])
    return powers[:count]


#: Each byte's coefficient.
_BYTES = _reduce(mix(np.arange(1, 257, dtype=np.uint64)))
_UP, _DOWN = _powers(BASE, BLOCK), _powers(pow(BASE, -1, MODULUS), BLOCK)


class PrefixHashes:
    """Hashes of every prefix of a byte string."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), BLOCK):
            part = multiply(_BYTES[data[at : at + BLOCK]], _UP[: len(data) - at])
            if at:
                part = multiply(part, np.uint64(pow(BASE, at, MODULUS)))
            # Halves are summed apart, so no sum in a block overflows.
            high, low = np.cumsum(part >> _HALF), np.cumsum(part & np.uint64((1 << 31) - 1))
            self.sums[at + 1 : at + 1 + len(part)] = _reduce(_shift(high) + low + self.sums[at])
        self.down = _powers(pow(BASE, -BLOCK, MODULUS), len(data) // BLOCK + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each span of bytes; equal spans have equal hashes wherever they are."""
        hashes = multiply(_reduce(self.sums[end] + _P - self.sums[start]), _DOWN[start % BLOCK])
        return hashes if len(self.down) == 1 else multiply(hashes, self.down[start // BLOCK])


def longest_common_extension(
    a: PrefixHashes, at_a: np.ndarray, b: PrefixHashes, at_b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """How many bytes from each pair of places are equal, up to ``limit``: a binary search on span hashes."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.spans(at_a, at_a + middle) == b.spans(at_b, at_b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _sketch(hashes: PrefixHashes, offsets: np.ndarray) -> np.ndarray:
    """The smallest span hash of each text in each bin, as a byte; 0 for an empty bin."""
    none = np.uint64((1 << 64) - 1)
    least = np.full((len(offsets) - 1) * BINS, none)
    for at in range(0, int(offsets[-1]), BLOCK):
        upto = min(at + BLOCK, int(offsets[-1]))
        ends = np.arange(at + 1, upto + 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, at, upto)))
        spans = mix(hashes.spans(np.maximum(ends - SPAN, offsets[text]), ends))
        np.minimum.at(least, text * BINS + (spans % BINS).astype(np.int64), spans)
    found = mix(least) % np.uint64(255) + np.uint64(1)
    return np.where(least == none, 0, found).astype(np.uint8).reshape(-1, BINS)


def _groups(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Runs of texts of about a block's bytes each."""
    cuts = np.searchsorted(offsets, np.arange(0, int(offsets[-1]) + 1, BLOCK), "left")
    cuts = np.unique(np.concatenate([[0], cuts, [len(offsets) - 1]]))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """A string of fixed length: a hash of the whole text and a sketch of its spans.

    Equal texts have equal fingerprints; null counts as the empty text.  Spans
    at the start of a text are cut short, so even one-letter texts have some.
    """
    data, offsets = utf8(text)
    found = []
    for first, last in _groups(offsets):
        own = offsets[first : last + 1] - offsets[first]
        hashes = PrefixHashes(data[offsets[first] : offsets[last]])
        whole = hashes.spans(own[:-1], own[1:])
        whole = mix(whole + np.diff(own).astype(np.uint64)).astype(">u8").view(np.uint8).reshape(-1, 8)
        found += [row.tobytes().hex() for row in np.hstack([whole, _sketch(hashes, own)])]
    return pa.array(found, pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of spans that two texts have in common, from 0 to 1, by their fingerprints.

    Estimated from the bins where the smallest hashes agree.  Two empty texts
    are alike; null fingerprints give null.
    """
    known = pc.and_(a.is_valid(), b.is_valid())
    a, b = (np.frombuffer("".join(x.filter(known).to_pylist()).encode(), np.uint8).reshape(-1, 2 * (8 + BINS)) for x in (a, b))
    same_text = (a == b).all(axis=1)
    a, b = ((x[:, 16:].reshape(-1, BINS, 2).astype(np.int64) * (256, 1)).sum(axis=2) for x in (a, b))
    empty = ord("0") * 257
    used = ((a != empty) | (b != empty)).sum(axis=1)
    agreed = ((a == b) & (a != empty)).sum(axis=1) / np.maximum(1, used)
    jaccard = np.clip((agreed - 1 / 255) / (1 - 1 / 255), 0, 1)
    shared = np.where(same_text, 1.0, 2 * jaccard / (1 + jaccard))
    result = np.full(len(known), np.nan)
    result[known.to_numpy(zero_copy_only=False)] = shared
    return pa.array(result, from_pandas=True)


@F.arrow_udf(LongType())
def common_prefix(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many UTF-8 bytes two texts have in common at their start; null counts as empty."""
    (data_a, offsets_a), (data_b, offsets_b) = utf8(a), utf8(b)
    found = [np.empty(0, np.int64)]
    for first, last in _groups(offsets_a + offsets_b):
        sides = [(PrefixHashes(d[o[first] : o[last]]), o[first : last + 1] - o[first]) for d, o in ((data_a, offsets_a), (data_b, offsets_b))]
        (hashes_a, own_a), (hashes_b, own_b) = sides
        limit = np.minimum(np.diff(own_a), np.diff(own_b))
        found.append(longest_common_extension(hashes_a, own_a[:-1], hashes_b, own_b[:-1], limit))
    return pa.array(np.concatenate(found))
