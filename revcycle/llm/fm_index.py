"""An FM-index over the symbols of one corpus shard, built and searched with numpy.

Symbols are small integers; 0 is a separator.  Two separators never compare
equal (the earlier one is smaller), so no suffix reaches past one and sorting
ends early in text where separators are frequent.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Positions of all suffixes in sorted order.

    Symbols take ``bits`` bits each and the last one is a separator.  The first
    few symbols and the position make up one integer to sort.  That settles all
    suffixes with a separator among those symbols; the others are ranked again
    by what follows, twice as far each time.
    """
    n = len(symbols)
    place_bits = n.bit_length()
    width = max(1, (63 - place_bits) // bits)
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)]).astype(np.int64)
    keys, unbroken = padded[:n], padded[:n] > 0
    for k in range(1, width):
        keys = (keys << bits) | np.where(unbroken, padded[k : n + k], 0)
        unbroken &= padded[k : n + k] > 0
    keys = (keys << place_bits) | np.arange(n)
    keys.sort()
    order = keys & ((1 << place_bits) - 1)
    starts = np.flatnonzero(np.diff(keys >> place_bits, prepend=-1))
    sizes = np.diff(starts, append=n)
    group = np.where(unbroken[order], np.repeat(starts, sizes), np.arange(n))
    rank = np.empty(n, np.int64)
    rank[order] = group
    tied = np.flatnonzero(unbroken[order] & np.repeat(sizes > 1, sizes))
    while len(tied):
        at = order[tied]
        keys = (group[tied] << 32) | rank[at + width]
        again = np.argsort(keys)
        at, keys = at[again], keys[again]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(tied))
        order[tied] = at
        group[tied] = rank[at] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order


class FMIndex:
    """Backward search over a wavelet tree of the transformed text, and sampled positions."""

    def __init__(self, symbols: np.ndarray, bits: int, sample: int = 4):
        order = suffix_order(symbols, bits)
        last = symbols[order - 1]
        starts_run = last == 0  # nothing steps back over a separator
        self.bits = bits
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.zeros, self.ranks = [], []
        for bit in reversed(range(bits)):
            ones = (last >> bit & 1).astype(bool)
            self.ranks.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(len(last) - int(self.ranks[-1][-1]))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = (order % sample == 0) | starts_run
        self.sampled_rank = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.positions = order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transformed text before each row."""
        start = np.zeros_like(row)
        for bit, zeros, ranks in zip(reversed(range(self.bits)), self.zeros, self.ranks):
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            row = np.where(one, zeros + ranks[row], row - ranks[row])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from and to which suffixes start with each phrase; phrases are rows of equal length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.ranks[0]) - 1)
        for symbol in phrases.T[::-1]:
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for zeros, ranks in zip(self.zeros, self.ranks):
            one = ranks[row + 1] > ranks[row]
            symbol = symbol * 2 + one
            row = np.where(one, zeros + ranks[row], row - ranks[row])
        return symbol

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: step back until a sampled position is met."""
        found, steps = np.empty(len(rows), np.int64), 0
        live, row = np.arange(len(rows)), rows.astype(np.int64)
        while len(live):
            known = self.sampled_rank[row + 1] > self.sampled_rank[row]
            found[live[known]] = self.positions[self.sampled_rank[row[known]]] + steps
            live, row = live[~known], row[~known]
            symbol = self._symbol(row)
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return found
