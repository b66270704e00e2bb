"""Hashes of words, of runs of words and of byte strings, a whole text at a time.

Every hash is a polynomial over 64-bit numbers. With running sums, the hash of any substring
costs two look-ups, which keeps work on each position of a text inside numpy.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)  # one random number a byte value
LOWER = BYTE.copy()
LOWER[65:91] = BYTE[97:123]  # A to Z count as a to z
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR to the powers 0 to n - 1 (at least), and their inverses."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole of it."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Prints:
    """Hashes of all substrings of one sequence of numbers."""

    def __init__(self, symbols: np.ndarray):
        power, self.inverse = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[:len(symbols)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every substring of this length."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.inverse[:n])


def words(data: bytes, table: np.ndarray = BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of characters that are no ASCII blanks."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~BLANK[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, Prints(table[raw]).of(starts, ends)
