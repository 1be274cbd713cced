"""The perfect binary Golay code of length 23, used to bucket bit strings by near codewords.

The code has 4,096 codewords. Every 23-bit word lies within three bits of exactly
one of them, its nearest codeword, and the top 12 bits of a codeword name it.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
NEAR = 6  # most codewords that are nearest to a word or to one of its one-bit neighbours


def _remainder(word: int) -> int:
    """``word`` modulo the generator polynomial: its syndrome."""
    for bit in range(LENGTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits, and by syndrome the changes that lead to near codewords.

    The first change leads to the nearest codeword; -1 fills unused places.
    """
    low = np.array([_remainder(v) for v in range(1 << 12)], np.int32)
    high = np.array([_remainder(v << 12) for v in range(1 << 11)], np.int32)
    error = np.zeros(1 << 11, np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << b for b in bits)
            error[_remainder(pattern)] = pattern
    changes = np.full((1 << 11, NEAR), -1, np.int32)
    flips = [0, *(1 << b for b in range(LENGTH))]
    for syndrome in range(1 << 11):
        near = dict.fromkeys(int(f ^ error[syndrome ^ _remainder(f)]) for f in flips)
        changes[syndrome, : len(near)] = list(near)
    return low, high, changes


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices near each word, shape (n, 6), and which places are used.

    Column 0 is the nearest codeword. If two words differ in at most one bit,
    the nearest codeword of either is among the near codewords of the other.
    """
    low, high, changes = _tables()
    found = changes[low[words & 0xFFF] ^ high[words >> 12]]
    return (words[:, None] ^ found) >> 11, found >= 0
