"""A minimal perfect hash over 64-bit keys, and count vectors indexed by it.

``n`` distinct keys get the numbers 0 .. n-1 without storing where each key
went: in every level, keys that have a bit of the level's bit array to
themselves set it, the others move on to the next level, and a key's number is
how many bits are set before its own. That takes about four bits a key. The
keys themselves are kept in the order of their numbers, so a key that isn't
one of them is told apart with certainty.
"""

from __future__ import annotations

import numpy as np

from orelytics.llm.words import mix

# Bits of a level for each key that reaches it.
BITS_PER_KEY = 2


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys.astype(np.uint64) + salt) % np.uint64(bits)).astype(np.int64)


class PairIndex:
    """Numbers distinct keys from 0 on."""

    def __init__(self, keys: np.ndarray):
        left, arrays, self.sizes = keys, [], []
        while len(left):
            bits = -(-max(64, BITS_PER_KEY * len(left)) // 64) * 64
            places = _places(left, len(self.sizes), bits)
            alone = np.bincount(places, minlength=bits) == 1
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(bits)
            left = left[~alone[places]]
        self.words = np.concatenate([np.zeros(0, dtype="<u8"), *arrays])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.keys = np.zeros(len(keys), dtype=np.int64)
        self.keys[self._numbers(keys)] = keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for other values."""
        numbers = np.full(len(keys), -1, dtype=np.int64)
        left, base = np.arange(len(keys)), 0
        for level, bits in enumerate(self.sizes):
            places = _places(keys[left], level, bits) + base
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            numbers[left[found]] = self.before[word[found]] + np.bitwise_count(below)
            left, base = left[~found], base + bits
            if not len(left):
                break
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for a key that isn't indexed."""
        numbers = self._numbers(keys)
        if len(self.keys):
            numbers[self.keys[numbers] != keys] = -1
        return numbers

    def __len__(self) -> int:
        return len(self.keys)
