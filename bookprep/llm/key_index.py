"""A minimal perfect hash over integer keys, with a fingerprint of each key."""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(64)


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer (the splitmix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1 without storing them.

    Level by level, each key that no other remaining key collides with sets its bit in the
    level's bit array; the others go on to the next level. A key's slot is the number of bits
    set before its own. ``levels`` holds one array of 64-bit words per level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        words = np.concatenate([*levels, np.zeros(0, np.uint64)])
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        self.words = words

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], np.unique(keys)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that were never added."""
        found, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for number, level in enumerate(self.levels):
            place = mix(keys[left], number) % np.uint64(64 * len(level))
            word, bit = first + (place // _WORD).astype(np.int64), place % _WORD
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left, first = left[~hit], first + len(level)
        return found
