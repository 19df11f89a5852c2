"""A minimal perfect hash: distinct 64-bit keys numbered without gaps."""

from __future__ import annotations

import numpy as np


def scattered(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys spread evenly over their range, differently for each seed."""
    mixed = (keys.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level is a bit table in which the keys that met no other one set
    their bit; the rest go to the next, smaller level. A key's number is the
    count of bits before its own. The keys are kept in the order of their
    numbers, so that an unknown one is told from those it was built for.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros(0, np.int64)
        left, start = keys.astype(np.int64), 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = scattered(left, len(self.levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, start + np.cumsum(counts) - counts))
            start += int(counts.sum())
            left = left[~alone[at.astype(np.int64)]]
        self.keys = np.zeros(start, np.int64)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            at = scattered(keys[left], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            held = (words[word] >> bit) & np.uint64(1) == 1
            earlier = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[held]] = (before[word] + earlier)[held]
            left = left[~held]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 if the hash was not built for it."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        found = self._places(keys)
        return np.where(self.keys[found] == keys, found, -1)
