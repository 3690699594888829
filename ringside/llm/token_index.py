"""A minimal perfect hash over document ids, built and read with numpy alone."""

from __future__ import annotations

import numpy as np

# Bits of a level for each key that is still without a place.
SPREAD = 2
WORD_BITS = 64


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys, different on each level."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)


class KeyIndex:
    """Maps each of n distinct keys to its own number below n, and tells strangers by a 32-bit fingerprint.

    On each level the keys without a place are hashed into twice as many bits;
    those that meet no other key set their bit, the others go on to the next
    level. A key's number is how many bits are set before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, marks: np.ndarray, values: np.ndarray):
        self.levels, self.bits, self.marks, self.values = levels, bits, marks, values
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        """``keys`` are distinct 64-bit integers; ``values`` has a row for each."""
        keys = np.ascontiguousarray(keys, np.int64).view(np.uint64)
        left, levels, parts = keys, [], []
        while len(left):
            words = -(-len(left) * SPREAD // WORD_BITS)
            at = (mixed(left, len(levels)) % np.uint64(words * WORD_BITS)).astype(np.int64)
            alone = np.bincount(at, minlength=words * WORD_BITS) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(words)
            left = left[~alone[at]]
        index = cls(np.array(levels, "<i8"), np.concatenate([*parts, np.empty(0, "<u8")]), np.zeros(len(keys), "<u4"), np.zeros_like(values))
        slots = index._slots(keys)
        index.marks[slots] = cls._mark(keys)
        index.values[slots] = values
        return index

    @staticmethod
    def _mark(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, todo, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels.tolist()):
            at = mixed(keys[todo], level) % np.uint64(words * WORD_BITS)
            word, bit = first + (at // np.uint64(WORD_BITS)).astype(np.int64), at % np.uint64(WORD_BITS)
            own = self.bits[word]
            here = (own >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(own & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[todo[here]] = (self.before[word] + lower)[here]
            todo, first = todo[~here], first + words
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``values`` for ``keys``, and which keys are there at all."""
        keys = np.ascontiguousarray(keys, np.int64).view(np.uint64)
        if not len(self.marks):
            return np.zeros((len(keys), *self.values.shape[1:]), self.values.dtype), np.zeros(len(keys), bool)
        slots = self._slots(keys)
        return self.values[slots], (slots >= 0) & (self.marks[slots] == self._mark(keys))
