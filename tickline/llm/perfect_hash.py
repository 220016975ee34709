"""A minimal perfect hash: distinct keys get the numbers from zero up, for about two bytes a key."""

from __future__ import annotations

import numpy as np

from tickline.llm.arrays import mixed

_LEVELS = 40


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 to n - 1 without storing them.

    Every level is a bit array twice as long as the keys it gets. A key alone at its
    place sets that bit and is done; keys that meet go on to the next level. A key's number
    is the count of bits set before its own. A key that was never given may get any number, so whoever looks
    one up compares it with the key stored under that number.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before, left = 0, np.asarray(keys, np.int64).view(np.uint64)
        for level in range(_LEVELS):
            if not len(left):
                break
            width = -(-2 * len(left) // 8) * 8
            at = self._places(left, level, width)
            alone = np.bincount(at, minlength=width) == 1
            packed = np.packbits(alone, bitorder="little")
            ranks = before + np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((width, packed, ranks.astype(np.int32)))
            before += int(alone.sum())
            left = left[~alone[at]]
        self.rest = np.sort(left)  # keys that met on every level; practically none

    @staticmethod
    def _places(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(width)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; zero for keys that no level knows."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        out = np.zeros(len(keys), np.int64)
        open_keys = np.arange(len(keys))
        for level, (width, packed, ranks) in enumerate(self.levels):
            if not len(open_keys):
                return out
            at = self._places(keys[open_keys], level, width)
            byte, bit = packed[at >> 3], (at & 7).astype(np.uint8)
            found = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[open_keys[found]] = (ranks[at >> 3] + below)[found]
            open_keys = open_keys[~found]
        if len(self.rest):
            out[open_keys] = self.size - len(self.rest) + np.minimum(np.searchsorted(self.rest, keys[open_keys]), len(self.rest) - 1)
        return out
