"""A minimal perfect hash of distinct 64-bit keys, as a cascade of bit arrays (Limasset et al., 2017).

Each level has twice as many bits as it has keys. A key with no collision sets its bit, and colliding keys
move on to the next level. A key's slot is its bit's rank: the number of set bits before it. This takes about
3.3 bits per key and 1.6 levels per lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardline.llm.batches import lengths_to_offsets, mix


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the number of 64-bit words per level and the concatenated words."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            n_words = 1 + len(keys) // 32
            bit_indices = _bits(keys, len(levels), n_words)
            has_single_key = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_indices]]
        return cls(
            np.array(list(map(len, levels)), "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n known keys to a unique slot in [0, n). Unknown keys get an arbitrary slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            bit_indices = _bits(keys[pending], level, n_words)
            word_indices = level_offset + (bit_indices >> 6)
            masks = np.uint64(1) << (bit_indices & 63).astype(np.uint64)
            hit = self.words[word_indices] & masks > 0
            slots[pending[hit]] = (
                word_ranks[word_indices]
                + np.bitwise_count(self.words[word_indices] & (masks - 1))
            )[hit]
            pending = pending[~hit]
            level_offset = level_offset + n_words
        return slots


def _bits(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix(mix(keys) + np.uint64(level)) % (64 * n_words)).astype(np.int64)
