"""Compute word hashes, word shingles and MinHash signatures for a batch of texts within a task.

Words are delimited by ASCII whitespace, with A to Z lowercased. Each shingle is represented by
a 64-bit hash of its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardline.llm.batches import (
    GOLDEN_RATIO_64,
    LOWER_CASE,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix,
    concat_ranges,
    run_start_mask,
    list_array_from_offsets,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The hash and starting byte offset of each word in a batch, plus the offsets delimiting each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        # True where the bytes on both sides of a boundary belong to the same word.
        same_word = np.zeros(len(data) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        stops = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return cls(
            _hash_byte_ranges(LOWER_CASE[data], starts, stops),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def shingles(self, width: int) -> np.ndarray:
        """Return the shingle starting at each word. The caller must skip shingles that run past a text's end."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        shingles = self.hashes
        for shift in range(1, width):
            shingles = (
                shingles * GOLDEN_RATIO_64 + padded[shift : shift + len(shingles)]
            )
        return mix(shingles)

    def spans(
        self, word_starts: np.ndarray, word_stops: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each word range's row index and byte start and stop in that row, including trailing whitespace."""
        rows = np.searchsorted(self.bounds, word_starts, "right") - 1
        stops = np.minimum(
            np.append(self.starts, text_offsets[-1])[word_stops], text_offsets[rows + 1]
        )
        return rows, *(
            (pos - text_offsets[rows]).astype(np.int32)
            for pos in (self.starts[word_starts], stops)
        )

    def sets(
        self, word_starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> ShingleSets:
        """Return the distinct shingles of each word range.

        A range shorter than ``width`` produces one shingle, and an empty range produces none.
        """
        counts = np.where(lengths < width, np.minimum(lengths, 1), lengths - width + 1)
        values = self.shingles(width)[concat_ranges(word_starts, counts)]
        offsets = lengths_to_offsets(counts)
        for length in range(1, width):
            short_indices = np.flatnonzero(lengths == length)
            range_hashes = np.full(len(short_indices), length, np.uint64)
            for shift in range(length):
                range_hashes = mix(
                    range_hashes + self.hashes[word_starts[short_indices] + shift]
                )
            values[offsets[short_indices]] = range_hashes

        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_distinct = run_start_mask(values)
        is_distinct[offsets[:-1][counts > 0]] = True
        return ShingleSets(
            values[is_distinct], lengths_to_offsets(is_distinct)[offsets]
        )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle sets, stored as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = Words.of(*flatten_bytes(texts))
        return words.sets(words.bounds[:-1], np.diff(words.bounds), width)

    def to_arrow(self) -> pa.Array:
        return list_array_from_offsets(self.values.view(np.int64), self.bounds)

    def fingerprints(self) -> np.ndarray:
        return fingerprints(self.values, self.bounds[:-1], self.bounds[1:])

    def minwise_tokens(self, n_hashes: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature under ``n_hashes`` 32-bit hash functions, or zeros if it is empty.

        Two sets agree on a token with probability equal to their Jaccard similarity.
        """
        non_empty = np.flatnonzero(np.diff(self.bounds))
        members = self.values.astype(np.uint32)
        starts = self.bounds[non_empty]
        tokens = np.zeros((n_hashes, len(self.bounds) - 1), np.uint32)
        for row, factor in zip(
            tokens,
            np.random.default_rng(seed).integers(2**32, size=n_hashes, dtype=np.uint32)
            | 1,
        ):
            row[non_empty] = np.minimum.reduceat(members * factor, starts)
        return np.ascontiguousarray(tokens.T)


def fingerprints(
    shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return an order-independent fingerprint of each shingle range, as two rows of 64-bit sums."""
    prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum(
        [shingles, mix(shingles + GOLDEN_RATIO_64)], axis=1, out=prefix_sums[:, 1:]
    )
    return np.ascontiguousarray(prefix_sums[:, stops] - prefix_sums[:, starts]).view(
        np.int64
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunks, each mixed with its distance from the end."""
    counts = (stops - starts + 7) >> 3
    positions = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
    n_left = np.repeat(stops, counts) - positions
    chunks = sliding_uint64(data)[positions] & _BYTE_PREFIX_MASKS[np.minimum(n_left, 8)]
    return np.add.reduceat(
        mix(mix(chunks) + n_left.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(counts)[:-1],
    )
