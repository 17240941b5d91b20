"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008), for one task's fragments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.batches import concat_ranges, lengths_to_run_ids


def longest_previous_factors(
    data: np.ndarray, sizes: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """For each suffix of at least ``min_length`` bytes, return its longest match length in an earlier fragment.

    Fragments are concatenated in ``data``, and results follow the same order, longest suffix first.
    Matches stop at fragment boundaries, and those shorter than ``min_length`` count as 0. The best earlier
    match of a suffix is the nearest one with a smaller position on either side of it in the suffix array.
    """
    suffix_counts = sizes - min_length + 1
    rows = lengths_to_run_ids(suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    order, lcp = _suffix_array(data, sizes, rows, offsets)
    lcp[lcp < min_length] = 0
    positions_by_rank = positions[rows[order]]
    left_lcp = _lcp_with_previous_smaller(positions_by_rank, lcp)
    right_lcp = _lcp_with_previous_smaller(positions_by_rank[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _suffix_array(
    data: np.ndarray, sizes: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each adjacent pair."""
    width = int(sizes.max()) + 1
    padded = np.zeros((len(sizes), width + int(offsets.max())), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)[rows, offsets]
    keys = pa.Array.from_buffers(
        pa.binary(width), len(suffixes), [None, pa.py_buffer(suffixes)]
    )
    order = pc.sort_indices(keys).to_numpy().view(np.int64)

    suffixes = suffixes.take(order, axis=0)
    lengths = (sizes[rows] - offsets)[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP over the skipped suffixes.
    """
    previous = np.arange(-1, len(positions) - 1)
    match_lengths = np.append(0, lcp)
    active = np.flatnonzero(match_lengths)
    while len(active):
        active = active[
            (match_lengths[active] > 0)
            & (positions[previous[active]] >= positions[active])
        ]
        skipped = previous[active]
        match_lengths[active], previous[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            previous[skipped],
        )
    return match_lengths
