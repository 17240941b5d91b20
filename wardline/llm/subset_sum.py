"""Bounded subset sum: choose how many items of each size to select so that their total matches a budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Initial and maximum portion of a large budget reserved for dynamic programming.
_FIRST_RESERVE, MAX_RESERVE = 1 << 16, 1 << 22


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int = 0,
    max_reserve: int = MAX_RESERVE,
) -> np.ndarray:
    """Return how many items to select of each size, up to its count. ``sizes`` must be distinct and ascending.

    The budget minus a reserve is allocated proportionally, preserving the size distribution, and dynamic
    programming fits the remainder. The reserve grows while a closer sum might exist. The result is therefore
    optimal for budgets up to ``max_reserve`` or twice the largest size, with ties going to the smaller sum.
    That limit bounds the size of the DP table. Items of size 0 are never selected.
    """

    def error_key(total: int) -> tuple[int, int]:
        return abs(total - budget), total

    size_gcd = max(int(np.gcd.reduce(sizes)), 1)
    min_error = min(
        error_key(budget - budget % size_gcd), error_key(budget + -budget % size_gcd)
    )
    reserve = max(min(_FIRST_RESERVE, max_reserve), 2 * int(sizes.max(initial=1)))
    candidates = []
    while True:
        allocated = _allocate_proportionally(sizes, counts, max(budget - reserve, 0))
        candidates.append(
            allocated
            + _closest_subset_sum(
                sizes, counts - allocated, budget - int(allocated @ sizes), seed
            )
        )
        best = min(candidates, key=lambda selected: error_key(int(selected @ sizes)))
        if error_key(int(best @ sizes)) == min_error or reserve >= min(
            budget, max_reserve
        ):
            return best
        reserve = min(4 * reserve, max_reserve)


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of every size, carrying the rounding remainder to the next smaller size."""
    selected = np.zeros(len(sizes), np.int64)
    total, remainder = int(sizes @ counts), 0
    for idx in np.flatnonzero(sizes)[::-1]:
        size, count = int(sizes[idx]), int(counts[idx])
        remainder += size * count * budget
        selected[idx] = min(count, remainder // (size * total))
        remainder -= int(selected[idx]) * size * total
    return selected


def _closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-size counts whose total is closest to ``budget``, using bitset dynamic programming.

    Bit ``s`` of ``reachable`` is set if some bundles sum to ``s``, and ``last_bundle[s]`` indexes the last of them.
    """
    limit = budget + min(budget, int(sizes.max(initial=0)))
    reachable, limit_mask = 1, (1 << limit + 1) - 1
    last_bundle = np.full(limit + 1, -1, np.int32)
    bundles = []
    for idx, n_items in _binary_split_counts(sizes, counts, limit, seed):
        if reachable >> budget & 1:
            break
        newly_reachable = (
            (reachable << n_items * int(sizes[idx])) & limit_mask & ~reachable
        )
        last_bundle[_set_bit_indices(newly_reachable)] = len(bundles)
        bundles.append((idx, n_items))
        reachable |= newly_reachable

    sums = _set_bit_indices(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(sizes), np.int64)
    while remaining:
        idx, n_items = bundles[last_bundle[remaining]]
        selected[idx] += n_items
        remaining -= n_items * sizes[idx]
    return selected


def _binary_split_counts(
    sizes: np.ndarray, counts: np.ndarray, limit: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... items, which can be combined into any number up to the count."""
    for idx in np.random.default_rng(seed).permutation(np.flatnonzero(sizes)):
        remaining = int(min(counts[idx], limit // sizes[idx]))
        n_items = 1
        while remaining > 0:
            yield idx, min(n_items, remaining)
            remaining = remaining - n_items
            n_items = 2 * n_items


def _set_bit_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))
