"""Task-local k-nearest-neighbour search of a batch of queries against one block of donors.

The distance between two rows is their mean squared difference over the features present in both. A query
has one or more *slots*, each with its own nearest donors. For imputation there is one slot per missing
feature, and only donors that have that feature are eligible. Otherwise there is a single slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wardline.functions.cells import KDTree, distance_lower_bounds

MATCH_FIELDS = (
    "slot int, neighbours array<struct<distance: double, donor: bigint, value: double>>"
)

_CELL_ROWS = 768
_PAIRS_PER_TILE = 1 << 18
_PAIRS_PER_MERGE = 1 << 14
_PAIRS_IN_CACHE = 512

# A query with unbounded radii tightens them after searching each of these numbers of nearest cells.
_NEAREST_CELLS = (3, 12)

# Error bounds for the sums in a matrix product: relative (per dtype) and absolute.
_ROUNDING_PER_FEATURE = {np.float32: 1e-6, np.float64: 1e-14}
_UNDERFLOW = 1e-30

# The prefilter applies this many of a query's largest radii only to donors eligible for their slots.
_OWN_RADII = 3

# Approximate number of donors the prefilter samples to estimate each feature's centre and spread.
_CENTRE_SAMPLE = 1_024

# The prefilter ignores a feature's values if its spread is below this fraction of the spread at this rank.
_NARROW_SHARE, _WIDE_RANK = 0.2, 8


class TopKNeighbours:
    """Running top ``k`` donors per query and slot, ordered by distance, with ties broken by lowest row.

    Donors beyond a slot's ``radius`` are ignored. Unused slots have a negative radius.
    """

    def __init__(self, radius: np.ndarray, k: int) -> None:
        self.k = k
        self.radius = radius.copy()
        self.distances = np.full((*radius.shape, k), np.inf)
        self.rows = np.zeros((*radius.shape, k), np.int64)
        self.values = np.zeros((*radius.shape, k))

    def add(
        self,
        query: np.ndarray,
        slot: np.ndarray,
        row: np.ndarray,
        distance: np.ndarray,
        value: np.ndarray,
    ) -> None:
        """Merge candidates into the top ``k``. They must be grouped by query and slot, and sorted best first."""
        groups = np.ravel_multi_index((query, slot), self.radius.shape)
        tables = [
            table.reshape(-1, self.k)
            for table in (self.distances, self.rows, self.values)
        ]
        is_group_start = np.diff(groups, prepend=-1, append=-2) != 0
        cursors = np.flatnonzero(is_group_start[:-1])
        updated = groups[cursors]
        for _ in range(self.k):
            group_idx, candidates = groups[cursors], [
                column[cursors, None] for column in (distance, row, value)
            ]
            current = [table.take(group_idx, axis=0) for table in tables]
            keep_mask = (current[0] < candidates[0]) | (
                (current[0] == candidates[0]) & (current[1] < candidates[1])
            )
            for table, old, new in zip(tables, current, candidates):
                table[group_idx] = np.where(
                    keep_mask,
                    old,
                    np.hstack([new, np.where(keep_mask[:, :-1], new, old[:, :-1])]),
                )
            cursors = cursors[~is_group_start[cursors + 1]] + 1
        self.radius.put(
            updated, np.minimum(self.radius.take(updated), tables[0][updated, -1])
        )

    def mean_values(self, slots: np.ndarray) -> pa.Array:
        """Return the mean donor value of each given slot, in query order, or null if the slot has no donors."""
        found = np.isfinite(self.distances[:, slots]).reshape(-1, self.k)
        totals = sum(np.where(found, self.values[:, slots].reshape(found.shape), 0).T)
        counts = found.sum(axis=1)
        return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)

    def as_rows(
        self, keys: pa.Array, ids: np.ndarray | None = None, first_slot: int = 0
    ) -> pa.RecordBatch:
        """Return one row of ``key`` and ``MATCH_FIELDS`` for each query and slot that has a donor."""
        found = np.isfinite(self.distances)
        query, slot = np.nonzero(found[:, :, 0])
        counts = found[query, slot].sum(axis=1)
        rows = self.rows[found]
        neighbours = pa.StructArray.from_arrays(
            [
                self.distances[found],
                rows if ids is None else ids[rows],
                self.values[found],
            ],
            names=["distance", "donor", "value"],
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), neighbours
        )
        slots = pa.array(slot + first_slot, pa.int32())
        return pa.record_batch(
            {"key": keys.take(query), "slot": slots, "neighbours": neighbour_lists}
        )


class DonorBlock:
    """A block of donors sorted by id and partitioned into the given ``cells``, or by a k-d tree.

    At most ``k`` identical donors can ever be selected, so further duplicates are dropped. If ``cells`` is
    given, they are assumed to have been dropped already.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
        per_gap: bool,
        cells: np.ndarray | None = None,
    ) -> None:
        rows = (
            _limit_duplicate_points(ids, points, k)
            if cells is None
            else np.argsort(ids)
        )
        self.ids = ids[rows]
        self.points = points[rows]
        self.k = k
        self.qualifies = (
            ~np.isnan(self.points) if per_gap else np.ones((len(rows), 1), bool)
        )
        cell_ids = (
            KDTree.fit(self.points, _CELL_ROWS).locate(self.points)
            if cells is None
            else cells[rows]
        )
        self._numbers = np.unique(cell_ids)
        self._cells = [np.flatnonzero(cell_ids == cell) for cell in self._numbers]
        self._n_qualified = np.array(
            [self.qualifies[rows].sum(axis=0) for rows in self._cells]
        )

    def search(self, queries: np.ndarray, radius: np.ndarray) -> TopKNeighbours:
        """Find the nearest donors for every query, identified by row index within this block."""
        top_k = TopKNeighbours(radius, self.k)
        self._search(
            np.ascontiguousarray(queries),
            np.arange(len(queries)),
            top_k,
            np.arange(len(self.ids)),
        )
        return top_k

    def improve(
        self, queries: np.ndarray, query_idx: np.ndarray, top_k: TopKNeighbours
    ) -> None:
        """Update ``top_k`` from this block for the selected queries. Donor ids serve as rows across blocks."""
        self._search(queries, query_idx, top_k, self.ids)

    def probe(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        cell: np.ndarray,
        top_k: TopKNeighbours,
    ) -> None:
        """Update ``top_k`` like ``improve``, but search only the given (query, cell) pairs."""
        in_block = np.isin(cell, self._numbers)
        query_idx, query = np.unique(query[in_block], return_inverse=True)
        excluded = np.ones((len(self._cells), len(query_idx)), bool)
        excluded[self._numbers.searchsorted(cell[in_block]), query] = False
        self._search(queries, query_idx, top_k, self.ids, excluded)

    def _search(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: TopKNeighbours,
        names: np.ndarray,
        excluded: np.ndarray | None = None,
    ) -> None:
        """Search each query's nearest cells, then every cell within a slot's radius that has eligible donors.

        Pruned cells cannot contain a better donor, so the search is exact. ``names`` maps each donor to
        the identifier stored in ``top_k``.
        """
        if not len(query_idx) or not self._cells:
            return
        query_points = queries.take(query_idx, axis=0)
        has_donors = self._n_qualified.any(axis=0)
        boxes = [
            (points.min(axis=0), points.max(axis=0))
            for points in (self.points[rows] for rows in self._cells)
        ]
        # Indexed by (cell, query). NaN marks cells that are excluded or already searched.
        lower_bounds = np.array(list(distance_lower_bounds(query_points, boxes)))
        if excluded is not None:
            lower_bounds[excluded] = np.nan
        prefilter = _DistancePrefilter(self.points)
        is_unbounded = (np.isinf(top_k.radius[query_idx]) & has_donors).any(axis=1)

        def search_cells(subset: np.ndarray, distances: np.ndarray) -> None:
            radius = np.where(has_donors, top_k.radius[query_idx[subset]], -1)
            cell_queries = zip(self._cells, self._within(distances, radius))
            for query, donor in _coalesce_pairs(
                prefilter.pairs_within(query_points[subset], radius, cell_queries)
            ):
                self._merge(queries, query_idx[subset[query]], donor, top_k, names)

        if len(unbounded := np.flatnonzero(is_unbounded)):
            top_k.radius[query_idx[unbounded]] = self._first_radii(
                query_points[unbounded],
                top_k.radius[query_idx[unbounded]],
                lower_bounds[:, unbounded],
            )
            ranks = [count - 1 for count in _NEAREST_CELLS if count < len(lower_bounds)]
            for limit in np.sort(lower_bounds.T[unbounded]).T[ranks]:
                cell_bounds = lower_bounds[:, unbounded]
                search_cells(
                    unbounded, np.where(cell_bounds <= limit, cell_bounds, np.nan)
                )
                lower_bounds[:, unbounded] = np.where(
                    cell_bounds <= limit, np.nan, cell_bounds
                )
        search_cells(np.arange(len(query_idx)), lower_bounds)

    def _first_radii(
        self, queries: np.ndarray, radius: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Initialize unbounded radii from the nearest cell with ``k`` eligible donors, preferring large cells."""
        has_k_donors = self._n_qualified >= self.k
        sizes = np.array([len(rows) for rows in self._cells])
        is_pending = np.isinf(radius) & has_k_donors.any(axis=0)
        slots_by_rarity = np.argsort(sizes @ has_k_donors)
        while len(pending := np.flatnonzero(is_pending.any(axis=1))):
            slot = slots_by_rarity[
                is_pending[pending].take(slots_by_rarity, axis=1).argmax(axis=1)
            ]
            distances = lower_bounds.T[pending]
            eligible = has_k_donors.T[slot] & (distances < np.inf)
            preferred = eligible & (sizes >= sizes.mean())
            eligible = np.where(
                preferred.any(axis=1, keepdims=True), preferred, eligible
            )
            chosen_cells = np.where(
                eligible.any(axis=1),
                np.where(eligible, distances, np.inf).argmin(axis=1),
                -1,
            )
            for cell in np.unique(chosen_cells[chosen_cells >= 0]):
                rows = self._cells[cell]
                for batch in _batch_queries(pending[chosen_cells == cell], len(rows)):
                    wanted = is_pending[batch] & has_k_donors[cell]
                    upper_bounds = _distance_upper_bounds(
                        self.points[rows], queries[batch]
                    )
                    radius[batch] = np.fmin(
                        radius[batch],
                        _kth_distance_upper_bound(
                            upper_bounds, self.qualifies[rows], wanted, self.k
                        ),
                    )
                    is_pending[batch] &= ~wanted
            is_pending[pending, slot] = False
        return radius

    def _within(
        self, lower_bounds: np.ndarray, radius: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per cell, the queries whose radius reaches it for a slot that it has eligible donors for."""
        max_radius = radius.max(axis=1)
        max_radius_slot = radius.argmax(axis=1)
        for distances, has_donors in zip(lower_bounds, self._n_qualified > 0):
            in_range = distances <= max_radius
            recheck_idx = np.flatnonzero(in_range & ~has_donors.take(max_radius_slot))
            in_range[recheck_idx] = (
                (distances[recheck_idx, None] <= radius[recheck_idx]) & has_donors
            ).any(axis=1)
            yield np.flatnonzero(in_range)

    def _merge(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        donor: np.ndarray,
        top_k: TopKNeighbours,
        names: np.ndarray,
    ) -> None:
        """Merge the few prefiltered pairs into ``top_k``, computing distances directly so that ties are exact."""
        distance = exact_distances(queries, query, self.points, donor)
        is_match = (
            distance[:, None] <= top_k.radius.take(query, axis=0)
        ) & self.qualifies.take(donor, axis=0)
        pairs = np.flatnonzero(is_match.any(axis=1))
        # Dense-rank the distances so that one integer key sorts the pairs by query, distance and donor.
        pairs = pairs[np.argsort(distance[pairs])]
        rank = np.cumsum(np.diff(distance[pairs], prepend=-1) != 0)
        pairs = pairs[
            np.argsort(
                (query[pairs] * (len(pairs) + 1) + rank) * len(names) + donor[pairs]
            )
        ]
        slot, pair_idx = np.divmod(
            np.flatnonzero(is_match[pairs].T), max(len(pairs), 1)
        )
        query, donor, distance = (
            column[pairs[pair_idx]] for column in (query, donor, distance)
        )
        top_k.add(query, slot, names[donor], distance, self.points[donor, slot])


class _DistancePrefilter:
    """Prune candidate pairs with a matrix product that lower-bounds their sums of squared differences.

    The rounding error is a small fraction of the sum of the squared terms, so shrinking those terms by
    that fraction guarantees a lower bound. The bound still holds when low-variance features are
    omitted, which greatly reduces the inner dimension of the product.
    """

    def __init__(self, points: np.ndarray) -> None:
        self._has = ~np.isnan(points)
        sample = np.sort(points[:: 1 + len(points) // _CENTRE_SAMPLE], axis=0)
        counts = np.maximum((~np.isnan(sample)).sum(axis=0), 1)
        centre = np.nan_to_num(sample[counts // 2, np.arange(len(counts))])
        spread = np.nansum(np.abs(sample - centre), axis=0) / counts
        is_wide = spread >= _NARROW_SHARE * np.sort(spread)[-_WIDE_RANK:][0]
        is_complete = self._has.all(axis=0)
        self._wide, incomplete, self._full = map(
            np.flatnonzero, (is_wide, ~is_wide & ~is_complete, ~is_wide & is_complete)
        )
        self._counted = np.append(self._wide, incomplete)
        self._centre = centre[is_wide]
        self._values = np.where(
            self._has.take(self._wide, axis=1),
            points.take(self._wide, axis=1) - self._centre,
            0,
        )
        self._precision = _choose_float_dtype(self._values)

    def pairs_within(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        cell_queries: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, point) pairs that may be within a radius, given each cell's point and query indices."""
        query_terms = self._terms_of(queries, radius)
        for rows, query_idx in cell_queries:
            if len(query_idx):
                y = self._values[rows]
                present = self._has[rows].take(self._counted, axis=1)
                point_terms = np.hstack(
                    [present, np.ones((len(y), 1)), y * y, y], dtype=query_terms.dtype
                ).T
                for batch in _batch_queries(query_idx, len(rows)):
                    query, point = np.divmod(
                        _sparse_flatnonzero(
                            query_terms.take(batch, axis=0) @ point_terms <= _UNDERFLOW
                        ),
                        len(rows),
                    )
                    yield batch[query], rows[point]

    def _terms_of(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Build query rows whose dot product with a point's terms is the sum of squares minus a radius threshold.

        Each shared feature adds a base radius to the threshold. The threshold increases for each
        slot with a larger radius that the point is eligible for.
        """
        present = ~np.isnan(queries)
        wide_present = present.take(self._wide, axis=1)
        n_features = present.sum(axis=1, keepdims=True)
        x = np.where(wide_present, queries.take(self._wide, axis=1) - self._centre, 0)
        base_radius = np.sort(radius)[:, -1 - _OWN_RADII :][:, :1]

        # Far from the centre, single precision would produce too many false positives.
        float32_error = _ROUNDING_PER_FEATURE[np.float32] * np.einsum("ij,ij->i", x, x)
        needs_float64 = np.mean(float32_error > np.abs(radius.max(axis=1))) > 0.05
        dtype = (
            np.float64
            if needs_float64 or self._precision is np.float64
            else _choose_float_dtype(x)
        )
        rel_error = _ROUNDING_PER_FEATURE[dtype] * queries.shape[1]
        radius_cap = 1e33 if dtype is np.float32 else 1e300
        base_radius, radius = (
            np.clip(r, 0, radius_cap) * (1 + rel_error) for r in (base_radius, radius)
        )
        thresholds = (
            base_radius * present + np.maximum(radius - base_radius, 0) * n_features
        )

        constant_term = thresholds.take(self._full, axis=1).sum(axis=1, keepdims=True)
        presence_terms = -thresholds.take(self._counted, axis=1)
        presence_terms[:, : len(self._wide)] += (1 - rel_error) * x * x
        terms = [
            np.maximum(term, -1e3 * radius_cap)
            for term in (presence_terms, -constant_term)
        ]
        return np.hstack([*terms, (1 - rel_error) * wide_present, -2 * x], dtype=dtype)


def _distance_upper_bounds(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return distance upper bounds indexed by (point, query), with infinity where no feature is shared."""
    point_present = ~np.isnan(points)
    query_present = ~np.isnan(queries)
    centre = np.nansum(points, axis=0) / np.maximum(point_present.sum(axis=0), 1)
    y = np.where(point_present, points - centre, 0)
    x = np.where(query_present, queries - centre, 0)
    dtype = np.promote_types(_choose_float_dtype(y), _choose_float_dtype(x))
    scale = 1 + _ROUNDING_PER_FEATURE[np.float32] * points.shape[1]
    query_terms = np.hstack(
        [scale * x * x, scale * query_present, -2 * x], dtype=dtype
    ).T
    sums = np.hstack([point_present, y * y, y], dtype=dtype) @ query_terms
    with np.errstate(divide="ignore"):
        return (sums + _UNDERFLOW) / np.matmul(
            point_present, query_present.T, dtype=np.float32
        )


def _kth_distance_upper_bound(
    distances: np.ndarray, eligible: np.ndarray, wanted: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius containing ``k`` eligible points for each ``wanted`` query and slot, and infinity elsewhere.

    Points are split into a few groups and only each group's minimum is ranked, which rarely loosens the bound much.
    """
    bounds = np.full(wanted.shape, np.inf)
    for slot in np.flatnonzero(wanted.any(axis=0)):
        rows = np.flatnonzero(eligible[:, slot])
        query_mask = wanted[:, slot]
        n_groups = min(len(rows), 4 * k)
        group_minima = distances.take(
            rows[len(rows) % n_groups :].reshape(-1, n_groups), axis=0
        ).min(axis=0)
        bounds[query_mask, slot] = np.sort(group_minima.T[query_mask])[:, k - 1]
    return bounds


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, bit-packing it to skip eight unset entries at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = (packed != 0).nonzero()[0]
    bits = np.unpackbits(packed[nonzero_bytes]).view(bool).nonzero()[0]
    return nonzero_bytes[bits >> 3] << 3 | bits & 7


def _batch_queries(query_idx: np.ndarray, n_points: int) -> Iterator[np.ndarray]:
    batch_size = 1 + _PAIRS_PER_TILE // n_points
    return (
        query_idx[start : start + batch_size]
        for start in range(0, len(query_idx), batch_size)
    )


def _coalesce_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Combine pairs into batches large enough to amortize the fixed cost of a merge."""
    buffer, n_buffered = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        if (n_buffered := n_buffered + len(chunk[0])) >= _PAIRS_PER_MERGE:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _choose_float_dtype(values: np.ndarray) -> type:
    """Return float32, or float64 if the squared values could overflow float32."""
    return np.float32 if np.abs(values).max(initial=0) < 1e15 else np.float64


def initial_search_radius(queries: np.ndarray, gaps: np.ndarray | None) -> np.ndarray:
    """Return the initial radius of each slot: infinity if it needs donors, otherwise -1.

    ``gaps`` is a mask of the features to impute where missing. If it is None, each query has one slot.
    """
    return (
        np.full((len(queries), 1), np.inf)
        if gaps is None
        else np.where(np.isnan(queries) & gaps, np.inf, -1)
    )


def _limit_duplicate_points(ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the ``k`` lowest ids in each group of identical points, sorted by id."""
    row_bytes = (
        np.ascontiguousarray(points)
        .view(f"V{points.shape[1] * points.itemsize}")
        .ravel()
    )
    group = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group))
    rows = order[
        np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k
    ]
    return rows[np.argsort(ids[rows])]


def exact_distances(
    queries: np.ndarray, query: np.ndarray, points: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute the distance for each (query, point) index pair, with NaN where no feature is shared."""
    distances = np.empty(len(query))
    for start in range(0, len(query), _PAIRS_IN_CACHE):
        chunk = slice(start, start + _PAIRS_IN_CACHE)
        differences = queries.take(query[chunk], axis=0)
        differences -= points.take(point[chunk], axis=0)
        squares = np.square(differences, out=differences)
        n_shared = (squares == squares).sum(axis=1, dtype=np.int16)
        with np.errstate(invalid="ignore"):
            distances[chunk] = np.fmax(squares, 0, out=squares).sum(axis=1) / n_shared
    return distances
