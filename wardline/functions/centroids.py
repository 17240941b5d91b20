"""k-means for points with missing values. The clusters form the lists of an inverted file (IVF) index; see ``nearest``.

Distance is the mean squared difference over shared features, so a donor missing a high-variance feature can be
close to a query whatever its value for that feature. Donors are therefore clustered by missingness pattern as
well as by value, and a query ranks each list on the features that nearly all of the list's donors have.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_POINT_BATCH_SIZE = 512

# A feature's values are weighted by its presence rate across all donors, raised to this power: few pairs share
# a sparse feature, and a pair matched in order to impute that feature never does.
_SHARE_POWER = 6
# When ranking lists for a query, a feature is weighted by its presence rate in the list, raised to this power.
_LIST_SHARE_POWER = 4
# A feature's missingness penalty is its typical spread, capped at the spread of the feature with this rank.
_WIDEST_FEATURES = 4
# The penalty grows by up to this multiple if the feature is rarely missing. The few donors without it are then
# among the nearest neighbours of many queries, and need their own lists in order to be found.
_RARE_GAP_WEIGHT = 7


@dataclass(frozen=True)
class Centroids:
    """Per-list donor counts (``sizes``), with per-feature non-missing ``counts`` and means (``centres``).

    ``value_weight`` and ``gap_weight`` are the per-feature weights of differences in value and in missingness.
    """

    centres: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    value_weight: np.ndarray
    gap_weight: np.ndarray

    @classmethod
    def seeded(cls, sample: np.ndarray, n_lists: int) -> Centroids:
        """Initialize the centroids from the first ``n_lists`` points of a random sample."""
        present = ~np.isnan(sample)
        n_values = np.maximum(present.sum(axis=0), 1)
        means = np.nansum(sample, axis=0) / n_values
        spread = (np.nansum(np.abs(sample - means), axis=0) / n_values) ** 2
        value_weight = present.mean(axis=0) ** _SHARE_POWER
        gap_weight = np.minimum(spread, np.sort(spread)[-_WIDEST_FEATURES:][0]) * (
            1 + _RARE_GAP_WEIGHT * value_weight
        )
        seeds = np.where(present, sample, means)[:n_lists]
        return cls(
            seeds,
            present[:n_lists].astype(float),
            np.ones(len(seeds)),
            value_weight,
            gap_weight,
        )

    @property
    def shares(self) -> np.ndarray:
        return self.counts / np.maximum(self.sizes, 1)[:, None]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to its nearest list. Distance terms that are constant across lists are omitted."""
        presence_rates = self.shares
        weighted_centres = self.value_weight * self.centres
        terms = np.hstack(
            [
                weighted_centres * self.centres - 2 * self.gap_weight * presence_rates,
                -2 * weighted_centres,
            ]
        ).T
        constant = (self.gap_weight * presence_rates * presence_rates).sum(axis=1)
        list_ids = np.empty(len(points), np.int32)
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = points[start : start + _POINT_BATCH_SIZE]
            costs = (
                np.hstack([~np.isnan(batch), np.nan_to_num(batch)]) @ terms + constant
            )
            list_ids[start : start + _POINT_BATCH_SIZE] = costs.argmin(axis=1)
        return list_ids

    def totals(self, points: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the per-list sums, non-missing counts and sizes that ``moved`` uses to update the centroids."""
        columns = np.column_stack(
            [np.nan_to_num(points), ~np.isnan(points), np.ones(len(points))]
        ).T
        return np.column_stack(
            [np.bincount(list_ids, column, len(self.sizes)) for column in columns]
        )

    def moved(self, totals: np.ndarray) -> Centroids:
        sums, counts = np.hsplit(totals[:, :-1], 2)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), self.centres)
        return replace(self, centres=centres, counts=counts, sizes=totals[:, -1])

    def probe(
        self,
        queries: np.ndarray,
        n_probes: np.ndarray,
        gaps: np.ndarray | None,
        min_donors: int,
    ) -> np.ndarray:
        """Return the lists to search as stacked query indices, ranks and list IDs, nearest first for each query.

        Each query probes its ``n_probes`` nearest lists. If it is missing a feature in ``gaps`` for which those lists
        have fewer than ``min_donors`` values, it also probes the next lists with that feature until it has enough.
        """
        present = ~np.isnan(queries)
        values = np.nan_to_num(queries)
        weight = self.shares**_LIST_SHARE_POWER
        terms = np.hstack(
            [weight, -2 * weight * self.centres, weight * self.centres**2]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            order = np.argsort(
                np.hstack([values * values, values, present])
                @ terms.T
                / (present @ weight.T),
                kind="stable",
            )

        selected = (np.arange(len(self.sizes)) < n_probes[:, None]) & (
            self.sizes[order] > 0
        )
        donor_counts = self.sizes[:, None] if gaps is None else self.counts
        needs_donors = (
            np.ones((len(queries), 1), bool) if gaps is None else ~present & gaps
        )
        selected_by_list = np.zeros(selected.shape)
        np.put_along_axis(selected_by_list, order, selected, axis=1)
        below_min = needs_donors & (
            selected_by_list @ donor_counts
            < np.minimum(donor_counts.sum(axis=0), min_donors)
        )
        for feature in np.flatnonzero(below_min.any(axis=0)):
            ranked_counts = donor_counts[order[below_min[:, feature]], feature]
            selected[below_min[:, feature]] |= (ranked_counts > 0) & (
                ranked_counts.cumsum(axis=1) - ranked_counts < min_donors
            )
        query, rank = np.nonzero(selected & needs_donors.any(axis=1, keepdims=True))
        return np.stack([query, rank, order[query, rank]])
