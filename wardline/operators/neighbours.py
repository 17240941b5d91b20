"""A nearest-neighbour join for vectors with missing values.

Candidate pairs are never materialized as Spark rows: tasks compare blocks and return only the top-k donors.
Donors are broadcast if they fit the size limit and are otherwise partitioned by ``cell_search``. Both strategies
are exact and scale almost quadratically with table size. The approximate ``inverted_file`` and
``neighbour_graph`` scale far better, but are opt-in and never selected based on table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, sqrt, struct

from wardline.functions.arrays import to_matrix
from wardline.functions.columns import quoted, extend_schema
from wardline.functions.nearest import (
    MATCH_FIELDS,
    DonorBlock,
    TopKNeighbours,
    initial_search_radius,
)
from wardline.operators.block_search import Search, fill_in_tasks
from wardline.operators.cell_search import search_by_cells
from wardline.operators.inverted_file import InvertedFile, ProbeSettings
from wardline.operators.neighbour_graph import NeighbourGraph
from wardline.operators.vectors import FeatureVectors
from wardline.settings import MAX_BROADCAST_VALUES, compute_task_count
from wardline.sources.workspace import materialize

_QUERIES_PER_TASK = (50, 20_000)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest neighbours among ``donors``, which must have a unique bigint ``id``.

    Distance is the mean squared difference over the features present in both rows, with ties broken
    by the lower id. With ``per_gap``, each missing feature of a query gets its own slot, which only
    matches donors that have that feature; otherwise there is a single slot, 0.

    The result has one ``(key, slot, neighbours)`` row per matched slot. ``neighbours`` lists
    ``(distance, donor, value)`` nearest first, where ``value`` is the donor's value for the missing feature.
    Donors and queries are read more than once, so they should be stored or materialized.
    """

    donors: FeatureVectors
    k: int
    per_gap: bool = False

    def find(
        self,
        queries: FeatureVectors,
        key: str,
        probing: ProbeSettings | None = None,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run an exact search or, if ``probing`` is set, probe only the nearest lists of an ``InvertedFile``.

        A ``per_gap`` search can be limited to the ``wanted`` features. Distances still use all features.
        """
        features = self.donors.features
        gaps = np.isin(features, wanted or features) if self.per_gap else None
        if probing and self._n_donors:
            queries_df, n_tasks = self._as_asked(queries, key)
            matches_df = self.inverted_file.search(
                materialize(queries_df.repartition(n_tasks, "key")), probing, gaps
            )
        else:
            matches_df = self._search(queries, key, [features], gaps)
        return matches_df.withColumnRenamed("key", key)

    def fill(
        self,
        queries: FeatureVectors,
        key: str,
        defaults: Sequence[float | None],
        probing: ProbeSettings | None = None,
        wanted: Sequence[str] | None = None,
    ) -> FeatureVectors:
        """Impute each missing value with the mean of its ``per_gap`` neighbours, falling back to the feature's default.

        Other columns are passed through the search, so they are shuffled once and need not be joined back.
        """
        features = self.donors.features
        non_key_columns = queries.rows.drop(key).columns
        gaps = np.isin(features, wanted or features)
        passthrough = struct(*map(quoted, queries.rows.drop("vector").columns)).alias(
            "carried"
        )
        queries_df, n_tasks = self._as_asked(queries, key, more=[passthrough])
        runner = partial(fill_in_tasks, defaults=defaults, gaps=gaps)
        if probing and self._n_donors:
            imputed_df = self.inverted_file.search(
                materialize(queries_df.repartition(n_tasks, "key")),
                probing,
                gaps,
                runner,
            )
        elif self._can_broadcast():
            imputed_df = runner(
                queries_df.repartition(n_tasks, "key"), self._among_shared_donors(gaps)
            )
        else:
            donors_df = self.donors.rows.selectExpr("id", "0 AS space", "vector")
            queries_df = queries_df.withColumn("space", lit(0))
            imputed_df = search_by_cells(
                queries_df, donors_df, len(features), self.k, gaps, n_tasks, runner
            )
        output_columns = [
            "vector" if name == "vector" else col("carried")[name].alias(name)
            for name in non_key_columns
        ]
        return FeatureVectors(
            imputed_df.select(col("key").alias(key), *output_columns),
            tuple(compress(features, gaps)),
        )

    def find_peers(
        self, subspaces: Sequence[Sequence[str]] | None = None, by_graph: bool = False
    ) -> DataFrame:
        """Find each donor's ``k - 1`` nearest neighbours, excluding itself; see ``find_nearest_neighbours``."""
        subspaces = subspaces or [self.donors.features]
        if by_graph:
            points_df = self.donors.rows.selectExpr("id", self._in_spaces(subspaces))
            graph = NeighbourGraph.of(points_df, max(map(len, subspaces)), self.k - 1)
            matches_df = graph.rows.withColumnRenamed("space", "slot")
        else:
            matches_df = self._search(
                self.donors, "id", subspaces, None
            ).withColumnRenamed("key", "id")
        widths = expr(
            f"array({', '.join(str(len(subspace)) for subspace in subspaces)})"
        )
        neighbours_sql = (
            f"slice(filter(neighbours, other -> other.donor != id), 1, {self.k - 1})"
        )
        return matches_df.selectExpr(
            "id", "slot", f"posexplode({neighbours_sql}) AS (place, other)"
        ).select(
            "id",
            "slot",
            (col("place") + 1).alias("neighbour_rank"),
            col("other.donor").alias("neighbour_id"),
            sqrt(col("other.distance") * widths[col("slot")]).alias("distance"),
        )

    @cached_property
    def inverted_file(self) -> InvertedFile:
        return InvertedFile.build(self.donors.rows, len(self.donors.features), self.k)

    def _as_asked(
        self,
        queries: FeatureVectors,
        key: str,
        n_spaces: int = 1,
        more: Sequence[Column] = (),
    ) -> tuple[DataFrame, int]:
        """Return query rows of ``key``, ``vector`` and ``more``, with a task count sized for one copy per space."""
        queries_df = queries.only(self.donors.features).rows.select(
            col(key).alias("key"), "vector", *more
        )
        n_queries = self._n_donors if queries is self.donors else queries_df.count()
        return queries_df, compute_task_count(
            queries_df.sparkSession, n_queries * n_spaces, *_QUERIES_PER_TASK
        )

    def _places(self, subspaces: Sequence[Sequence[str]]) -> list[list[int]]:
        return [
            [self.donors.features.index(name) for name in subspace]
            for subspace in subspaces
        ]

    def _in_spaces(self, subspaces: Sequence[Sequence[str]]) -> str:
        """Build SQL for one ``vector`` per ``space``. Shorter vectors are null-padded, which does not affect distances."""
        width = max(map(len, subspaces))
        padded = (
            [*indices, *[-1] * (width - len(indices))]
            for indices in self._places(subspaces)
        )
        indices_sql = ", ".join(
            f"array({', '.join(map(str, indices))})" for indices in padded
        )
        return f"posexplode(transform(array({indices_sql}), own -> transform(own, at -> get(vector, at)))) AS (space, vector)"

    def _search(
        self,
        queries: FeatureVectors,
        key: str,
        subspaces: Sequence[Sequence[str]],
        gaps: np.ndarray | None,
    ) -> DataFrame:
        if self._can_broadcast():
            queries_df, n_tasks = self._as_asked(queries, key)
            return self._search_by_broadcast(
                queries_df.repartition(n_tasks, "key"), self._places(subspaces), gaps
            )
        queries_df, n_tasks = self._as_asked(queries, key, len(subspaces))
        queries_df = queries_df.selectExpr(
            "key", self._in_spaces(subspaces)
        ).withColumn("key", struct("key", "space"))
        donors_df = self.donors.rows.selectExpr("id", self._in_spaces(subspaces))
        matches_df = search_by_cells(
            queries_df, donors_df, max(map(len, subspaces)), self.k, gaps, n_tasks
        )
        return matches_df.selectExpr(
            "key.key", "slot + key.space AS slot", "neighbours"
        )

    def _search_by_broadcast(
        self,
        queries_df: DataFrame,
        feature_indices: list[list[int]],
        gaps: np.ndarray | None,
    ) -> DataFrame:
        k = self.k
        width = len(self.donors.features)
        donors_bc = self._shared_donors

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Queries per task are bounded, so a task can buffer them and index the donors once per subspace.
            if buffered := list(batches):
                (ids, points), batch = donors_bc.value, pa.concat_batches(buffered)
                vectors = to_matrix(batch["vector"], width)
                for space, columns in enumerate(feature_indices):
                    block = DonorBlock(ids, points[:, columns], k, gaps is not None)
                    queries = vectors[:, columns]
                    matches = block.search(
                        queries, initial_search_radius(queries, gaps)
                    )
                    yield matches.as_rows(batch["key"], block.ids, first_slot=space)

        return queries_df.mapInArrow(
            search_partition, extend_schema(queries_df.select("key"), MATCH_FIELDS)
        )

    def _among_shared_donors(self, gaps: np.ndarray) -> Search:
        k, donors_bc = self.k, self._shared_donors

        def search_batch(batch: pa.RecordBatch) -> TopKNeighbours:
            queries = to_matrix(batch["vector"], len(gaps))
            return DonorBlock(*donors_bc.value, k, per_gap=True).search(
                queries, initial_search_radius(queries, gaps)
            )

        return search_batch

    def _can_broadcast(self) -> bool:
        return self._n_donors * len(self.donors.features) <= MAX_BROADCAST_VALUES.of(
            self.donors.rows.sparkSession
        )

    @cached_property
    def _n_donors(self) -> int:
        return self.donors.rows.count()

    @cached_property
    def _shared_donors(self) -> Broadcast:
        table = self.donors.rows.select("id", "vector").toArrow()
        points = to_matrix(table["vector"], len(self.donors.features))
        return self.donors.rows.sparkSession.sparkContext.broadcast(
            (table["id"].to_numpy(), points)
        )


def find_nearest_neighbours(
    patients: FeatureVectors,
    k: int,
    subspaces: Sequence[Sequence[str]] | None = None,
    by_graph: bool = False,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``(id, slot, neighbour_rank, neighbour_id, distance)``.

    Uses Euclidean distance on imputed vectors. With ``subspaces``, each feature subset is searched separately
    and ``slot`` is its index. The search is exact unless ``by_graph`` selects an approximate ``NeighbourGraph``.
    """
    return NeighbourSearch(patients.without_nulls(), k + 1).find_peers(
        subspaces, by_graph
    )
