"""Approximate nearest-neighbour search with an inverted file (IVF) index, at O(sqrt(n)) per query for n donors.

Donors are clustered into about sqrt(n) inverted lists by a k-means that handles missing values; see
``centroids``. A query probes only its few nearest lists and ranks the candidates by exact distance.
Nearby lists share a block, which a task reads for all of its queries at once; see ``block_search``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
)

from wardline.functions.arrays import to_matrix
from wardline.functions.cells import KDTree
from wardline.functions.centroids import Centroids
from wardline.functions.draws import uniform
from wardline.functions.nearest import TopKNeighbours, initial_search_radius
from wardline.operators.block_search import (
    Runner,
    StoredBlocks,
    limit_duplicate_donors,
    search_in_tasks,
)
from wardline.operators.exchange import sum_over_batches
from wardline.settings import SEARCH_BLOCK_ROWS
from wardline.sources.workspace import materialize

# Caps the centroids, which are broadcast to every task, at 21 MB for 81 features.
_MAX_LISTS = 16_384

# Centroids are fitted on a sample of this many donors per list and initialized from a smaller sample.
_SAMPLES_PER_LIST, _LEAST_SEED_SAMPLE = 128, 4_096
_SAMPLES_PER_TASK, _ITERATIONS = 4_096, 6

_CALIBRATION_QUERIES = 256
_ROUTING_BATCH_SIZE = 512

# Each missing feature gets at least this many non-null candidate donors per requested neighbour.
_CHOICE = 16


@dataclass(frozen=True)
class ProbeSettings:
    """Controls how many inverted lists each query probes.

    If ``recall`` is set, ``probes`` is doubled until a sample of about 256 queries reaches that recall,
    measured against an exhaustive search of all lists.
    """

    probes: int = 48
    recall: float | None = None

    def __post_init__(self) -> None:
        if self.probes < 1 or not 0 <= (self.recall or 0) <= 1:
            raise ValueError("probes must be positive, and recall lie between 0 and 1")


@dataclass(frozen=True)
class InvertedFile:
    """An IVF index. ``blocks`` holds each donor with its list (``cell``) and ``block``; long lists span several blocks.

    Queries are materialized rows of ``key`` and ``vector``. See ``initial_search_radius`` for ``gaps``.
    """

    blocks: DataFrame
    lists: Centroids
    first_block: np.ndarray
    n_blocks: np.ndarray
    k: int

    @classmethod
    def build(cls, donors_df: DataFrame, width: int, k: int) -> InvertedFile:
        """Index a non-empty table of ``id`` and ``vector`` for ``k``-nearest-neighbour search."""
        spark = donors_df.sparkSession
        donors_df = materialize(
            limit_duplicate_donors(donors_df.select("id", "vector"), k)
        )
        centroids = _fit_centroids(donors_df, width)
        centroids_bc = spark.sparkContext.broadcast(vars(centroids))

        @arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                Centroids(**centroids_bc.value).locate(to_matrix(vectors, width))
            )

        assigned_df = materialize(donors_df.withColumn("cell", assign_cell("vector")))
        centroids = _update_centroids(centroids, assigned_df)
        first_block, n_blocks = _assign_blocks(centroids, SEARCH_BLOCK_ROWS.of(spark))
        block_ranges = pa.table(
            {
                "cell": np.arange(len(n_blocks), dtype=np.int32),
                "start": first_block,
                "size": n_blocks,
            }
        )
        joined_df = assigned_df.join(
            broadcast(spark.createDataFrame(block_ranges)), "cell"
        )
        blocks_df = joined_df.selectExpr(
            "id", "vector", "cell", "start + pmod(xxhash64(id), size) AS block"
        )
        return cls(blocks_df, centroids, first_block, n_blocks, k)

    def search(
        self,
        queries_df: DataFrame,
        probing: ProbeSettings,
        gaps: np.ndarray | None,
        runner: Runner = search_in_tasks,
    ) -> DataFrame:
        """Search the index, returning matches in the ``NeighbourSearch`` schema or as transformed by ``runner``."""
        probes = probing.probes
        if probing.recall and probes < len(self.n_blocks):
            probe_counts = [
                probes << step
                for step in range(math.ceil(math.log2(len(self.n_blocks) / probes)))
            ]
            sufficient_counts = (
                count
                for count, recall in self.recalls(
                    queries_df, probe_counts, gaps
                ).items()
                if recall >= probing.recall
            )
            probes = min(sufficient_counts, default=len(self.n_blocks))
        return self._search(queries_df.withColumn("probes", lit(probes)), gaps, runner)

    def recalls(
        self,
        queries_df: DataFrame,
        probe_counts: Sequence[int],
        gaps: np.ndarray | None,
    ) -> dict[int, float]:
        """Estimate the recall for each probe count on a random sample of queries."""
        n_lists = len(self.n_blocks)
        trials_df = (
            queries_df.where(
                uniform(0, "recall", "key") * queries_df.count() < _CALIBRATION_QUERIES
            )
            .withColumn("probes", explode(lit(sorted({*probe_counts, n_lists}))))
            .withColumn("key", struct(col("key").alias("query"), "probes"))
        )
        exact_radius = F.max(
            expr(f"if(key.probes = {n_lists}, array_max(neighbours.distance), NULL)")
        )
        recall_df = (
            self._search(materialize(trials_df), gaps)
            .withColumn(
                "radius", exact_radius.over(Window.partitionBy("key.query", "slot"))
            )
            .withColumn(
                "true_ones",
                expr("filter(neighbours, found -> found.distance <= radius)"),
            )
            .groupBy("key.probes")
            .agg(F.sum(size("true_ones")) / F.sum(size("neighbours")))
        )
        return {
            count: recall
            for count, recall in recall_df.collect()
            if count in probe_counts
        }

    def pairs(self, queries_df: DataFrame, probes: int, gaps: np.ndarray | None) -> int:
        """Count the query-donor pairs a search would compare. This ranks the lists without scanning them."""
        centroids_bc, k = self._shared_lists, self.k

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            centroids = Centroids(**centroids_bc.value)
            return [
                sum(
                    centroids.sizes[cell].sum()
                    for _, (_, _, cell) in _route_queries(batches, centroids, gaps, k)
                )
            ]

        with_probes_df = queries_df.withColumn("probes", lit(probes))
        return int(
            sum_over_batches(
                with_probes_df, [()], count_pairs, with_probes_df.rdd.getNumPartitions()
            )[0]
        )

    def _search(
        self,
        queries_df: DataFrame,
        gaps: np.ndarray | None,
        runner: Runner = search_in_tasks,
    ) -> DataFrame:
        centroids_bc = self._shared_lists
        blocks = self._stored
        first_block = self.first_block
        n_blocks = self.n_blocks

        def search_batch(batch: pa.RecordBatch) -> TopKNeighbours:
            vectors = to_matrix(batch["vector"], blocks.width)
            centroids = Centroids(**centroids_bc.value)
            routes = [
                chunk_routes.astype(np.int32)
                for _, chunk_routes in _route_queries(
                    [batch], centroids, gaps, blocks.k
                )
            ]
            for chunk_index, chunk_routes in enumerate(routes):
                chunk_routes[0] += chunk_index * _ROUTING_BATCH_SIZE
            (query, rank, cell), top_k = np.hstack(routes), TopKNeighbours(
                initial_search_radius(vectors, gaps), blocks.k
            )

            # Probe the nearest list first to tighten the search radius for the remaining lists.
            for pass_mask in (rank == 0, rank > 0):
                for block_id in range((first_block + n_blocks).max()):
                    probe_mask = (
                        pass_mask
                        & (
                            (first_block <= block_id)
                            & (block_id < first_block + n_blocks)
                        )[cell]
                    )
                    if probe_mask.any() and (
                        block := blocks.read(block_id, gaps is not None)
                    ):
                        block.probe(
                            vectors,
                            query[probe_mask].astype(np.intp),
                            cell[probe_mask],
                            top_k,
                        )
            return top_k

        return runner(queries_df, search_batch)

    @cached_property
    def _stored(self) -> StoredBlocks:
        return StoredBlocks.write(
            self.blocks.hint("rebalance", "block"), self.lists.centres.shape[1], self.k
        )

    @cached_property
    def _shared_lists(self) -> Broadcast:
        return self.blocks.sparkSession.sparkContext.broadcast(vars(self.lists))


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    centroids: Centroids,
    gaps: np.ndarray | None,
    k: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            chunk = batch[start : start + _ROUTING_BATCH_SIZE]
            vectors = to_matrix(chunk["vector"], centroids.centres.shape[1])
            yield chunk, centroids.probe(
                vectors, chunk["probes"].to_numpy(), gaps, _CHOICE * k
            )


def _fit_centroids(donors_df: DataFrame, width: int) -> Centroids:
    """Fit centroids with Lloyd's algorithm on a seeded sample whose partition count depends only on its size."""
    n_donors = donors_df.count()
    randomized_df = donors_df.withColumn("draw", uniform(0, "lists", "id"))
    n_lists = min(math.isqrt(n_donors), _MAX_LISTS)
    n_sampled = min(n_lists * _SAMPLES_PER_LIST, n_donors)
    seeds = (
        randomized_df.orderBy("draw")
        .limit(max(n_lists, _LEAST_SEED_SAMPLE))
        .toArrow()
        .sort_by("draw")
    )
    sample_df = randomized_df.where(col("draw") * n_donors < n_sampled).repartition(
        1 + n_sampled // _SAMPLES_PER_TASK, "id"
    )
    sample_df = materialize(sample_df.sortWithinPartitions("id").select("vector"))

    centroids = Centroids.seeded(to_matrix(seeds["vector"], width), n_lists)
    for _ in range(_ITERATIONS):
        centroids = _update_centroids(centroids, sample_df)
    return centroids


def _update_centroids(centroids: Centroids, df: DataFrame) -> Centroids:
    """Recompute the centroids, assigning rows by their ``cell`` column if present, otherwise to the nearest centroid."""
    centroids_bc, (n_lists, width) = (
        df.sparkSession.sparkContext.broadcast(vars(centroids)),
        centroids.centres.shape,
    )

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        previous = Centroids(**centroids_bc.value)
        totals = 0
        for batch in batches:
            points = to_matrix(batch["vector"], width)
            cells = (
                batch["cell"].to_numpy()
                if "cell" in batch.column_names
                else previous.locate(points)
            )
            totals += previous.totals(points, cells)
        return [totals]

    (totals,) = sum_over_batches(
        df, [(n_lists, 2 * width + 1)], sum_by_cell, df.rdd.getNumPartitions()
    )
    centroids_bc.destroy()
    return centroids.moved(totals)


def _assign_blocks(
    centroids: Centroids, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first block and block count, packing the lists contiguously by k-d tree region."""
    sizes = centroids.sizes.astype(np.int64)
    regions = KDTree.fit(
        centroids.centres, max(1, block_rows * len(sizes) // sizes.sum())
    ).locate(centroids.centres)
    order = np.argsort(regions, kind="stable")
    starts = np.empty_like(sizes)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return starts // block_rows, np.maximum(sizes // block_rows, 1)
