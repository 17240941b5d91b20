"""k-means over embeddings in exact integer arithmetic, so results are independent of row and task order.

Each vector's distances to a few pivots are precomputed and stored with it; see ``pivot_table``. Each iteration
is one scan of that table, in which a task emits only a partial sum and count per cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, lit, sha2

from wardline.functions.arrays import to_list_array, to_matrix
from wardline.llm.embeddings import all_finite, deduplicate_by_vec_id
from wardline.llm.pivot_table import (
    CentroidAssignment,
    choose_pivots,
    nearest_centroids,
    pivot_distances,
)
from wardline.llm.staging import store
from wardline.operators.exchange import collect_model
from wardline.sources.tables import create_small_table

# Number of vectors sampled for pivot selection. Pivots affect performance, but never the result.
_PIVOT_SAMPLE_SIZE = 1_024

_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTERS_SCHEMA = """cluster int, centroid array<long>, size long, cluster_inertia long, inertia long,
    centroid_sha256 string"""


@dataclass(frozen=True)
class KMeans:
    """k-means settings. Components are quantized to ``floor(scale * x)``; only vectors of length ``dimensions`` are used."""

    n_clusters: int = 40
    iterations: int = 5
    dimensions: int = 64
    scale: int = 256
    n_pivots: int = 16
    seed: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.n_clusters, self.dimensions, self.scale, self.n_pivots) < 1
            or self.iterations < 0
        ):
            raise ValueError("sizes must be positive, and iterations not negative")

    @property
    def greatest_component(self) -> float:
        """Exclusive bound on component magnitude that keeps squared distances from overflowing a long."""
        return (math.isqrt((2**63 - 1) // self.dimensions) // 2 - 1) / self.scale

    def quantized(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.floor(
            to_matrix(embeddings, self.dimensions).astype(np.float64) * self.scale
        ).astype(np.int64)


@dataclass(frozen=True)
class ClusteringResult:
    """``assigned`` has each vector's ``cluster`` and squared ``distance``; ``clusters`` has one row per centroid.

    ``cluster_inertia`` and ``inertia`` sum the squared distances per cluster and overall, and are null if the
    sum overflows a long. ``centroid_sha256`` is the digest of the centroid's comma-separated components.
    """

    assigned: DataFrame
    clusters: DataFrame

    def per_vector(self) -> DataFrame:
        stats = self.clusters.drop("centroid", "size")
        return self.assigned.join(broadcast(stats), "cluster").select(
            *self.assigned.columns, *stats.columns[1:]
        )


def cluster_embeddings(
    embeddings: DataFrame, settings: KMeans = KMeans()
) -> ClusteringResult:
    """Cluster a table of ``vec_id`` and ``embedding``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; with
    fewer vectors than clusters, each vector seeds one cluster. An iteration assigns every vector to the nearest
    centroid, breaking ties by lowest cluster id, and updates each non-empty cluster's centroid to its mean,
    rounded down. A final assignment pass produces the result.

    Vectors that are null or have the wrong length are dropped, as are those with a component that is null,
    non-finite or beyond ``greatest_component``. Identical vectors all count. Null and duplicate ids are handled
    as in ``deduplicate_by_vec_id``. Other columns are ignored, and empty input gives empty results.
    """
    spark = embeddings.sparkSession
    vectors = _filter_valid_embeddings(embeddings, settings)
    hashed = vectors.withColumn(
        "draw", sha2(concat(lit(f"{settings.seed}:"), "vec_id"), 256)
    )
    sample = (
        hashed.orderBy("draw")
        .limit(max(settings.n_clusters, _PIVOT_SAMPLE_SIZE))
        .toArrow()
        .sort_by("draw")
    )
    if not len(sample):
        return ClusteringResult(
            create_small_table(spark, [], _ASSIGNMENTS_SCHEMA),
            create_small_table(spark, [], _CLUSTERS_SCHEMA),
        )

    sample = settings.quantized(sample["embedding"])
    centroids = sample[: settings.n_clusters]
    pivots = choose_pivots(sample, settings.n_pivots)
    indexed_vectors = store(_with_pivot_distances(vectors, pivots, settings))
    for _ in range(settings.iterations):
        previous_centroids = centroids
        centroids = _update_centroids(indexed_vectors, centroids, pivots)
        if np.array_equal(previous_centroids, centroids):
            break
    assignments = store(_assign(indexed_vectors, centroids, pivots))
    return ClusteringResult(assignments, _summarize_clusters(assignments, centroids))


def assign_to_clusters(
    embeddings: DataFrame, clusters: DataFrame, settings: KMeans = KMeans()
) -> DataFrame:
    """Return ``vec_id, cluster, distance`` for new vectors, using ``clusters`` fitted with the same settings.

    Centroids are not updated, so the vectors are only scanned. Ties and invalid rows are handled as in
    ``cluster_embeddings``. The result is empty if there are no vectors or no clusters.
    """
    if clusters.isEmpty():
        return create_small_table(embeddings.sparkSession, [], _ASSIGNMENTS_SCHEMA)
    cluster_ids, centroids = collect_model(
        clusters.select("cluster", "centroid"), "the clusters"
    ).sort_by("cluster")
    centroid_dims = pc.list_value_length(centroids).unique().to_pylist()
    if cluster_ids.to_pylist() != list(range(len(cluster_ids))) or centroid_dims != [
        settings.dimensions
    ]:
        raise ValueError(
            f"clusters must count from 0, and their centroids have {settings.dimensions} components"
        )
    centroids = to_matrix(centroids, settings.dimensions).astype(np.int64)
    pivots = choose_pivots(centroids, settings.n_pivots)
    return _assign(
        _with_pivot_distances(
            _filter_valid_embeddings(embeddings, settings), pivots, settings
        ),
        centroids,
        pivots,
    )


def _filter_valid_embeddings(embeddings: DataFrame, settings: KMeans) -> DataFrame:
    is_valid = (F.size("embedding") == settings.dimensions) & all_finite(
        "embedding", settings.greatest_component
    )
    return deduplicate_by_vec_id(embeddings).where(is_valid)


def _with_pivot_distances(
    vectors: DataFrame, pivots: np.ndarray, settings: KMeans
) -> DataFrame:
    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = settings.quantized(batch["embedding"])
            columns = [
                batch["vec_id"],
                to_list_array(points.astype(np.int32)),
                to_list_array(pivot_distances(points, pivots)),
            ]
            yield pa.record_batch(columns, ["vec_id", "point", "to_pivots"])

    return vectors.mapInArrow(
        compute_distances, "vec_id long, point array<int>, to_pivots array<float>"
    )


def _find_nearest_for_batch(
    batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, CentroidAssignment]:
    points = to_matrix(batch["point"], pivots.shape[1]).astype(np.int64)
    return points, nearest_centroids(
        points, to_matrix(batch["to_pivots"], len(pivots)), centroids, pivots
    )


def _update_centroids(
    indexed_vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return the centroids after one iteration. The last column of ``sums`` holds each cluster's count."""
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            points, nearest = _find_nearest_for_batch(batch, centroids, pivots)
            np.add.at(
                sums,
                nearest.cluster,
                np.pad(points, [(0, 0), (0, 1)], constant_values=1),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = indexed_vectors.drop("vec_id").mapInArrow(
        compute_partial_sums, "place long, part long"
    )
    flat_indices, totals = partial_sums.groupBy("place").sum("part").toArrow().columns
    sums = np.zeros(shape, np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return np.where(
        sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids
    )


def _assign(
    indexed_vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest = _find_nearest_for_batch(batch, centroids, pivots)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": nearest.cluster,
                    "distance": nearest.distance,
                }
            )

    return indexed_vectors.mapInArrow(assign_partition, _ASSIGNMENTS_SCHEMA)


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    totals = (
        assignments.groupBy("cluster")
        .agg(count("*"), F.sum(col("distance").cast("decimal(20)")))
        .collect()
    )
    stats_by_cluster = {
        cluster: (size, int(inertia)) for cluster, size, inertia in totals
    }
    total_inertia = sum(inertia for _, inertia in stats_by_cluster.values())
    rows = []
    for cluster, centroid in enumerate(centroids.tolist()):
        size, inertia = stats_by_cluster.get(cluster, (0, 0))
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        inertias = (
            total if total < 2**63 else None for total in (inertia, total_inertia)
        )
        rows.append((cluster, centroid, size, *inertias, digest))
    return create_small_table(assignments.sparkSession, rows, _CLUSTERS_SCHEMA)
