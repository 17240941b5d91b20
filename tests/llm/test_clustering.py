from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from wardline.llm.clustering import KMeans, assign_to_clusters, cluster_embeddings
from wardline.llm.pivot_table import choose_pivots, nearest_centroids, pivot_distances
from wardline.llm.queries import embedding_clusters, read_embeddings

_SCHEMA = "vec_id long, embedding array<double>"
_CONFLICTING_COLUMNS = (
    "draw point to_pivots cluster distance inertia size count a.b".split()
)
_INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0] * 50_000,
    [1.0, None],
    [float("nan"), 0.0],
    [0.0, float("inf")],
    [-1e30, 0.0],
]
_COMPONENTS = st.sampled_from([-3, 0, 1, 2, 10**9, 10**9 + 1])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _reference_k_means(vectors: dict[int, list[float]], n_clusters: int) -> list[tuple]:
    """Run brute-force k-means using Python's arbitrary-precision integers."""
    points = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    centroids = [
        points[vec_id]
        for vec_id in sorted(points, key=lambda vec_id: _sha256(f"2:{vec_id}"))[
            :n_clusters
        ]
    ]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(5):
        points_by_cluster = {}
        for point in points.values():
            points_by_cluster.setdefault(find_nearest(point)[1], []).append(point)
        for cluster, members in points_by_cluster.items():
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = {vec_id: find_nearest(point) for vec_id, point in points.items()}
    inertias = [
        sum(distance for distance, i in assignments.values() if i == cluster)
        for cluster in range(n_clusters)
    ]
    return sorted(
        (
            vec_id,
            cluster,
            distance,
            inertias[cluster],
            sum(inertias),
            _sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, (distance, cluster) in assignments.items()
    )


def _search(points: np.ndarray, centroids: np.ndarray, n_pivots: int):
    pivots = choose_pivots(points, n_pivots)
    result = nearest_centroids(
        points, pivot_distances(points, pivots), centroids, pivots
    )
    sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_array_equal(
        [result.cluster, result.distance],
        [sq_dists.argmin(axis=1), sq_dists.min(axis=1)],
    )
    return result


@settings(deadline=None, max_examples=200, database=None)
@given(
    arrays(np.int64, st.tuples(st.integers(2, 14), st.just(2)), elements=_COMPONENTS),
    st.integers(1, 5),
)
def test_pivot_search_matches_brute_force_including_ties(points, n_pivots):
    _search(points, points[::2, ::-1], n_pivots)


def test_pivots_prune_most_distance_computations_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (40, 64))
    points = centroids[rng.integers(40, size=2_000)] + rng.integers(
        -10, 10, (2_000, 64)
    )

    assert _search(points, centroids, 16).n_measured < 2 * len(points)


def test_query_matches_reference_k_means(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    vectors = dict(
        read_embeddings(spark, sf_dir).select("vec_id", "embedding").collect()
    )

    result = embedding_clusters(spark, sf_dir)

    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(result.collect()) == _reference_k_means(vectors, 40)


def test_handles_ties_duplicates_and_invalid_rows(spark):
    grid = np.random.default_rng(0).integers(-3, 4, (90, 2)) / 256 - 1e-9
    vectors = dict(
        enumerate([*grid.tolist(), *[[0.5, -0.5]] * 45, [1e6, -1e6]], start=-20)
    )
    rows = [
        *vectors.items(),
        *enumerate(_INVALID_EMBEDDINGS, start=500),
        (0, vectors[0]),
        (1, [-9.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = (
        spark.createDataFrame(rows, _SCHEMA)
        .coalesce(3)
        .withColumns({name: lit("x") for name in _CONFLICTING_COLUMNS})
    )

    result = cluster_embeddings(df, KMeans(n_clusters=12, dimensions=2, n_pivots=3))

    assert sorted(result.per_vector().collect()) == _reference_k_means(vectors, 12)
    sizes = [row.size for row in result.clusters.collect()]
    assert (len(sizes), min(sizes), sum(sizes)) == (12, 0, len(vectors))


@pytest.mark.parametrize("vectors", [{}, {4: [0.25, 1.0], 5: [0.5, -1.0]}])
def test_fewer_vectors_than_clusters(spark, vectors):
    result = cluster_embeddings(
        spark.createDataFrame(vectors.items(), _SCHEMA), KMeans(dimensions=2)
    )

    assert sorted(result.per_vector().collect()) == _reference_k_means(vectors, 40)
    assert result.clusters.count() == len(vectors)


def test_inertia_is_null_on_long_overflow(spark):
    rows = [(vec_id, [(-1) ** vec_id * 5e6]) for vec_id in range(8)]

    result = cluster_embeddings(
        spark.createDataFrame(rows, _SCHEMA), KMeans(1, dimensions=1)
    ).per_vector()

    assert {(row.distance, row.inertia) for row in result.collect()} == {
        ((256 * 5 * 10**6) ** 2, None)
    }


def test_assigns_new_vectors_to_nearest_saved_centroid(spark):
    centroids = [[2, 0], [-2, 0], [2, 0], [0, 300]]
    params = KMeans(dimensions=2, n_pivots=2)
    clusters = spark.createDataFrame(
        [*enumerate(centroids)][::-1], "cluster int, centroid array<long>"
    )
    points = [
        *np.random.default_rng(0).integers(-3, 4, (40, 2)).tolist(),
        [0, 0],
        [1, 999],
    ]
    rows = [
        *enumerate((np.array(points) / 256).tolist()),
        *enumerate(_INVALID_EMBEDDINGS, start=500),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows * 2, _SCHEMA).withColumns(
        {name: lit("x") for name in _CONFLICTING_COLUMNS}
    )

    result = assign_to_clusters(df, clusters, params)

    sq_dists = ((np.array(points)[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(result.collect()) == [
        (vec_id, dists.argmin(), dists.min()) for vec_id, dists in enumerate(sq_dists)
    ]
    assert assign_to_clusters(df, clusters.limit(0), params).isEmpty()
    assert assign_to_clusters(df.limit(0), clusters, params).isEmpty()
    for invalid_args in ((clusters, KMeans()), (clusters.where("cluster > 0"), params)):
        with pytest.raises(ValueError, match="clusters must"):
            assign_to_clusters(df, *invalid_args)
