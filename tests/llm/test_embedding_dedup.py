from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from wardline.llm.cover_tree import (
    MIN_RADIUS,
    CoverTree,
    DualTraversal,
    directions,
    distances,
    next_level_radius,
)
from wardline.llm.embedding_dedup import (
    drop_near_duplicate_embeddings,
    mark_near_duplicate_embeddings,
)
from wardline.llm.queries import near_embeddings, read_embeddings

_SCHEMA = "vec_id long, embedding array<double>"
_CONFLICTING_COLUMNS = (
    "item vector node size n_links component_id kept row count a.b".split()
)
_INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, float("nan"), 0.0],
    [-float("inf"), 1.0, 0.0],
]


def _brute_force_dedup(
    vectors: dict[int, list[float]], least_cosine: float
) -> dict[int, tuple[int, int, bool]]:
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float64)
    sq_norms = (points * points).sum(axis=1)
    adjacency = np.array([(points * point).sum(axis=1) for point in points]) / np.sqrt(
        np.outer(sq_norms, sq_norms)
    )
    adjacency, labels = adjacency >= least_cosine, ids
    while (
        (new_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return {
        int(vec_id): (n - 1, label, vec_id == label)
        for vec_id, n, label in zip(ids, adjacency.sum(axis=1), labels)
    }


def _make_clustered_points(seed: int, n: int, width: int) -> np.ndarray:
    """Generate an equal mix of duplicates, a tight cluster, loose clusters near the threshold, an arc and noise."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(6, width))
    angles = rng.uniform(0, 4, (n // 5, 1))

    def sample_noise(std: float) -> np.ndarray:
        return std * rng.normal(size=(n // 5, width))

    duplicates = centres[0] * rng.choice([1, 1, 1, 3, 0.7], (n // 5, 1))
    loose_clusters = centres[rng.integers(4, size=n // 5)] + sample_noise(0.35)
    arc = np.cos(angles) * centres[4] + np.sin(angles) * centres[5]
    return rng.permutation(
        np.vstack(
            [
                duplicates,
                centres[1] + sample_noise(0.03),
                loose_clusters,
                arc,
                sample_noise(1),
            ]
        )
    )


def _collect_by_vec_id(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: row[1:] for row in rows}


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(1_500), _make_clustered_points(0, 1_500, 6))
    points = directions(tree.vectors)

    assert sorted(tree.items) == list(range(1_500))
    for start, size, radius, first, count in zip(
        tree.start, tree.size, tree.radius, tree.first_child, tree.n_children
    ):
        assert (
            np.linalg.norm(points[start : start + size] - points[start], axis=1).max()
            <= radius + 1e-6
        )
        if radius > MIN_RADIUS:
            children = slice(first, first + count)
            level_radius = next_level_radius(radius)
            centres = points[tree.start[children]]
            assert start in tree.start[children] and tree.size[children].sum() == size
            assert tree.radius[children].max() <= level_radius + 1e-6 < radius
            assert (
                distances(centres, centres)[np.triu_indices(count, 1)].min()
                > level_radius - 1e-6
            )


@pytest.mark.parametrize(
    ("width", "least_cosine"), [(3, 0.999), (8, 0.9), (64, 0.9), (16, -0.2)]
)
def test_dual_traversal_matches_brute_force(width, least_cosine):
    left, right = (
        CoverTree.build(np.arange(2_500), _make_clustered_points(seed, 2_500, width))
        for seed in (1, 2)
    )
    adjacency = directions(left.vectors) @ directions(right.vectors).T >= least_cosine

    traversal = DualTraversal(left, right, least_cosine)

    np.testing.assert_array_equal(
        traversal.n_links, [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    )
    assert (traversal.component[:2_500, None] == traversal.component[2_500:])[
        adjacency
    ].all()


def test_radius_bounds_prune_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 64)).repeat(100, axis=0) + 0.05 * rng.normal(
        size=(4_000, 64)
    )
    tree = CoverTree.build(np.arange(4_000), points)

    traversal = DualTraversal(tree, tree, 0.9)

    assert set(traversal.n_links) == {100} and traversal.n_screened < 4_000


def test_links_and_components_match_brute_force(spark, corpus_limits):
    vectors = {
        (i - 5) * 10**10: point.tolist()
        for i, point in enumerate(_make_clustered_points(3, 400, 12))
    }

    result = mark_near_duplicate_embeddings(
        spark.createDataFrame(vectors.items(), _SCHEMA).coalesce(3)
    )

    expected = _brute_force_dedup(vectors, 0.9)
    assert (
        _collect_by_vec_id(result) == expected
        and len({row[0] for row in expected.values()}) > 20
    )


def test_handles_edge_case_rows(spark):
    at_threshold = {
        1: [3.0, 1.0, 0.0],
        2: [3.0, 0.0, 1.0],
        3: [0.0, 1.0, -3.0],
        4: [1.000001, 0.0, -3.0],
    }
    extreme_norms = {5: [-1e300, 0.0, 0.0], 6: [-1e-310, 0.0, 0.0]}
    other_dims = {7: [3.0, 1.0], 8: [1.0] * 50_000, 9: [2.0] * 50_000}
    rows = [
        *(at_threshold | extreme_norms | other_dims).items(),
        *enumerate(_INVALID_EMBEDDINGS * 2, start=10),
    ]
    rows += [
        (1, [3.0, 1.0, 0.0]),
        (2, [-3.0, 0.0, 1.0]),
        (2, None),
        (None, [3.0, 1.0, 0.0]),
    ]
    df = (
        spark.createDataFrame(rows, _SCHEMA)
        .coalesce(2)
        .withColumns({name: lit("x") for name in _CONFLICTING_COLUMNS})
    )

    linked = {
        vec_id: (1, min_id, vec_id == min_id)
        for min_id in (1, 5, 8)
        for vec_id in (min_id, min_id + 1)
    }
    assert (
        _collect_by_vec_id(mark_near_duplicate_embeddings(df))
        == {i: (0, i, True) for i in range(1, 22)} | linked
    )
    deduped_df = drop_near_duplicate_embeddings(df.where("vec_id < 5"))
    assert deduped_df.columns == df.columns and sorted(
        row.vec_id for row in deduped_df.collect()
    ) == [1, 1, 3, 4]


def test_empty_input_returns_empty_result_with_schema(spark):
    result = mark_near_duplicate_embeddings(spark.createDataFrame([], _SCHEMA))

    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ] and result.collect() == []


def test_matches_brute_force_on_supplied_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    df = read_embeddings(spark, sf_dir)
    vectors = dict(df.select("vec_id", "embedding").collect())

    assert _collect_by_vec_id(near_embeddings(spark, sf_dir)) == _brute_force_dedup(
        vectors, 0.9
    )
    assert _collect_by_vec_id(
        mark_near_duplicate_embeddings(df, 0.35)
    ) == _brute_force_dedup(vectors, 0.35)
