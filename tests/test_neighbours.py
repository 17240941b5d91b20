"""Test exact and approximate nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from wardline.functions.arrays import to_list_array, to_matrix
from wardline.functions.nearest import DonorBlock, initial_search_radius
from wardline.operators.features import FEATURES
from wardline.operators.inverted_file import ProbeSettings
from wardline.operators.neighbour_graph import NeighbourGraph
from wardline.operators.neighbours import NeighbourSearch, find_nearest_neighbours
from wardline.operators.vectors import FeatureVectors
from wardline.plans.tabular import Patients
from wardline.queries.imputation import approx_nearest_imputation
from wardline.queries.inputs import load_hours_and_sets
from wardline.queries.sampling import approx_minority_neighbours, minority_neighbours


def brute_force_knn(
    queries: np.ndarray, donors: np.ndarray, k: int, per_gap: bool
) -> dict[tuple[int, int], list[int]]:
    neighbours = {}
    for query_idx, query in enumerate(queries):
        squared_diffs = (donors - query) ** 2
        n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
        order = np.argsort(
            np.nansum(squared_diffs, axis=1) / np.maximum(n_shared, 1), kind="stable"
        )
        order = order[n_shared[order] > 0]
        for slot in np.flatnonzero(np.isnan(query)) if per_gap else [0]:
            if len(
                candidates := (
                    order[~np.isnan(donors[order, slot])] if per_gap else order
                )
            ):
                neighbours[query_idx, slot] = candidates[:k].tolist()
    return neighbours


def search_in_one_block(
    queries: np.ndarray, donors: np.ndarray, k: int, per_gap: bool
) -> dict:
    block = DonorBlock(np.arange(len(donors)), donors, k, per_gap)
    matches = block.search(
        queries,
        initial_search_radius(
            queries, np.ones(queries.shape[1], bool) if per_gap else None
        ),
    )
    is_match = np.isfinite(matches.distances)
    return {
        key: block.ids[matches.rows[key][is_match[key]]].tolist()
        for key in zip(*np.nonzero(is_match[:, :, 0]))
    }


def as_vectors(spark, points: np.ndarray) -> FeatureVectors:
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "vector": to_list_array(points)})
    )
    return FeatureVectors(df, tuple(f"x{i}" for i in range(points.shape[1])))


def donors_by_slot(neighbours_df) -> dict:
    return {
        (row.id, row.slot): row.donor
        for row in neighbours_df.select("id", "slot", "neighbours.donor").collect()
    }


def make_edge_case_points(n: int, seed: int) -> np.ndarray:
    """Generate integer-valued points with many ties, NaNs, an outlier, an all-NaN row and one-third duplicates."""
    rng = np.random.default_rng(seed)
    points = np.rint(rng.normal(size=(n, 6)) * [30, 10, 3, 1, 1, 1])
    points[rng.random(points.shape) < [0.02, 0.05, 0.3, 0.5, 0.97, 1]] = np.nan
    points[::3] = [4, 4, 1, np.nan, np.nan, np.nan]
    points[1], points[2, 0] = np.nan, 1e7
    return points


@settings(deadline=None, max_examples=150, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 12), st.just(3)),
        elements=st.sampled_from([np.nan, -2, 0, 1, 3, 1e6]),
    ),
    st.integers(1, 4),
    st.booleans(),
)
def test_block_search_matches_brute_force_on_small_inputs(points, k, per_gap):
    assert search_in_one_block(points, points[1:], k, per_gap) == brute_force_knn(
        points, points[1:], k, per_gap
    )


@pytest.mark.parametrize("per_gap", [False, True])
def test_cell_pruning_preserves_all_neighbours(per_gap):
    queries = make_edge_case_points(600, 0)
    donors = make_edge_case_points(9000, 1)
    assert search_in_one_block(queries, donors, 3, per_gap) == brute_force_knn(
        queries, donors, 3, per_gap
    )


@pytest.mark.parametrize("per_gap", [False, True])
def test_spark_search_matches_brute_force(spark, any_limits, per_gap):
    queries = make_edge_case_points(120, 2)
    donors = make_edge_case_points(200, 3)
    neighbours_df = NeighbourSearch(as_vectors(spark, donors), 3, per_gap).find(
        as_vectors(spark, queries), "id"
    )
    assert donors_by_slot(neighbours_df) == brute_force_knn(queries, donors, 3, per_gap)


def test_empty_donor_table_returns_no_neighbours(spark):
    queries = as_vectors(spark, make_edge_case_points(5, 0))
    assert (
        NeighbourSearch(queries.map(lambda df: df.limit(0)), 3, per_gap=True)
        .find(queries, "id")
        .isEmpty()
    )


def test_neighbours_exclude_self_but_include_duplicates(spark, any_limits):
    points = as_vectors(
        spark, np.array([[0.0, 0], [0, 0], [0, 0], [0, 0], [3, 4], [3, 1]])
    )
    neighbours_df = find_nearest_neighbours(
        points, 2, subspaces=[["x0", "x1"], ["x0"]]
    ).where("id IN (0, 3, 4)")
    assert sorted(neighbours_df.collect()) == sorted(
        [(0, slot, rank, rank, 0) for slot in (0, 1) for rank in (1, 2)]
        + [(3, slot, rank, rank - 1, 0) for slot in (0, 1) for rank in (1, 2)]
        + [(4, 0, 1, 5, 3), (4, 0, 2, 0, 5), (4, 1, 1, 5, 0), (4, 1, 2, 0, 3)]
    )


@pytest.mark.parametrize(("n_donors", "limits"), [(12_000, None), (300, "low_limits")])
def test_approximate_search_meets_recall_threshold(spark, request, n_donors, limits):
    if limits:
        request.getfixturevalue(limits)
    queries, donors = np.split(
        np.random.default_rng(4).normal(size=(500 + n_donors, 8)), [500]
    )
    search = NeighbourSearch(as_vectors(spark, donors), 5)
    approx = donors_by_slot(
        search.find(
            as_vectors(spark, queries), "id", ProbeSettings(probes=1, recall=0.95)
        )
    )
    exact = brute_force_knn(queries, donors, 5, per_gap=False)
    assert all(len(set(approx[key])) == 5 for key in exact)
    assert (
        0.9
        <= np.mean([len(set(approx[key]) & set(exact[key])) / 5 for key in exact])
        < 1
    )


def test_searches_only_requested_features_but_uses_all_for_distance(spark, any_limits):
    queries = make_edge_case_points(60, 4)
    donors = make_edge_case_points(400, 5)
    search = NeighbourSearch(as_vectors(spark, donors), 3, per_gap=True)
    actual = donors_by_slot(
        search.find(as_vectors(spark, queries), "id", wanted=["x2", "x4"])
    )
    assert actual == {
        key: ids
        for key, ids in brute_force_knn(queries, donors, 3, per_gap=True).items()
        if key[1] in (2, 4)
    }


def test_approximate_imputation_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    patients = (
        Patients.of(*load_hours_and_sets(spark, data_dir))
        .table.rows.orderBy("id")
        .toArrow()
    )
    ids = patients["id"].to_numpy()
    points = to_matrix(patients["vector"], len(FEATURES))
    is_donor = patients["dataset"].to_numpy() == "train"
    query_indices = np.arange(0, len(ids), 20)
    exact = brute_force_knn(points[query_indices], points[is_donor], 3, per_gap=True)

    approx = (
        approx_nearest_imputation(spark, data_dir)
        .toPandas()
        .set_index(["id", "feature"])
        .donor_ids
    )
    assert len(approx) == np.isnan(points).sum()
    hits = [
        np.isin(approx[ids[query_indices[row]], FEATURES[slot]], ids[is_donor][nearest])
        for (row, slot), nearest in exact.items()
    ]
    assert np.mean(hits) >= 0.9


def test_approximate_minority_neighbours_meet_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact, approx = (
        query(spark, data_dir).toPandas()
        for query in (minority_neighbours, approx_minority_neighbours)
    )
    assert (
        len(approx) == len(exact)
        and not approx.duplicated(["id", "neighbour_id"]).any()
    )
    assert (
        approx.distance <= approx.id.map(exact.groupby("id").distance.max()) + 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize("per_gap", [False, True])
def test_probing_all_lists_matches_exact_search(spark, any_limits, per_gap):
    queries = make_edge_case_points(120, 2)
    donors = make_edge_case_points(400, 3)
    search = NeighbourSearch(as_vectors(spark, donors), 3, per_gap)
    neighbours_df = search.find(
        as_vectors(spark, queries), "id", ProbeSettings(probes=400)
    )
    assert donors_by_slot(neighbours_df) == brute_force_knn(queries, donors, 3, per_gap)


def test_single_probe_finds_donors_for_every_imputable_value(spark):
    queries = make_edge_case_points(150, 6)
    donors = make_edge_case_points(900, 7)
    queries[:, 0], donors[:, 0] = np.nan_to_num(queries[:, 0]), np.arange(900)
    donors[[5, 700], 5] = 1
    search = NeighbourSearch(as_vectors(spark, donors), 3, per_gap=True)

    approx = donors_by_slot(
        search.find(as_vectors(spark, queries), "id", ProbeSettings(probes=1))
    )

    assert sorted(row.id for row in search.inverted_file.blocks.collect()) == list(
        range(900)
    )
    exact = brute_force_knn(queries, donors, 3, per_gap=True)
    assert {key: len(set(ids)) for key, ids in approx.items()} == {
        key: len(ids) for key, ids in exact.items()
    }
    assert not any(
        np.isnan(donors[ids, slot]).any() for (_, slot), ids in approx.items()
    )


def recombine_patients(points: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Generate synthetic patients, sampling each measure's features from a random real one to avoid near-duplicates."""
    rng = np.random.default_rng(seed)
    measures = np.array(
        [
            name.split("__")[0].removeprefix("freq_").removeprefix("5w_sum_")
            for name in FEATURES
        ]
    )
    synthetic = np.empty((n, len(FEATURES)))
    for measure in np.unique(measures):
        synthetic[:, measures == measure] = points[rng.integers(len(points), size=n)][
            :, measures == measure
        ]
    return synthetic


@pytest.fixture(scope="module")
def real_points(spark, data_root) -> np.ndarray:
    patients = Patients.of(
        *load_hours_and_sets(spark, str(data_root / "sf0.1")), datasets=["train"]
    )
    return to_matrix(
        patients.table.rows.orderBy("id").toArrow()["vector"], len(FEATURES)
    )


def test_inverted_file_maintains_recall_with_subquadratic_comparisons(
    spark, real_points
):
    pair_counts = []
    for scale in (1, 10):
        donors = recombine_patients(real_points, 4_500 * scale, 0)
        queries = recombine_patients(real_points, 200 * scale, 1)
        search = NeighbourSearch(as_vectors(spark, donors), 3, per_gap=True)
        query_vectors = as_vectors(spark, queries)

        approx = donors_by_slot(search.find(query_vectors, "id", ProbeSettings()))

        exact = brute_force_knn(queries[:200], donors, 3, per_gap=True)
        assert np.mean([np.isin(approx[key], ids) for key, ids in exact.items()]) >= 0.9
        pair_counts.append(
            search.inverted_file.pairs(
                query_vectors.rows, ProbeSettings.probes, np.ones(len(FEATURES), bool)
            )
        )
    assert pair_counts[1] < 35 * pair_counts[0]


def exact_knn_radii(points: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return the mean squared distance from each selected point to its ``k``-th nearest neighbour, excluding itself."""
    return np.array(
        [np.partition(((points - points[i]) ** 2).mean(axis=1), k)[k] for i in indices]
    )


def test_graph_maintains_recall_with_near_linear_comparisons(spark, real_points):
    pair_counts = []
    for size in (1_500, 15_000):
        points = recombine_patients(real_points, size, 2)
        points = np.where(np.isnan(points), np.nanmean(points, axis=0), points)

        graph = NeighbourGraph.of(
            as_vectors(spark, points).rows.selectExpr("0 AS space", "*"),
            len(FEATURES),
            5,
        )

        neighbours = (
            graph.rows.orderBy("id")
            .select("neighbours.donor", "neighbours.distance")
            .toArrow()
        )
        donors, distances = (
            to_matrix(column, 5)[:400] for column in neighbours.columns
        )
        np.testing.assert_allclose(
            distances, ((points[donors] - points[:400, None]) ** 2).mean(axis=2)
        )
        assert (
            len(neighbours) == size
            and (
                distances <= exact_knn_radii(points, range(400), 5)[:, None] + 1e-9
            ).mean()
            >= 0.9
        )
        pair_counts.append(graph.n_pairs)
    assert pair_counts[1] < 20 * pair_counts[0]


def test_graph_search_handles_multiple_subspaces_and_duplicate_rows(spark):
    points = np.random.default_rng(8).normal(size=(450, 4))
    points[::3] = 0.5
    table = as_vectors(spark, points)
    subspaces = [[0, 1, 2, 3], [1, 3]]
    feature_sets = [[table.features[i] for i in subspace] for subspace in subspaces]

    neighbours = (
        find_nearest_neighbours(table, 5, feature_sets, by_graph=True)
        .toPandas()
        .sort_values(["slot", "id", "neighbour_rank"])
    )
    repartitioned_result = find_nearest_neighbours(
        table.map(lambda df: df.repartition(7)), 5, feature_sets, by_graph=True
    )

    assert sorted(repartitioned_result.collect()) == sorted(
        neighbours.itertuples(index=False)
    )
    assert (
        not neighbours.duplicated(["slot", "id", "neighbour_id"]).any()
        and (neighbours.id != neighbours.neighbour_id).all()
    )
    for subspace, distances in zip(
        subspaces, neighbours.distance.to_numpy().reshape(2, 450, 5)
    ):
        assert (np.diff(distances) >= 0).all()
        assert (
            distances**2 / len(subspace)
            <= exact_knn_radii(points[:, subspace], range(450), 5)[:, None] + 1e-9
        ).mean() >= 0.9


@pytest.mark.parametrize("size", [0, 1, 3])
def test_graph_with_fewer_than_k_points_is_complete(spark, size):
    table = as_vectors(spark, np.eye(3)).map(lambda df: df.limit(size))
    assert find_nearest_neighbours(table, 5, by_graph=True).count() == size * (size - 1)
