"""Test that nearest-neighbour search over many donor blocks adds no shuffle per block searched."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.measuring import count_tasks_by_stage
from tests.test_neighbours import (
    as_vectors,
    make_edge_case_points,
    brute_force_knn,
    donors_by_slot,
    search_in_one_block,
)
from wardline.operators import cell_search
from wardline.operators.inverted_file import ProbeSettings
from wardline.operators.neighbours import NeighbourSearch
from wardline.settings import MAX_BROADCAST_VALUES, SEARCH_BLOCK_ROWS


@pytest.mark.parametrize(
    "probing", [None, ProbeSettings(probes=400)], ids=["cells", "inverted_file"]
)
def test_stage_count_does_not_grow_with_block_count(spark, probing):
    queries = make_edge_case_points(80, 2)
    donors = make_edge_case_points(400, 3)

    def run_search() -> None:
        matches = NeighbourSearch(as_vectors(spark, donors), 3, True).find(
            as_vectors(spark, queries), "id", probing
        )
        assert donors_by_slot(matches) == brute_force_knn(
            queries, donors, 3, per_gap=True
        )

    def count_stages(block_rows: int) -> int:
        conf = {
            MAX_BROADCAST_VALUES.key: 1,
            SEARCH_BLOCK_ROWS.key: block_rows,
            "spark.sql.adaptive.enabled": False,
        }
        return len(count_tasks_by_stage(spark, run_search, conf))

    assert count_stages(20) <= count_stages(1_000)


def test_low_variance_features_still_affect_donor_ranking():
    rng = np.random.default_rng(0)
    points = np.hstack(
        [
            100.0 * rng.integers(2, size=(3_000, 1)).repeat(9, axis=1),
            rng.random((3_000, 6)),
        ]
    )
    points[:, -3:][rng.random((3_000, 3)) < 0.5] = np.nan
    queries, donors = np.split(points, [100])
    assert search_in_one_block(queries, donors, 3, True) == brute_force_knn(
        queries, donors, 3, True
    )


def test_queries_are_partitioned_by_proximity(spark, low_limits, monkeypatch):
    points = as_vectors(spark, np.arange(768.0)[:, None])
    captured = []
    original = cell_search.search_in_tasks
    monkeypatch.setattr(
        cell_search,
        "search_in_tasks",
        lambda df, func: captured.append(df) or original(df, func),
    )
    NeighbourSearch(points, 1).find(points, "id")
    spans_df = (
        captured[0]
        .groupBy(spark_partition_id())
        .agg(expr("max(vector[0]) - min(vector[0]) AS span"))
    )
    assert sum(row.span for row in spans_df.collect()) < 1.5 * 768
