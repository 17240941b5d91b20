"""Test that k-d tree cells are fitted on a small sample of the donor table."""

from wardline.functions.cells import KDTree
from wardline.operators import cell_search


def test_few_large_cells_are_fitted_on_small_sample(spark, monkeypatch):
    sample_sizes, original_fit = [], KDTree.fit
    monkeypatch.setattr(
        KDTree,
        "fit",
        lambda points, n_rows: sample_sizes.append(len(points))
        or original_fit(points, n_rows),
    )
    donors_df = spark.range(100_000, numPartitions=2).selectExpr(
        "0 AS space", "array(double(id)) AS vector"
    )

    cell_sizes = [
        size
        for _, size in donors_df.groupBy(cell_search._fit_cells(donors_df, 1, 32_768))
        .count()
        .collect()
    ]

    assert sum(sample_sizes) < 2_000
    assert (
        len(cell_sizes) == 4
        and sum(cell_sizes) == 100_000
        and max(cell_sizes) <= 32_768
    )
