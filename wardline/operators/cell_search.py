"""Exact nearest-neighbour search for donor sets too large to broadcast.

Donors are partitioned into feature-space cells, and large cells are split into blocks. A query first
searches its nearest cell to tighten its search radii. It then searches only cells that could hold a match
within the radius of one of its slots; see ``block_search``. Queries are range-partitioned by cell,
so queries in the same task mostly read the same blocks.

Multiple feature spaces are searched in the same Spark jobs. Each ``space`` has its own cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, xxhash64

from wardline.functions.arrays import to_matrix
from wardline.functions.cells import KDTree, choose_initial_cells, distance_lower_bounds
from wardline.functions.columns import extend_schema
from wardline.functions.nearest import TopKNeighbours, initial_search_radius
from wardline.operators.block_search import (
    Runner,
    StoredBlocks,
    limit_duplicate_donors,
    search_in_tasks,
)
from wardline.settings import SEARCH_BLOCK_ROWS, compute_task_count
from wardline.sources.workspace import materialize

# Cells are fitted on a sample of at most this many donors, which bounds the number of cells.
_LAYOUT_SAMPLE = 65_536
# A few hundred samples estimate a cell's size to within a few per cent, so no more are collected.
_LEAST_SAMPLES_PER_CELL = 16
_MOST_SAMPLES_PER_CELL = 512

# Each block is subdivided into inner cells once, and every task that reads it reuses them.
_INNER_CELL_ROWS = 1_536


@dataclass(frozen=True)
class _CellLayout:
    """Per-cell metadata: feature space, bounding box, donor count and block range."""

    space: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray

    def search(
        self, queries: pa.RecordBatch, blocks: StoredBlocks, gaps: np.ndarray | None
    ) -> TopKNeighbours:
        """Find the nearest donors for a batch of queries, each within its own feature space."""
        vectors = to_matrix(queries["vector"], blocks.width)
        spaces = queries["space"].to_numpy()
        top_k = TopKNeighbours(initial_search_radius(vectors, gaps), blocks.k)

        def scan_cell(cell: int, query_idx: np.ndarray) -> None:
            for block_id in self.first_block[cell] + np.arange(self.n_blocks[cell]):
                if len(query_idx) and (
                    block := blocks.read(block_id, gaps is not None)
                ):
                    block.improve(vectors, query_idx, top_k)

        for space in np.unique(spaces):
            row_idx = np.flatnonzero(spaces == space)
            cells = np.flatnonzero(self.space == space)
            boxes = list(zip(self.low[cells], self.high[cells]))
            initial_cells = cells[
                choose_initial_cells(vectors[row_idx], boxes, self.sizes[cells])
            ]
            for cell in cells:
                scan_cell(cell, row_idx[initial_cells == cell])
            max_radius = top_k.radius[row_idx].max(axis=1)
            for cell, min_dist in zip(
                cells, distance_lower_bounds(vectors[row_idx], boxes)
            ):
                has_donors = True if gaps is None else ~np.isnan(self.high[cell])
                in_range = np.flatnonzero(
                    (min_dist <= max_radius) & (initial_cells != cell)
                )
                scan_cell(
                    cell,
                    row_idx[
                        in_range[
                            (
                                (
                                    min_dist[in_range, None]
                                    <= top_k.radius[row_idx[in_range]]
                                )
                                & has_donors
                            ).any(axis=1)
                        ]
                    ],
                )
        return top_k


def search_by_cells(
    queries: DataFrame,
    donors: DataFrame,
    width: int,
    k: int,
    gaps: np.ndarray | None,
    n_query_partitions: int,
    run: Runner | None = None,
) -> DataFrame:
    """Return ``NeighbourSearch`` results for ``(key, space, vector)`` queries against ``(id, space, vector)`` donors.

    Vectors have ``width`` elements, and keys are unique across spaces. See ``initial_search_radius`` for ``gaps``.
    Pass ``run`` to replace the default ``search_in_tasks`` and produce a different output.
    """
    spark = queries.sparkSession
    cell = _fit_cells(donors, width, SEARCH_BLOCK_ROWS.of(spark))
    blocks_df, layout = _partition_donors(
        limit_duplicate_donors(donors, k, ["space"]).withColumn("cell", cell), width
    )
    broadcast_layout = spark.sparkContext.broadcast(vars(layout))

    def subdivide_block(block: pa.Table) -> pa.Table:
        points = to_matrix(block["vector"], width)
        return block.append_column(
            "cell", pa.array(KDTree.fit(points, _INNER_CELL_ROWS).locate(points))
        )

    n_partitions = compute_task_count(
        spark, int(layout.sizes.sum()), _INNER_CELL_ROWS, SEARCH_BLOCK_ROWS.of(spark)
    )
    by_block = blocks_df.repartitionById(n_partitions, col("block")).groupBy("block")
    blocks = StoredBlocks.write(
        by_block.applyInArrow(subdivide_block, extend_schema(blocks_df, "cell int")),
        width,
        k,
    )
    partitioned_df = queries.withColumn("cell", cell).repartitionByRange(
        n_query_partitions, "space", "cell", xxhash64("key")
    )
    return (run or search_in_tasks)(
        partitioned_df,
        lambda batch: _CellLayout(**broadcast_layout.value).search(batch, blocks, gaps),
    )


def _partition_donors(donors: DataFrame, width: int) -> tuple[DataFrame, _CellLayout]:
    """Assign each donor to a ``block`` and return the donors together with the cell layout."""
    spark = donors.sparkSession
    block_rows = SEARCH_BLOCK_ROWS.of(spark)
    materialized_df = materialize(donors)

    def agg_per_feature(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(x=f'get(vector, {i})') for i in range(width))})"
        )

    bounds = {
        "low": agg_per_feature("if(count({x}) = count(*), min({x}), NULL)"),
        "high": agg_per_feature("max({x})"),
    }
    bound_columns = [column.alias(name) for name, column in bounds.items()]
    cells = (
        materialized_df.groupBy("space", "cell")
        .agg(count("*").alias("size"), *bound_columns)
        .toArrow()
    )
    cells = cells.sort_by([("space", "ascending"), ("cell", "ascending")])
    sizes = cells["size"].to_numpy()
    n_blocks = np.ceil(sizes / block_rows).astype(np.int64)
    first_block = np.cumsum(n_blocks) - n_blocks
    low, high = (to_matrix(cells[name], width) for name in bounds)
    layout = _CellLayout(
        cells["space"].to_numpy(), low, high, sizes, first_block, n_blocks
    )

    ranges = pa.table(
        {
            "space": cells["space"],
            "cell": cells["cell"],
            "start": first_block,
            "n_blocks": n_blocks,
        }
    )
    block_expr = "int(start + pmod(xxhash64(id), n_blocks)) AS block"
    joined_df = materialized_df.join(
        broadcast(spark.createDataFrame(ranges)), ["space", "cell"]
    )
    return joined_df.selectExpr("id", "vector", block_expr), layout


def _fit_cells(donors: DataFrame, width: int, max_cell_rows: int) -> Column:
    """Fit a k-d tree per ``space`` and return each ``vector``'s cell. Cells hold up to about ``max_cell_rows`` donors."""
    fraction = min(
        1.0, _LAYOUT_SAMPLE / donors.count(), _MOST_SAMPLES_PER_CELL / max_cell_rows
    )
    sample = donors.sample(fraction, seed=0).select("space", "vector").toArrow()
    sample_spaces = sample["space"].to_numpy()
    points = to_matrix(sample["vector"], width)
    samples_per_cell = max(_LEAST_SAMPLES_PER_CELL, int(max_cell_rows * fraction))
    trees = {
        space: KDTree.fit(points[sample_spaces == space], samples_per_cell)
        for space in np.unique(sample_spaces)
    }

    @arrow_udf("int")
    def assign_cells_udf(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(spaces), np.int32)
        values = to_matrix(vectors, width)
        for space, tree in trees.items():
            mask = spaces.to_numpy() == space
            cells[mask] = tree.locate(values[mask])
        return pa.array(cells)

    return assign_cells_udf("space", "vector")
