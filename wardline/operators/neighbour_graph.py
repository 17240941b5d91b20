"""Builds an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely a neighbour. The graph is initialized from small random groups. Each
iteration runs a local join over every point's neighbours and up to as many reverse neighbours, and each
point keeps its nearest candidates. An iteration therefore compares a bounded number of pairs per point,
and tasks emit only the improvements. The number of iterations grows logarithmically with the table size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from wardline.functions.arrays import to_matrix
from wardline.functions.draws import pick, uniform
from wardline.functions.nearest import exact_distances
from wardline.settings import compute_task_count
from wardline.sources.workspace import write_and_read

# Number of neighbours kept beyond the requested k, since they help discover the true nearest ones.
_EXTRA_NEIGHBOURS = 9
_INITIAL_GROUP_SIZE = 96
# Stop once an iteration updates no more than this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.02

_POINTS_PER_TASK = (200, 20_000)
_MEMBERS_PER_BATCH = 8_192

_POINT_KEYS = ["space", "id"]
_CANDIDATE_SCHEMA = (
    "space int, id bigint, neighbours array<struct<distance: double, donor: bigint>>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """``rows`` holds each point's ``neighbours`` as ``(distance, donor)``, nearest first, with exact distances.

    ``n_pairs`` counts the pairs compared while building the graph. Re-executed tasks are counted again.
    """

    rows: DataFrame
    n_sweeps: int
    n_pairs: int

    @classmethod
    def of(
        cls, points_df: DataFrame, width: int, k: int, seed: int = 0
    ) -> NeighbourGraph:
        """Build a separate graph per space from rows of ``space, id, vector``. All spaces must have the same ids.

        Distances are as in ``NeighbourSearch``, but a feature must be null for all points in a space or for none.
        """
        spark = points_df.sparkSession
        points_df = write_and_read(points_df)
        max_neighbours = k + _EXTRA_NEIGHBOURS
        n_rows, n_points = points_df.selectExpr(
            "count(*)", "count_if(space = 0)"
        ).first()
        local_join = _LocalJoin(
            width,
            max_neighbours,
            compute_task_count(spark, n_rows, *_POINTS_PER_TASK),
            spark.sparkContext.accumulator(0),
        )

        # Two independent random groupings overlap, so every point is reachable from every other.
        n_groups = max(1, n_points // _INITIAL_GROUP_SIZE)
        group_ids = [
            index * n_groups + pick(n_groups, seed, f"deal {index}", "id")
            for index in range(min(n_groups, 2))
        ]
        assigned_df = points_df.select("*", explode(array(*group_ids)).alias("host"))
        graph_df = _merge(
            local_join.hold(
                assigned_df.selectExpr("*", "true AS is_new", "double('inf') AS radius")
            ),
            None,
            max_neighbours,
        )

        n_iterations = 0
        while (
            n_groups > 1
            and graph_df.agg(F.sum(size("fresh"))).first()[0]
            > _CONVERGENCE_THRESHOLD * max_neighbours * n_rows
        ):
            radii_df = graph_df.selectExpr(
                *_POINT_KEYS,
                f"nvl(get(neighbours, {max_neighbours - 1}).distance, double('inf')) AS radius",
            )
            candidates_df = _sample_candidates(
                graph_df, max_neighbours, f"sweep {n_iterations}", seed
            ).join(points_df.join(radii_df, _POINT_KEYS), _POINT_KEYS)
            graph_df = _merge(local_join.hold(candidates_df), graph_df, max_neighbours)
            n_iterations = n_iterations + 1
        nearest_df = graph_df.select(
            *_POINT_KEYS, F.slice("neighbours", 1, k).alias("neighbours")
        )
        return cls(nearest_df, n_iterations, local_join.n_pairs.value)


def _sample_candidates(
    graph_df: DataFrame, max_reverse: int, salt: str, seed: int
) -> DataFrame:
    """Return each ``host``'s candidates: its neighbours and up to ``max_reverse`` randomly sampled reverse neighbours."""
    edges_df = graph_df.selectExpr(
        *_POINT_KEYS, "fresh", "explode(neighbours.donor) AS donor"
    )
    edges_df = edges_df.withColumn("is_new", array_contains("fresh", col("donor")))
    random_rank = row_number().over(
        Window.partitionBy("space", "donor").orderBy(uniform(seed, salt, "id", "donor"))
    )
    reverse_edges_df = (
        edges_df.withColumn("turn", random_rank)
        .where(f"turn <= {max_reverse}")
        .select("space", "donor", "id", "is_new")
    )
    return edges_df.selectExpr("space", "id AS host", "donor AS id", "is_new").union(
        reverse_edges_df
    )


def _merge(
    updates_df: DataFrame, graph_df: DataFrame | None, max_neighbours: int
) -> DataFrame:
    """Merge updates into the graph, keeping each point's nearest neighbours. ``fresh`` lists the newly added ones."""
    combined_df = updates_df.withColumn("before", lit(None).cast("array<bigint>"))
    if graph_df is not None:
        combined_df = combined_df.union(
            graph_df.select(*_POINT_KEYS, "neighbours", "neighbours.donor")
        )
    nearest = F.slice(
        array_distinct(sort_array(flatten(collect_list("neighbours")))),
        1,
        max_neighbours,
    )
    merged_df = combined_df.groupBy(*_POINT_KEYS).agg(
        nearest.alias("neighbours"), flatten(collect_list("before")).alias("before")
    )
    return write_and_read(
        merged_df.selectExpr(
            *_POINT_KEYS,
            "neighbours",
            "array_except(neighbours.donor, before) AS fresh",
        )
    )


@dataclass(frozen=True)
class _LocalJoin:
    """Compares all pairs in each ``host``'s small candidate group, skipping pairs where neither candidate is new."""

    width: int
    kept: int
    tasks: int
    n_pairs: Accumulator

    def hold(self, candidates_df: DataFrame) -> DataFrame:
        """Run the local join and return the neighbours found within each point's ``radius``."""
        members = sort_array(
            collect_list(struct("id", "is_new", "radius", "vector"))
        ).alias("guests")
        groups_df = (
            candidates_df.repartition(self.tasks, "space", "host")
            .groupBy("space", "host")
            .agg(members)
        )
        return groups_df.where("array_contains(guests.is_new, true)").mapInArrow(
            self._propose, _CANDIDATE_SCHEMA
        )

    def _propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = 1 + _MEMBERS_PER_BATCH // int(
                batch["guests"].value_lengths().to_numpy().max()
            )
            yield from (
                self._gains(batch[start : start + chunk_size])
                for start in range(0, len(batch), chunk_size)
            )

    def _gains(self, groups: pa.RecordBatch) -> pa.RecordBatch:
        *columns, vectors = groups["guests"].flatten().flatten()
        ids, is_new, radius = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        points = to_matrix(vectors, self.width)
        sizes = groups["guests"].value_lengths().to_numpy()
        src, dst = self._likely_pairs(points, ids, is_new, radius, sizes)

        # A pair can occur in several groups. Deduplicate it and compute its distance directly, so the value is consistent.
        spaces = groups["space"].to_numpy().repeat(sizes)
        _, first_index = np.unique(
            np.stack([spaces[src], ids[src], ids[dst]]), axis=1, return_index=True
        )
        src, dst, distance = (
            src[first_index],
            dst[first_index],
            exact_distances(points, src[first_index], points, dst[first_index]),
        )
        src, dst, distance = (
            values[distance < radius[src]] for values in (src, dst, distance)
        )
        _, starts = np.unique(
            np.stack([spaces[src], ids[src]]), axis=1, return_index=True
        )
        matches = pa.StructArray.from_arrays(
            [distance, ids[dst]], ["distance", "donor"]
        )
        neighbours = pa.ListArray.from_arrays(
            np.append(starts, len(src)).astype(np.int32), matches
        )
        return pa.record_batch(
            {
                "space": spaces[src[starts]],
                "id": ids[src[starts]],
                "neighbours": neighbours,
            }
        )

    def _likely_pairs(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        is_new: np.ndarray,
        radius: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each candidate's nearest group members within its radius, using one matrix product per group."""
        positions = np.arange(sizes.max())
        is_valid = positions < sizes[:, None]
        rows = (np.cumsum(sizes) - sizes)[:, None] + positions * is_valid
        centred = np.nan_to_num(points[rows] - points[rows[:, :1]])
        gram = centred @ centred.transpose(0, 2, 1)
        sq_norms = np.diagonal(gram, axis1=1, axis2=2)
        sq_distances = sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * gram

        pair_mask = (
            is_valid[:, :, None]
            & is_valid[:, None, :]
            & (ids[rows][:, :, None] != ids[rows][:, None, :])
        )
        pair_mask &= is_new[rows][:, :, None] | is_new[rows][:, None, :]
        self.n_pairs.add(int(pair_mask.sum()) // 2)
        max_sq_distance = (radius * np.maximum((~np.isnan(points)).sum(axis=1), 1))[
            rows
        ]
        sq_distances[~pair_mask | (sq_distances > max_sq_distance[:, :, None])] = np.inf
        nearest = np.argsort(sq_distances, axis=2, kind="stable")[:, :, : self.kept]
        group, position, rank = np.nonzero(
            np.take_along_axis(sq_distances, nearest, axis=2) < np.inf
        )
        return rows[group, position], rows[group, nearest[group, position, rank]]
