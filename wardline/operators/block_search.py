"""Nearest-neighbour search over persisted donor blocks, for tables of any size.

Donors are shuffled into blocks and written once. Queries stay in their partitions; each task reads only the
blocks it needs, one at a time, and maintains a running top-k of donors. Scanning a block requires no shuffle
or write, regardless of how many blocks a query needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, xxhash64

from wardline.functions.arrays import to_matrix
from wardline.functions.columns import extend_schema
from wardline.functions.nearest import MATCH_FIELDS, DonorBlock, TopKNeighbours
from wardline.sources import filesystem
from wardline.sources.workspace import new_scratch_path

# A query uses several times as much memory as a donor because it tracks the top-k donors for every slot.
_MAX_BUFFERED_QUERIES = 25_000

Search = Callable[[pa.RecordBatch], TopKNeighbours]
# Applies a search to a DataFrame of queries and converts the matches to output rows.
Runner = Callable[[DataFrame, Search], DataFrame]


@dataclass(frozen=True)
class StoredBlocks:
    """A Parquet dataset of ``id, vector, cell`` in shared scratch storage, partitioned by ``block``."""

    path: str
    width: int
    k: int

    @classmethod
    def write(cls, blocks_df: DataFrame, width: int, k: int) -> StoredBlocks:
        spark = blocks_df.sparkSession
        path = filesystem.qualify_path(spark, new_scratch_path(spark, "donors"))
        blocks_df.write.partitionBy("block").parquet(path)
        return cls(path, width, k)

    def read(self, block_id: int, per_feature: bool) -> DonorBlock | None:
        """Read one block on an executor, or return None if it has no donors."""
        partition_path = f"{self.path}/block={block_id}"
        if not filesystem.arrow_names(partition_path):
            return None
        fs, resolved_path = filesystem.resolve_arrow_path(partition_path)
        table = pq.read_table(
            resolved_path, filesystem=fs, partitioning=None, use_threads=False
        )
        points = to_matrix(table["vector"], self.width)
        return DonorBlock(
            table["id"].to_numpy(),
            points,
            self.k,
            per_feature,
            table["cell"].to_numpy(),
        )


def search_in_tasks(queries: DataFrame, search: Search) -> DataFrame:
    """Run ``search`` on bounded batches of queries and return the ``neighbours`` per ``key`` and ``slot``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search(batch).as_rows(batch["key"]) for batch in _coalesce_batches(batches)
        )

    return queries.mapInArrow(
        search_partition, extend_schema(queries.select("key"), MATCH_FIELDS)
    )


def fill_in_tasks(
    queries: DataFrame,
    search: Search,
    defaults: Sequence[float | None],
    gaps: np.ndarray,
) -> DataFrame:
    """Return each query's ``key``, ``carried`` and an imputed ``vector`` of the features in the ``gaps`` mask.

    Nulls are imputed with the donor mean, falling back to the feature's default. Matches stay local to the task.
    """
    width, slots = len(defaults), np.flatnonzero(gaps)

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            indices = (np.arange(len(batch))[:, None] * width + slots).ravel()
            inputs = batch["vector"].flatten()
            fallbacks = pa.array(defaults, pa.float64())
            values = pc.coalesce(
                inputs.take(indices),
                search(batch).mean_values(slots),
                fallbacks.take(indices % width),
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * len(slots), values
            )
            yield batch.select(["key", "carried"]).append_column("vector", vectors)

    return queries.mapInArrow(
        impute_partition,
        extend_schema(queries.select("key", "carried"), "vector array<double>"),
    )


def limit_duplicate_donors(
    donors: DataFrame, k: int, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``k`` lowest ids among identical donors. Ties break by lowest id, so the rest can never be selected."""
    # Sorting by the hash first avoids most full vector comparisons.
    hashed_df = donors.withColumn("_hash", xxhash64("vector"))
    duplicate_rank = row_number().over(
        Window.partitionBy("_hash", *group_columns, "vector").orderBy("id")
    )
    return (
        hashed_df.withColumn("copy_no", duplicate_rank)
        .where(f"copy_no <= {k}")
        .drop("copy_no", "_hash")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_QUERIES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
