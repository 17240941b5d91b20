"""Connected components of an edge list.

Edge lists and results both have the columns ``item`` and ``component``. A result maps each item to the
smallest item in its component, omitting that smallest item itself, so it is also a valid edge list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wardline.llm.staging import store
from wardline.settings import GROUP_ROWS

LINKS_SCHEMA = "item long, component long"


def connected_components(links: DataFrame) -> DataFrame:
    """Find components by repeatedly hooking each item to its smallest neighbour and contracting the resulting trees.

    Every two rounds at least halve the number of linked items. Each step is a partial aggregate or a join of
    materialized tables, which adaptive query execution splits, so no single task has to process a huge
    component. Once the graph has at most ``GROUP_ROWS`` edges, it is solved in memory.
    """
    endpoints = ("item", "component")
    oriented = links.select(
        greatest(*endpoints).alias("item"), least(*endpoints).alias("component")
    )
    edges = store(oriented.where("item != component").distinct())
    if edges.count() <= GROUP_ROWS.of(links.sparkSession):
        return store(edges.coalesce(1).mapInArrow(_contract_partition, LINKS_SCHEMA))
    roots = _find_roots(
        store(edges.groupBy("item").agg(F.min("component").alias("component")))
    )
    return merge_components(
        roots,
        connected_components(
            relabel(relabel(edges, "item", roots), "component", roots)
        ),
    )


def merge_components(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Compose two component mappings. Items in ``outer`` must be component roots of ``inner`` or absent from it."""
    return store(relabel(inner, "component", outer).unionByName(outer))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the items in ``column`` with their component ids."""
    mapping = components.select(
        col("item").alias(column), col("component").alias("_component")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, coalesce("_component", column)
    )
    return relabelled.select(*df.columns)


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Compute the connected components of an in-memory edge list."""
    items, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(items))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = items[parent] != items
    return pa.record_batch(
        {"item": items[is_non_root], "component": items[parent[is_non_root]]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.concat_batches(buffered_batches)
        yield local_connected_components(
            edges["item"].to_numpy(), edges["component"].to_numpy()
        )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping: replace parents with grandparents until every item points to a root."""
    while (
        not parents.select(col("component").alias("item"))
        .distinct()
        .join(parents, "item")
        .isEmpty()
    ):
        parents = store(relabel(parents, "component", parents))
    return parents
