"""Cluster candidate groups into components of similar shingle sets without materializing a row per pair.

Sets are compared in *tiles*: subsets of a group that fit in one task, where all pairs are compared
exactly. Each tile emits only the links needed to span its connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardline.llm.batches import flatten_values, lengths_to_run_ids, run_start_mask
from wardline.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    merge_components,
    relabel,
    local_connected_components,
)
from wardline.llm.key_filter import filter_possible_matches
from wardline.llm.prefix_filter import find_candidate_links
from wardline.llm.shingles import ShingleSets
from wardline.llm.staging import map_groups, map_text, store
from wardline.settings import IntSetting

# Target number of shingles per block of a large group. A tile consists of one or two blocks.
BLOCK_SHINGLES = IntSetting("spark.wardline.llm.blockShingles", 1 << 20)

# Overhead added to each set's size, which limits a block to about 500 sets.
_SET_OVERHEAD = 2_048
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Minimum Jaccard similarity between word shingle sets for two texts to be linked."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive"
            )


def find_similarity_components(
    items: DataFrame,
    generate_candidates: Callable[[DataFrame], DataFrame],
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Return the connected components of similar items in a materialized table containing ``item, sum_a, sum_b``.

    Items with the same two sums have identical sets and are represented by the smallest item.
    ``generate_candidates`` maps the representatives' rows to ``group, item`` candidate groups, each
    identified by its smallest member. ``load_texts`` adds ``text`` to a table of items. Every link
    within a group is found.
    """
    fingerprint_cols = ["sum_a", "sum_b"]
    representatives = items.groupBy(*fingerprint_cols).agg(
        F.min("item").alias("component"), count("*").alias("copies")
    )
    # Both sides of these joins are materialized, so adaptive query execution (AQE) can split a skewed group.
    matched = items.join(store(representatives.where("copies > 1")), fingerprint_cols)
    duplicates = store(matched.where("item != component").select("item", "component"))

    groups = store(
        _merge_overlapping(
            store(
                generate_candidates(
                    items.join(duplicates, "item", "left_anti")
                ).distinct()
            )
        )
    )
    shingles = map_text(
        lambda texts: ShingleSets.of(texts, similarity.shingle_words).to_arrow(),
        "array<long>",
    )
    sets = load_texts(groups.select("item").distinct()).select(
        "item", shingles.alias("shingles")
    )
    sets = store(sets.withColumn("size", size("shingles")))
    return merge_components(duplicates, _link_groups(groups, sets, similarity.percent))


def _merge_overlapping(groups: DataFrame) -> DataFrame:
    """Merge each group into the lowest-id group that contains its smallest member.

    A near-duplicate cluster produces many candidate groups that differ by a few members. One merge
    pass consolidates them, whereas a transitive closure could chain unrelated clusters together.
    """
    group_mapping = (
        groups.groupBy("item")
        .agg(F.min("group").alias("component"))
        .where("item != component")
    )
    return relabel(groups, "group", store(group_mapping)).distinct()


def _link_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets within each candidate group and return the connected components.

    A small group is one tile. A large group is hash-partitioned into blocks twice, which links most of a
    cluster. Remaining cross-component candidates are pruned by the prefix filter and then compared.
    """
    weights = (
        groups.join(sets.select("item", "size"), "item")
        .groupBy("group")
        .agg(_total_set_weight().alias("weight"))
    )
    large_groups = store(
        weights.select("group", _blocks(col("weight"), groups).alias("blocks")).where(
            "blocks > 1"
        )
    )

    block_ids = [
        xxhash64("group", lit(salt), pmod(xxhash64("item", lit(salt)), "blocks"))
        for salt in (1, 2)
    ]
    tile_ids = when(isnull("blocks"), array(xxhash64("group"))).otherwise(
        array(*block_ids)
    )
    tiled = groups.join(large_groups, "group", "left").select(
        "item", explode(tile_ids).alias("tile")
    )
    components = connected_components(
        _compare(tiled.withColumn("label", col("item")), sets, percent)
    )
    if large_groups.isEmpty():
        return components

    labelled = store(
        relabel(
            groups.join(large_groups, "group").withColumn("label", col("item")),
            "label",
            components,
        )
    )
    split_groups = (
        labelled.groupBy("group")
        .agg(expr("min(label) < max(label) AS is_divided"))
        .where("is_divided")
    )
    if (split_groups := store(split_groups)).isEmpty():
        return components
    labelled = labelled.join(split_groups, "group", "left_semi")
    candidates = store(
        find_candidate_links(
            store(
                labelled.join(filter_possible_matches(sets, labelled, "item"), "item")
            ),
            percent,
        )
    )
    if candidates.isEmpty():
        return components
    merged = (
        _merge_overlapping(candidates)
        .groupBy("group", "item", "label", "size")
        .agg(F.max("leads").alias("leads"))
    )
    remaining_links = _compare(
        _remaining_tiles(store(merged)),
        filter_possible_matches(sets, candidates, "item"),
        percent,
    )
    return merge_components(components, connected_components(remaining_links))


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each group's non-core members with all of its members.

    The core is the heaviest component, or the members with ``leads`` false if their total weight is greater.
    Pairs within the core need no comparison, so the cost scales with the number of non-core members.
    """
    non_leader_weight = F.sum(
        when(~col("leads"), col("size") + _SET_OVERHEAD).otherwise(0)
    )
    label_weights = members.groupBy("group", "label").agg(
        _total_set_weight().alias("weight"), non_leader_weight.alias("led")
    )
    core_weight = greatest(F.max("weight"), F.sum("led"))
    layouts = label_weights.groupBy("group").agg(
        when(
            F.max("weight") == core_weight, F.max(struct("weight", "label"))["label"]
        ).alias("main"),
        _blocks(core_weight, members).alias("inner"),
        _blocks(F.sum("weight") - core_weight, members).alias("outer"),
    )
    # Outer (non-core) blocks are numbered from 0; inner (core) blocks have negative ids.
    is_core = coalesce(col("label") == col("main"), ~col("leads"))
    block_id = when(is_core, -1 - pmod(xxhash64("item"), "inner")).otherwise(
        pmod(xxhash64("item"), "outer")
    )
    partner_blocks = sequence(
        when(is_core, 0).otherwise(-col("inner")), col("outer") - 1
    )
    with_layout = members.join(store(layouts.where("outer > 0")), "group")
    block_pairs = with_layout.select(
        "group",
        "item",
        "label",
        block_id.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_id = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return block_pairs.select("item", "label", tile_id.alias("tile"))


def _total_set_weight() -> Column:
    return F.sum(col("size") + _SET_OVERHEAD)


def _blocks(weight: Column, rows: DataFrame) -> Column:
    return ceil(weight / BLOCK_SHINGLES.of(rows.sparkSession))


def _compare(tiled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return links between the labels of similar items, given rows of ``item, label, tile``."""

    def find_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels, (shingles, offsets) = batch["label"].to_numpy(), flatten_values(
            batch["shingles"]
        )
        links = []
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
        ):
            sizes = np.diff(offsets[start : stop + 1])
            intersections = _intersection_sizes(
                shingles[offsets[start] : offsets[stop]], sizes
            )
            is_similar = 100 * intersections >= percent * (
                sizes[:, None] + sizes - intersections
            )
            links.append(labels[start + np.argwhere(np.triu(is_similar, 1))])
        return local_connected_components(*np.concatenate(links).T)

    return map_groups(
        tiled.join(sets, "item").select("tile", "label", "shingles"),
        "tile",
        find_links,
        LINKS_SCHEMA,
        512,
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = lengths_to_run_ids(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = np.count_nonzero(is_run_start[is_shared])
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    for chunk_start in range(0, n_columns, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - chunk_start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - chunk_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
