"""Exact search for near-duplicate embeddings by dual-tree traversal of a cover tree; see ``cover_tree``.

The upper levels of the tree are a DataFrame. At each level, nodes with too many vectors for one task are split,
and candidate node pairs are joined with their children, then pruned or *settled* (accepted in bulk) by their
covering radii. A huge group of duplicates is therefore settled as one pair. Each remaining node is a *block* with
its own in-memory tree, and tasks traverse the trees of the candidate pairs. Vector pairs are never materialized.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality. When they are spread evenly
over many dimensions, little is pruned, and the cost approaches an all-pairs comparison of the blocks.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from wardline.functions.arrays import to_list_array, to_matrix
from wardline.functions.columns import extend_schema
from wardline.functions.draws import uniform
from wardline.llm import cover_tree
from wardline.llm.batches import mix
from wardline.llm.components import connected_components, relabel
from wardline.llm.cover_tree import (
    MIN_RADIUS,
    ROUNDING_TOLERANCE,
    CoverTree,
    DualTraversal,
)
from wardline.llm.embeddings import all_finite, deduplicate_by_vec_id
from wardline.llm.staging import store
from wardline.settings import IntSetting, get_shuffle_partitions

# Maximum number of vectors per block. A task holds two groups of about four blocks each.
BLOCK_VECTORS = IntSetting("spark.wardline.llm.blockVectors", 8_192)

# Approximate sample size for choosing a node's children. It affects performance, but never the result.
_SAMPLE_SIZE = 1_024
_MAX_CHILDREN = 64
_BLOCKS_PER_GROUP = 4

_NET_SCHEMA = "node long, size long, branches long, centre_no int, centre array<double>, cover double"


def mark_near_duplicate_embeddings(
    embeddings: DataFrame, least_cosine: float = 0.9
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id`` in a table with an ``embedding`` column.

    Two vectors are linked if and only if their cosine similarity, in double precision, is at least ``least_cosine``.
    ``n_links`` counts a vector's direct links, including exact duplicates. ``component_id`` is the smallest id in
    its connected component, and the vector with that id is kept.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links. Vectors may have
    any length, but only link to vectors of the same length. Null and duplicate ids are handled as in
    ``deduplicate_by_vec_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= least_cosine <= 1:
        raise ValueError("least_cosine must lie between -1 and 1")
    vectors = deduplicate_by_vec_id(embeddings)
    valid_vectors = vectors.where(
        all_finite("embedding")
        & expr("array_min(embedding) < 0 OR array_max(embedding) > 0")
    )
    links = _link_similar_vectors(
        valid_vectors.selectExpr("vec_id AS item", "embedding AS vector"), least_cosine
    )

    link_counts = links.groupBy(col("item").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    with_counts = (
        vectors.select("vec_id")
        .join(link_counts, "vec_id", "left")
        .fillna({"n_links": 0})
    )
    labelled = relabel(
        with_counts.withColumn("component_id", col("vec_id")),
        "component_id",
        connected_components(links),
    )
    return labelled.withColumn("kept", col("vec_id") == col("component_id"))


def drop_near_duplicate_embeddings(
    embeddings: DataFrame, least_cosine: float = 0.9
) -> DataFrame:
    """Return the rows, with all their columns, whose ids ``mark_near_duplicate_embeddings`` marks as kept."""
    kept_ids = (
        mark_near_duplicate_embeddings(embeddings, least_cosine)
        .where("kept")
        .select("vec_id")
    )
    return (
        embeddings.select("vec_id", struct("*").alias("row"))
        .join(kept_ids, "vec_id", "left_semi")
        .select("row.*")
    )


def _link_similar_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Materialize ``item, n_links, component`` rows, each with a partial link count and an item in the same component.

    A node has a ``centre``, ``radius``, ``size`` and ``first`` item. Its ``credit`` is the number of links each of
    its vectors gets from settled pairs, and all of those vectors are then connected to the item ``hub``.
    """
    members = store(vectors.withColumn("node", F.size("vector").cast("long")))
    roots = members.groupBy("node").agg(
        count("*").alias("size"), F.min("item").alias("first")
    )
    initial_link_columns = ("0L AS credit", "bigint(NULL) AS hub")
    nodes = store(
        roots.selectExpr(
            "*",
            "array_repeat(0D, int(node)) AS centre",
            "2D AS radius",
            *initial_link_columns,
        )
    )
    pairs = nodes.selectExpr("node AS one", "node AS other")

    blocks, settled_edges = [], []
    is_large = col("size") > BLOCK_VECTORS.of(vectors.sparkSession)
    while not (large_nodes := nodes.where(is_large)).isEmpty():
        blocks.append(members.join(large_nodes, "node", "left_anti"))
        members, children = _split_large_nodes(members, large_nodes)
        next_level = store(
            children.unionByName(
                nodes.where(~is_large).withColumn("parent", col("node"))
            )
        )
        child_pairs = store(
            _expand_node_pairs(
                pairs, next_level, cover_tree.cosine_to_distance(least_cosine)
            )
        )
        pairs = child_pairs.where("NOT is_settled").select("one", "other")
        settled_pairs = child_pairs.where("is_settled")
        nodes = store(
            _add_settled_link_counts(next_level.drop("parent"), settled_pairs)
        )
        settled_edges.append(
            settled_pairs.selectExpr(
                "firsts[0] AS item", "0L AS n_links", "firsts[1] AS component"
            )
        )

    members = reduce(DataFrame.unionByName, blocks, members)
    hub_links = (
        members.select("item", "node")
        .join(nodes.where("credit > 0"), "node")
        .select("item", "credit", "hub")
    )
    return store(
        reduce(
            DataFrame.union,
            [_traverse_blocks(members, pairs, least_cosine), hub_links, *settled_edges],
        )
    )


def _split_large_nodes(
    members: DataFrame, large_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the large nodes' members, reassigned to child nodes, and those children with their ``parent``."""
    spark = members.sparkSession
    block_size = BLOCK_VECTORS.of(members.sparkSession)
    with_stats = members.join(
        large_nodes.select("node", "size", "radius", "first"), "node"
    )
    is_sampled = (uniform(0, "net", "item", "node") * col("size") < _SAMPLE_SIZE) | (
        col("item") == col("first")
    )
    samples = with_stats.where(is_sampled).groupBy("node")
    nets = store(
        samples.applyInArrow(
            lambda sample: _choose_net(sample, block_size), _NET_SCHEMA
        )
    )

    # Salt each node's members to spread them across tasks, and replicate the node's net for every salt.
    n_salts = ceil(col("size") / block_size)
    salted = (
        with_stats.select(
            "node", "item", "vector", pmod(xxhash64("item"), n_salts).alias("share")
        ),
        nets.withColumn("share", explode(sequence(lit(0), n_salts - 1))),
    )
    keys = ("node", "share")
    grouped_members, grouped_nets = (
        df.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)
        for df in salted
    )
    schema = extend_schema(
        members.select("item", "vector"),
        "parent long, centre_no int, branch long, distance double",
    )
    assignments = grouped_members.cogroup(grouped_nets).applyInArrow(
        _assign_to_children, schema
    )
    assignments = store(
        assignments.withColumn("node", xxhash64("parent", "centre_no", "branch"))
    )

    child_stats = assignments.groupBy("node", "parent", "centre_no").agg(
        count("*").alias("size"),
        F.min("item").alias("first"),
        F.max("distance").alias("radius"),
    )
    centres = nets.selectExpr("node AS parent", "centre_no", "centre")
    parent_state = large_nodes.selectExpr("node AS parent", "credit", "hub")
    children = (
        child_stats.join(centres, ["parent", "centre_no"])
        .join(parent_state, "parent")
        .drop("centre_no")
    )
    return assignments.select("item", "vector", "node"), children


def _choose_net(sample: pa.Table, block_size: int) -> pa.Table:
    """Choose the centres that cover most of a node's sample at half its radius. Their number scales with node size.

    A centre that covers enough of the sample gets that radius as its ``cover``; vectors beyond it go to a separate child.
    A node whose radius is too small for a net gets one centre with an infinite cover, and is hashed into ``branches``.
    """
    node, size, radius = (
        sample[name][0].as_py() for name in ("node", "size", "radius")
    )
    points = cover_tree.directions(_vectors_to_matrix(sample.sort_by("item")["vector"]))
    fanout = min(math.ceil(1.5 * size / block_size), _MAX_CHILDREN)
    is_degenerate = radius <= MIN_RADIUS
    cover_radius = np.inf if is_degenerate else cover_tree.next_level_radius(radius)
    centres, counts = np.unique(
        cover_tree.greedy_net(points, cover_radius), return_counts=True
    )
    top_indices = np.argsort(-counts, kind="stable")[:fanout]
    is_dense = (4 * fanout * counts[top_indices] >= len(points)) | (
        len(centres) <= fanout
    )
    return pa.table(
        {
            "node": np.full(len(top_indices), node),
            "size": np.full(len(top_indices), size),
            "branches": np.full(len(top_indices), fanout if is_degenerate else 1),
            "centre_no": np.arange(len(top_indices), dtype=np.int32),
            "centre": to_list_array(points[centres[top_indices]]),
            "cover": np.where(is_dense, cover_radius, np.inf),
        }
    )


def _assign_to_children(members: pa.Table, net: pa.Table) -> pa.Table:
    """Assign each member to its nearest centre, with ``branch`` -1 if it is outside that centre's cover radius."""
    net = net.sort_by("centre_no")
    centre_distances = cover_tree.distances(
        cover_tree.directions(_vectors_to_matrix(members["vector"])),
        _vectors_to_matrix(net["centre"]),
    )
    nearest = centre_distances.argmin(axis=1)
    distance = centre_distances.min(axis=1)
    buckets = (
        mix((members["item"].to_numpy() ^ members["node"].to_numpy()).view(np.uint64))
        % net["branches"][0].as_py()
    )
    branch = np.where(
        distance > net["cover"].to_numpy()[nearest], -1, buckets.astype(np.int64)
    )
    columns = [
        members["item"],
        members["vector"],
        members["node"],
        nearest.astype(np.int32),
        branch,
        distance,
    ]
    return pa.table(
        columns, ["item", "vector", "parent", "centre_no", "branch", "distance"]
    )


def _expand_node_pairs(
    pairs: DataFrame, next_level: DataFrame, max_distance: float
) -> DataFrame:
    """Return the distinct child pairs that the radii don't prune. ``is_settled`` marks those whose vectors all link."""
    children = next_level.selectExpr(
        "parent AS one", "struct(node, centre, radius, size, first) AS a"
    )
    child_pairs = (
        pairs.join(children, "one")
        .join(children.toDF("other", "b"), "other")
        .where("one != other OR a.node <= b.node")
    )
    centre_distance = expr(
        "sqrt(aggregate(zip_with(a.centre, b.centre, (x, y) -> x - y), 0D, (sum, gap) -> sum + gap * gap))"
    )
    radius_sum = col("a.radius") + col("b.radius") + 3 * ROUNDING_TOLERANCE
    return child_pairs.where(centre_distance - radius_sum <= max_distance).select(
        col("a.node").alias("one"),
        col("b.node").alias("other"),
        array("a.size", "b.size").alias("sizes"),
        array("a.first", "b.first").alias("firsts"),
        (centre_distance + radius_sum <= max_distance).alias("is_settled"),
    )


def _add_settled_link_counts(nodes: DataFrame, settled_pairs: DataFrame) -> DataFrame:
    deltas_sql = (
        "if(one = other, map(one, sizes[0] - 1), map(one, sizes[1], other, sizes[0]))"
    )
    deltas = (
        settled_pairs.selectExpr(f"explode({deltas_sql}) AS (node, gain)")
        .groupBy("node")
        .agg(F.sum("gain").alias("gain"))
    )
    link_count = col("credit") + zeroifnull("gain")
    hub = expr("coalesce(hub, if(gain > 0, first, NULL))")
    return (
        nodes.join(deltas, "node", "left")
        .withColumns({"credit": link_count, "hub": hub})
        .drop("gain")
    )


def _traverse_blocks(
    members: DataFrame, pairs: DataFrame, least_cosine: float
) -> DataFrame:
    """Build one tree for each block that is still in a candidate pair, then traverse each pair of trees.

    Blocks are hashed into groups, and a task processes the candidate pairs between two groups. Each tree is
    therefore shuffled once per group it is paired with, rather than once per pair.
    """

    def build_tree(block: pa.Table) -> pa.Table:
        tree = CoverTree.build(
            block["item"].to_numpy(), _vectors_to_matrix(block["vector"])
        )
        return pa.table({"node": block["node"][:1], "tree": [tree.to_bytes()]})

    def traverse_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_pylist()
        neighbour_lists = tile["partners"].to_pylist()
        trees = {
            node: CoverTree.from_bytes(tree.as_py())
            for node, tree in zip(nodes, tile["tree"])
        }
        tree_pairs = [
            (trees[node], trees[other])
            for node, neighbours in zip(nodes, neighbour_lists)
            for other in neighbours
        ]
        return pa.Table.from_batches(
            [_links_between(*pair, least_cosine) for pair in tree_pairs]
        )

    n_partitions = get_shuffle_partitions(members.sparkSession)
    active_nodes = store(
        pairs.select(explode(array("one", "other")).alias("node")).distinct()
    )
    blocks = members.repartition(n_partitions, "node").join(
        active_nodes, "node", "left_semi"
    )
    trees = store(
        blocks.groupBy("node").applyInArrow(build_tree, "node long, tree binary")
    )

    n_groups = max(
        active_nodes.count() // _BLOCKS_PER_GROUP, 2 * math.isqrt(n_partitions)
    )
    tile_key = sort_array(
        array(*(pmod(xxhash64(side), n_groups) for side in ("one", "other")))
    )
    endpoints = pairs.select(
        tile_key.alias("tile"),
        expr("stack(2, one, other, other, NULL) AS (node, partner)"),
    )
    adjacency = endpoints.groupBy("tile", "node").agg(
        collect_list("partner").alias("partners")
    )
    tiles = (
        trees.join(adjacency, "node")
        .repartition(4 * n_partitions, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(traverse_tile, "item long, n_links long, component long")


def _links_between(
    left: CoverTree, right: CoverTree, least_cosine: float
) -> pa.RecordBatch:
    """Return link counts and components for two trees, correcting for mirrored pairs and self-matches in a self-join."""
    traversal = DualTraversal(left, right, least_cosine)
    items = np.concatenate([left.items, right.items])
    n_links = (
        traversal.n_links[: len(left.items)] - 1 if left is right else traversal.n_links
    )
    rows = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "item": items[rows],
            "n_links": n_links[rows],
            "component": items[traversal.component[rows]],
        }
    )


def _vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors, len(vectors[0]))
