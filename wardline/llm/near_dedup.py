"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document gets a MinHash signature. A tree node selects signature positions from its own hash and,
for each one, partitions its documents into children by their token at that position. The branching
factor is set so that a pair at the threshold shares one child on average, while dissimilar pairs
separate quickly. Large nodes are split again, small nodes are compared exhaustively, and independent
trees increase recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, lit, struct

from wardline.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    flatten_values,
    mix,
    concat_ranges,
    lengths_to_run_ids,
    split_batches,
    to_binary_array,
)
from wardline.llm.components import LINKS_SCHEMA, relabel, local_connected_components
from wardline.llm.key_filter import exclude_possible_matches, filter_possible_matches
from wardline.llm.linking import Similarity, find_similarity_components
from wardline.llm.shingles import ShingleSets
from wardline.llm.staging import (
    disable_broadcast,
    map_groups,
    deduplicate_by_id,
    store,
    text_bytes,
)
from wardline.settings import IntSetting

# Maximum number of documents in a node that is compared exhaustively instead of being split.
NODE_DOCUMENTS = IntSetting("spark.wardline.llm.nodeDocuments", 256)

_SIGNATURE_LENGTH = 128
# Node sizes are counted every two levels, for at most three rounds.
_LEVELS, _COUNTINGS = 2, 3
_SIGNATURES_SCHEMA = (
    "item long, n_shingles long, sum_a long, sum_b long, tokens binary, sketch binary"
)


@dataclass(frozen=True)
class SearchForestParams:
    """Search forest parameters. ``branching`` is the mean number of signature positions selected per node."""

    trees: int
    branching: float
    least_agreement: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> SearchForestParams:
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold, even at maximum depth.

        A pair's number of matching tokens is binomially distributed. A tenth of the false negative
        budget goes to pruning pairs with few matching tokens, and the rest to the trees.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        match_counts = np.arange(_SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(_SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (_SIGNATURE_LENGTH - match_counts)
        )
        min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 10))
        if not min_matches:
            raise ValueError(
                f"{_SIGNATURE_LENGTH} tokens are too few for this recall at so low a similarity"
            )

        n_branches, extra_branch_prob = divmod(1 / threshold, 1)
        survival_probs = np.ones(_SIGNATURE_LENGTH + 1)
        for _ in range(_LEVELS * _COUNTINGS):
            branch_survival = survival_probs * match_counts / _SIGNATURE_LENGTH
            survival_probs = 1 - (1 - branch_survival) ** n_branches * (
                1 - extra_branch_prob * branch_survival
            )
        n_trees = 1
        while (
            match_pmf[min_matches:]
            @ (1 - (1 - survival_probs[min_matches:]) ** n_trees)
            < recall
        ):
            n_trees += 1
        return cls(n_trees, 1 / threshold, min_matches)


def mark_near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` for each document.

    Every link is verified on the full shingle sets. Pairs at the threshold are found with probability
    at least ``recall``, and more similar pairs with higher probability. ``component_id`` is the smallest
    id in the connected component, and that document is kept.

    A text shorter than the shingle width forms one shingle. Null texts and texts without words have no
    shingles and are never linked. Long texts are not truncated. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns an empty result.
    """
    forest = SearchForestParams.reaching(recall, similarity.percent / 100)
    texts = text_bytes(docs).withColumnRenamed("doc_id", "item")
    signatures = store(
        texts.mapInArrow(
            lambda batches: _compute_signatures(
                batches, similarity.shingle_words, seed
            ),
            _SIGNATURES_SCHEMA,
        )
    )
    components = find_similarity_components(
        signatures.where("n_shingles > 0"),
        lambda representatives: _find_candidate_groups(
            store(representatives.select("item", "tokens", "sketch")), forest, seed
        ),
        lambda items: filter_possible_matches(texts, items, "item").join(
            disable_broadcast(items), "item", "left_semi"
        ),
        similarity,
    )
    singletons = signatures.select(
        col("item").alias("doc_id"), "n_shingles", col("item").alias("component_id")
    )
    return relabel(singletons, "component_id", components).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents ``mark_near_copies`` keeps, with all columns. Only likely duplicates are shuffled."""
    duplicate_ids = store(
        mark_near_copies(docs, similarity).where("NOT kept").select("doc_id")
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    false_positives = filter_possible_matches(rows, duplicate_ids, "doc_id").join(
        disable_broadcast(duplicate_ids), "doc_id", "left_anti"
    )
    return (
        exclude_possible_matches(rows, duplicate_ids, "doc_id")
        .union(false_positives)
        .select("row.*")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures, set fingerprints and sketches.

    A sketch has one byte per token, which is enough to estimate similarity at a quarter of the size.
    """
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        tokens = sets.minwise_tokens(_SIGNATURE_LENGTH, seed).ravel()
        offsets = np.arange(len(batch) + 1) * _SIGNATURE_LENGTH
        sketches = to_binary_array(
            mix(tokens.astype(np.uint64)).astype(np.uint8), offsets
        )
        columns = [
            batch["item"],
            np.diff(sets.bounds),
            *sets.fingerprints(),
            to_binary_array(tokens, 4 * offsets),
            sketches,
        ]
        yield pa.record_batch(
            columns, ["item", "n_shingles", "sum_a", "sum_b", "tokens", "sketch"]
        )


def _find_candidate_groups(
    signatures: DataFrame, forest: SearchForestParams, seed: int
) -> DataFrame:
    """Expand all trees together as ``node, item`` rows and return groups of near-duplicate candidates.

    A node that is still large at maximum depth is mostly a single cluster, so it becomes one group.
    """
    tokens = signatures.select("item", "tokens")
    roots = np.random.default_rng([seed, 1]).integers(2**63, size=forest.trees).tolist()
    frontier = tokens.withColumn("nodes", lit(roots).cast("array<long>"))
    is_leaf = col("size") <= NODE_DOCUMENTS.of(signatures.sparkSession)
    leaves = []
    for _ in range(_COUNTINGS):
        members = frontier.mapInArrow(
            lambda batches: _expand_nodes(batches, forest.branching),
            "node long, item long",
        )
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("item").alias("group")
        )
        # Materialize the counts so AQE can split the join on a skewed node.
        shared_nodes = store(node_stats.where("size > 1"))
        shared_members = store(
            filter_possible_matches(members, shared_nodes, "node").join(
                shared_nodes, "node"
            )
        )
        leaves.append(shared_members.where(is_leaf).select("node", "item"))
        large_node_members = shared_members.where(~is_leaf)
        if large_node_members.isEmpty():
            break
        nodes_to_expand = large_node_members.groupBy("item").agg(
            collect_list("node").alias("nodes")
        )
        frontier = store(
            filter_possible_matches(tokens, large_node_members, "item").join(
                nodes_to_expand, "item"
            )
        )

    leaves = reduce(DataFrame.union, leaves)
    leaf_sketches = leaves.join(
        filter_possible_matches(signatures.select("item", "sketch"), leaves, "item"),
        "item",
    )
    candidate_links = map_groups(
        leaf_sketches,
        "node",
        lambda batch: _compare_sketches(batch, forest.least_agreement),
        LINKS_SCHEMA,
        4_096,
    )
    groups = candidate_links.select(
        col("component").alias("group"),
        explode(array("item", "component")).alias("item"),
    )
    return groups.unionByName(large_node_members.select("group", "item"))


def _expand_nodes(
    batches: Iterator[pa.RecordBatch], branching_factor: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = (
            flatten_bytes(batch["tokens"])[0]
            .view(np.uint32)
            .reshape(-1, _SIGNATURE_LENGTH)
        )
        nodes, offsets = flatten_values(batch["nodes"])
        nodes = nodes.view(np.uint64)
        row_indices = lengths_to_run_ids(np.diff(offsets))
        for _ in range(_LEVELS):
            n_branches = (branching_factor + (mix(nodes) >> 32) / 2**32).astype(
                np.int64
            )
            branch_hashes = mix(
                np.repeat(nodes, n_branches)
                + concat_ranges(1, n_branches).view(np.uint64) * GOLDEN_RATIO_64
            )
            row_indices = np.repeat(row_indices, n_branches)
            nodes = mix(
                branch_hashes + tokens[row_indices, branch_hashes % _SIGNATURE_LENGTH]
            )
        yield pa.record_batch(
            {
                "node": nodes.view(np.int64),
                "item": batch["item"].to_numpy()[row_indices],
            }
        )


def _compare_sketches(batch: pa.RecordBatch, min_matches: int) -> pa.RecordBatch:
    """Compare all sketch pairs within each node and return the connected components of likely matches."""
    nodes = batch["node"].to_numpy()
    items = batch["item"].to_numpy()
    sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, _SIGNATURE_LENGTH)
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, len(batch)):
        row_indices = np.flatnonzero(nodes[offset:] == nodes[:-offset])
        if not len(row_indices):
            break
        row_indices = row_indices[
            (sketches[row_indices] == sketches[row_indices + offset]).sum(
                axis=1, dtype=np.uint8
            )
            >= min_matches
        ]
        pairs.append(items[[row_indices, row_indices + offset]])
    return local_connected_components(*np.hstack(pairs))
