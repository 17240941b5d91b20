"""Random forests trained on many feature subsets in the same Spark jobs, for feature selection.

MLlib needs dozens of jobs for one deep forest. Here a size-capped training sample is binned once and partitioned
by feature subset and grove (a batch of trees), so a single job trains every forest; see ``groves``. The forests
are too large in total to collect or broadcast, so they are materialized and shuffled to the rows they score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    length,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from wardline.functions.groves import (
    NODE_DTYPE,
    accumulate_leaf_probabilities,
    grow_trees,
)
from wardline.models.binning import (
    BinnedLearner,
    Block,
    get_slot_data,
    count_training_tasks,
    replicate_to_tasks,
)
from wardline.models.metrics import ConfusionMatrix, compute_confusion_counts
from wardline.models.trees import build_node_table
from wardline.operators.exchange import sum_over_batches
from wardline.operators.vectors import FeatureVectors
from wardline.settings import GROUP_ROWS
from wardline.sources.workspace import materialize


@dataclass(frozen=True)
class Bagging:
    """Bagging parameters. Bootstrap samples are capped at roughly ``max_rows`` per tree and ``grove_rows`` per tree batch."""

    n_trees: int = 100
    max_rows: int = 100_000
    depth: int = 30
    grove_rows: int = 500_000
    seed: int = 0

    def first_trees(self, n_rows: int) -> range:
        """Return the index of the first tree in each tree batch."""
        return range(
            0, self.n_trees, max(1, self.grove_rows // min(n_rows, self.max_rows))
        )

    def grove(
        self, bins: np.ndarray, labels: np.ndarray, tree_ids: range
    ) -> np.ndarray:
        """Train a batch of trees. Rows are sorted first, so the result is independent of input order."""
        order = np.lexsort([*bins.T, labels])
        rng = np.random.default_rng([self.seed, tree_ids.start])
        bootstrap_counts = np.array(
            [
                np.bincount(rng.choice(order, len(order)), minlength=len(order))
                for _ in tree_ids
            ]
        )
        return grow_trees(
            bins,
            labels,
            bootstrap_counts,
            math.ceil(math.sqrt(bins.shape[1])),
            self.depth,
            rng,
        )


class ForestLearner(BinnedLearner[Bagging]):
    """Fit and evaluate random forests. Results depend only on the data and hyperparameters, not on the cluster."""

    def fit(
        self, vectors: FeatureVectors, subspaces: Sequence[Sequence[str]], n_rows: int
    ) -> DataFrame:
        """Fit one forest per feature subset and return materialized ``slot, first_tree, grove`` rows.

        Each subset must have ``n_rows`` rows with a uniformly distributed ``draw`` column.
        """
        params = self.recipe
        feature_indices = self._places(subspaces)
        batch_starts = self.recipe.first_trees(n_rows)
        n_tasks = count_training_tasks(vectors.rows.sparkSession, len(feature_indices))

        def fit_partition(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            local_blocks, (batch_id, task_id) = list(Block.read(batches)), divmod(
                key[0].as_py(), n_tasks
            )
            tree_ids = range(
                batch_starts[batch_id],
                min(batch_starts[batch_id] + batch_starts.step, params.n_trees),
            )
            for slot in range(task_id, len(feature_indices), n_tasks):
                bins, labels = get_slot_data(local_blocks, slot, feature_indices[slot])
                if len(labels):
                    packed_trees = params.grove(bins, labels, tree_ids).tobytes()
                    yield pa.record_batch(
                        {
                            "slot": np.int32([slot]),
                            "first_tree": [tree_ids.start],
                            "grove": [packed_trees],
                        }
                    )

        sample = vectors.map(
            lambda df: df.where(col("draw") * n_rows < params.max_rows)
        )
        replicated_df = _replicate_to_subtasks(
            replicate_to_tasks(self._blocks(sample, len(feature_indices)), n_tasks),
            n_tasks,
            len(batch_starts),
        )
        groups = replicated_df.repartitionById(
            n_tasks * len(batch_starts), col("part")
        ).groupBy("part")
        forests_df = materialize(
            groups.applyInArrow(
                fit_partition, "slot int, first_tree long, grove binary"
            )
        )
        if forests_df.count() < len(feature_indices) * len(batch_starts):
            raise ValueError(f"a sample of about {params.max_rows} rows came out empty")
        return forests_df

    def evaluate(
        self,
        vectors: FeatureVectors,
        subspaces: Sequence[Sequence[str]],
        forests_df: DataFrame,
    ) -> list[ConfusionMatrix]:
        """Compute each forest's confusion matrix over all rows of a materialized table.

        Each task buffers a bounded shard of the rows and streams the tree batches for its feature subsets.
        """
        spark = vectors.rows.sparkSession
        feature_indices = self._places(subspaces)
        n_trees = self.recipe.n_trees
        n_tasks = count_training_tasks(spark, len(feature_indices))
        blocks_df = materialize(self._blocks(vectors, len(feature_indices)))
        n_rows = (
            replicate_to_tasks(blocks_df, n_tasks)
            .agg(zeroifnull(F.sum(length("labels"))))
            .first()[0]
        )
        n_shards = 1 + n_rows // (n_tasks * GROUP_ROWS.of(spark))

        def count_outcomes(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            local_blocks = []
            counts = np.zeros((len(feature_indices), 4))
            single_rows = (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            )
            runs = groupby(
                single_rows,
                lambda row: (row["grove"][0].is_valid, row["slot"][0].as_py()),
            )
            for (is_tree_batch, slot), rows in runs:
                if not is_tree_batch:
                    local_blocks += Block.read(rows)
                    continue
                bins, labels = get_slot_data(local_blocks, slot, feature_indices[slot])
                probability_sums = np.zeros(len(labels))
                for row in rows:
                    accumulate_leaf_probabilities(
                        np.frombuffer(row["grove"][0].as_py(), NODE_DTYPE),
                        bins,
                        probability_sums,
                    )
                counts[slot] = compute_confusion_counts(
                    probability_sums / n_trees - 0.5, labels
                )
            return [counts]

        shard_id = pmod(xxhash64(monotonically_increasing_id()), n_shards).cast("int")
        replicated_df = replicate_to_tasks(
            blocks_df.withColumn("share", shard_id), n_tasks
        ).withColumn("part", expr(f"share * {n_tasks} + task"))
        combined_df = replicated_df.unionByName(
            _replicate_to_subtasks(
                replicate_to_tasks(forests_df, n_tasks), n_tasks, n_shards
            ),
            allowMissingColumns=True,
        )
        partitioned_df = combined_df.repartitionById(n_tasks * n_shards, col("part"))
        sorted_df = partitioned_df.sortWithinPartitions(
            isnotnull("grove"), "slot", "first_tree"
        )
        (counts,) = sum_over_batches(
            sorted_df, [(len(feature_indices), 4)], count_outcomes, n_tasks * n_shards
        )
        return list(map(ConfusionMatrix.from_tally, counts))

    def nodes_of(
        self, forests_df: DataFrame, slot: int, names: Sequence[str]
    ) -> pa.Table:
        """Export one feature subset's forest with ``build_node_table``, converting split bins to value thresholds."""

        def to_node_table(first_tree: int, packed_trees: bytes) -> pa.Table:
            nodes = np.frombuffer(packed_trees, NODE_DTYPE)
            node_ids = np.arange(len(nodes))
            return build_node_table(
                tree_no=first_tree + nodes["tree"],
                node_no=np.where(node_ids == nodes["tree"], 0, node_ids),
                feature_pos=np.where(nodes["left"] > 0, nodes["feature"], -1),
                threshold=self._thresholds(names)[nodes["feature"], nodes["cut"]],
                left_no=nodes["left"],
                right_no=nodes["left"] + 1,
                leaf_value=nodes["share"],
                gain=nodes["gain"],
            )

        slot_forest_df = forests_df.where(col("slot") == slot).select(
            "first_tree", "grove"
        )
        return pa.concat_tables(
            to_node_table(*row) for row in sorted(slot_forest_df.collect())
        )


def _replicate_to_subtasks(df: DataFrame, n_tasks: int, n_subtasks: int) -> DataFrame:
    """Replicate each row to all ``n_subtasks`` subtasks of its ``task``, identified by the ``part`` column."""
    return df.selectExpr(
        "*", f"explode(sequence(task, {n_tasks * n_subtasks - 1}, {n_tasks})) AS part"
    )
