"""Boosted trees from binned gradient histograms, for any number of feature lists in the same jobs.

Rows are binned once, to a byte per feature. Each level of a tree is then one aggregate for all lists:
tasks sum their rows into histograms, those are added up and searched on the cluster, and only the best
splits come back. Lists so small that their bins fit in a task (``BOOSTED_VALUES``) aren't worth 600 such
jobs, so the tasks then share out the lists. Both ways give the same trees; see ``histograms``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.functions.histograms import (
    BINS,
    SPLIT_DTYPE,
    BoostingParams,
    Ensemble,
    find_best_splits,
    log_loss_derivatives,
    histograms,
)
from wardline.models.binning import (
    BLOCK_SCHEMA,
    BinnedLearner,
    Block,
    get_slot_data,
    count_training_tasks,
)
from wardline.models.metrics import ConfusionMatrix, compute_confusion_counts
from wardline.models.trees import build_node_table
from wardline.operators.exchange import sum_over_batches
from wardline.operators.vectors import FeatureVectors
from wardline.settings import BOOSTED_VALUES, compute_task_count
from wardline.sources.workspace import materialize

# The rows' log-odds are stored after this many trees, and until then recomputed from the newer trees.
_TREES_PER_CHECKPOINT = 10

_VALUES_IN_CACHE = 65_536

# Every level starts its tasks anew and each sends whole histograms, so their number follows from the values.
_VALUES_PER_TASK = (1_000_000, 64_000_000)
_SENDERS_PER_SUM = 3


class Booster(BinnedLearner[BoostingParams]):
    """Fits and evaluates boosted trees."""

    def fit(
        self, table: FeatureVectors, subspaces: Sequence[Sequence[str]], n_rows: int
    ) -> list[Ensemble]:
        """An ensemble for each list of features, each of which has ``n_rows`` in the table."""
        blocks = self._blocks(table, len(subspaces))
        if n_rows * max(map(len, subspaces)) <= BOOSTED_VALUES.of(blocks.sparkSession):
            return self._fit_apart(blocks, self._places(subspaces), n_rows)
        tasks = compute_task_count(
            blocks.sparkSession, n_rows * sum(map(len, subspaces)), *_VALUES_PER_TASK
        )
        return self._fit_by_levels(
            materialize(blocks.repartition(tasks)), self._places(subspaces)
        )

    def evaluate(
        self,
        table: FeatureVectors,
        subspaces: Sequence[Sequence[str]],
        models: Sequence[Ensemble],
    ) -> list[ConfusionMatrix]:
        """The outcomes of every model on a table, from one pass."""
        places = self._places(subspaces)
        shared = table.rows.sparkSession.sparkContext.broadcast(
            [model.pack() for model in models]
        )

        def count(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            unpacked = [Ensemble.unpack(self.recipe, packed) for packed in shared.value]
            counts = np.zeros((len(places), 4))
            for block in self._binned(batches):
                for slot in filter(block.counts_for, range(len(places))):
                    reached = unpacked[slot].reached(block.bins[:, places[slot]])
                    counts[slot] += compute_confusion_counts(
                        unpacked[slot].margins(reached), block.labels
                    )
            return [counts]

        (counts,) = sum_over_batches(
            table.rows, [(len(places), 4)], count, table.rows.rdd.getNumPartitions()
        )
        shared.destroy()
        return list(map(ConfusionMatrix.from_tally, counts))

    def nodes_of(self, model: Ensemble, names: Sequence[str]) -> pa.Table:
        """The model of this list of features as a ``node_table``, which tests values instead of bins."""
        exists = np.insert(
            model.nodes["splits"][:, : self.recipe.n_nodes // 2].repeat(2, axis=1),
            0,
            True,
            axis=1,
        )
        (tree_no, node_no), nodes = np.nonzero(exists), model.nodes[exists]
        return build_node_table(
            tree_no=tree_no,
            node_no=node_no,
            feature_pos=np.where(nodes["splits"], nodes["feature"], -1),
            threshold=self._thresholds(names)[nodes["feature"], nodes["cut"]],
            left_no=2 * node_no + 1,
            right_no=2 * node_no + 2,
            leaf_value=nodes["value"],
            gain=nodes["gain"],
        )

    def _fit_apart(
        self, blocks: DataFrame, places: list[list[int]], n_rows: int
    ) -> list[Ensemble]:
        tasks = count_training_tasks(blocks.sparkSession, len(places))

        def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each block once for every list that it counts for, with just the features of that list."""
            for block in Block.read(batches):
                for slot in filter(block.counts_for, range(len(places))):
                    yield block._replace(
                        slot=slot, bins=block.bins.take(places[slot], axis=1)
                    ).as_row()

        def fit_some(rows: pa.Table) -> pa.Table:
            held = list(Block.read(rows.to_batches()))
            slots = range(rows["task"][0].as_py(), len(places), tasks)

            models = []
            for width, alike in groupby(slots, lambda slot: len(places[slot])):
                for some in batched(alike, 1 + _VALUES_IN_CACHE // (n_rows * width)):
                    models += Ensemble.fit_together(
                        [get_slot_data(held, one, range(width)) for one in some],
                        self.recipe,
                    )
            return pa.table(
                {"list_no": list(slots), "model": [model.pack() for model in models]}
            )

        narrowed = blocks.mapInArrow(narrow, BLOCK_SCHEMA).withColumn(
            "task", col("slot") % tasks
        )
        dealt = narrowed.repartitionById(tasks, col("task"))
        fitted = dealt.groupBy("task").applyInArrow(
            fit_some, "list_no long, model binary"
        )
        return [
            Ensemble.unpack(self.recipe, packed)
            for _, packed in sorted(fitted.collect())
        ]

    def _fit_by_levels(
        self, blocks: DataFrame, places: list[list[int]]
    ) -> list[Ensemble]:
        models = [Ensemble(self.recipe) for _ in places]
        for trees in batched(range(self.recipe.n_trees), _TREES_PER_CHECKPOINT):
            if n_stored := trees[0]:
                recent = [
                    model.pack(slice(n_stored - _TREES_PER_CHECKPOINT, n_stored))
                    for model in models
                ]
                blocks = materialize(self._advanced(blocks, places, recent))
            # Cached as they are used, the blocks spare each level a query plan and a conversion.
            held = blocks.rdd.map(Block.of).mapPartitions(Block.merged).cache()
            try:
                for tree in trees:
                    growing = {
                        slot: np.zeros(1, np.intp) for slot in range(len(models))
                    }
                    while growing:
                        recent = {
                            slot: models[slot].pack(slice(n_stored, tree + 1))
                            for slot in growing
                        }
                        splits = self._level_splits(held, places, recent, growing)
                        children = {
                            slot: models[slot].split(tree, own, splits[slot])
                            for slot, own in growing.items()
                        }
                        growing = {
                            slot: nodes
                            for slot, nodes in children.items()
                            if len(nodes)
                        }
            finally:
                held.unpersist()
        return models

    def _advanced(
        self, blocks: DataFrame, places: list[list[int]], recent: Sequence[bytes]
    ) -> DataFrame:
        """The blocks with the ``recent`` trees added to their log-odds."""

        def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            models = [Ensemble.unpack(self.recipe, packed) for packed in recent]
            for block in Block.read(batches):
                margins = [
                    models[slot].margins(
                        models[slot].reached(block.bins[:, places[slot]]),
                        block.margins_for(slot),
                    )
                    for slot in filter(block.counts_for, range(len(models)))
                ]
                yield block._replace(margins=np.array(margins)).as_row()

        return blocks.mapInArrow(advance, BLOCK_SCHEMA)

    def _level_splits(
        self,
        blocks: RDD,
        places: list[list[int]],
        recent: Mapping[int, bytes],
        growing: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Per list, the best split of each ``growing`` node in the last of its ``recent`` trees.

        With few lists, each one's features are summed in several parts, so that the sums too are spread out.
        """
        recipe = self.recipe
        n_senders = blocks.getNumPartitions()
        n_sums = min(n_senders, math.ceil(n_senders * len(growing) / _SENDERS_PER_SUM))
        widths = {
            slot: math.ceil(len(places[slot]) / math.ceil(n_sums / len(growing)))
            for slot in growing
        }
        parts = [
            (slot, first)
            for slot in growing
            for first in range(0, len(places[slot]), widths[slot])
        ]

        def measure(
            blocks: Iterator[Block],
        ) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
            held = list(blocks)
            for slot, own_parts in groupby(enumerate(parts), lambda part: part[1][0]):
                model = Ensemble.unpack(recipe, recent[slot])
                nodes = growing[slot]
                sums = np.zeros((2, len(nodes), len(places[slot]), BINS))
                for block in (block for block in held if block.counts_for(slot)):
                    reached = model.reached(bins := block.bins.T[places[slot]].T)
                    weights = log_loss_derivatives(
                        model.margins(reached[:-1], block.margins_for(slot)),
                        block.labels,
                    )
                    sums += histograms(bins, weights, reached[-1], nodes)
                for number, (_, first) in own_parts:
                    part = sums[:, :, first : first + widths[slot]].ravel()
                    yield number, (
                        np.packbits(part != 0).tobytes(),
                        part[part != 0].tobytes(),
                    )

        def choose(
            sent: Iterator[tuple[int, tuple[bytes, bytes]]],
        ) -> Iterator[tuple[int, bytes]]:
            totals = {}
            for number, (filled, sums) in sent:
                filled = np.unpackbits(np.frombuffer(filled, np.uint8)).view(bool)
                totals.setdefault(number, np.zeros(len(filled)))[
                    filled
                ] += np.frombuffer(sums)
            for number, sums in totals.items():
                slot, first = parts[number]
                splits = find_best_splits(
                    sums.reshape(2, len(growing[slot]), -1, BINS), recipe
                )
                splits["feature"] += first
                yield number, splits.tobytes()

        best = {}
        for number, packed in sorted(
            blocks.mapPartitions(measure)
            .partitionBy(n_sums)
            .mapPartitions(choose)
            .collect()
        ):
            slot, splits = parts[number][0], np.frombuffer(packed, SPLIT_DTYPE)
            best[slot] = np.where(
                splits["score"] > best.setdefault(slot, splits)["score"],
                splits,
                best[slot],
            )
        return best
