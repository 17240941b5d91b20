"""Feature binning (one byte per value), shared by the tree learners that fit many feature subsets at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Generic, NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from wardline.functions.arrays import to_matrix
from wardline.functions.histograms import BINS
from wardline.operators.vector_quantiles import vector_quantiles
from wardline.operators.vectors import FeatureVectors
from wardline.schema import LABEL
from wardline.settings import compute_task_count

Recipe = TypeVar("Recipe")

_LISTS_PER_TASK = (1, 16)

_EVERY_LIST, _MERGED_ROWS = -1, 24_000
BLOCK_SCHEMA = "slot int, labels binary, bins binary, margins binary"


class Block(NamedTuple):
    """Binned rows that apply to one feature subset or to all of them, with a row of log-odds per applicable subset."""

    slot: int
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, row: Row | dict) -> Block:
        labels, bins = (
            np.frombuffer(row[name], np.uint8) for name in ("labels", "bins")
        )
        margins = np.frombuffer(row["margins"]).reshape(-1, len(labels))
        return cls(row["slot"], labels, bins.reshape(len(labels), -1), margins)

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        return (cls.of(row) for batch in batches for row in batch.to_pylist())

    @classmethod
    def merged(cls, blocks: Iterable[Block]) -> Iterator[Block]:
        """Merge blocks by slot, storing bins column-major to match how histogram building and tree traversal read them."""

        def concat_blocks(group: Sequence[Block]) -> Block:
            slots, labels, bins, margins = zip(*group)
            return cls(
                slots[0],
                np.concatenate(labels),
                np.asfortranarray(np.concatenate(bins)),
                np.hstack(margins),
            )

        buffers: dict[int, list[Block]] = {}
        for block in blocks:
            buffers.setdefault(block.slot, []).append(block)
            if (
                sum(len(buffered.labels) for buffered in buffers[block.slot])
                >= _MERGED_ROWS
            ):
                yield concat_blocks(buffers.pop(block.slot))
        yield from map(concat_blocks, buffers.values())

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            [np.int32([self.slot]), *([array.tobytes()] for array in self[1:])],
            list(self._fields),
        )

    def counts_for(self, slot: int) -> bool:
        return self.slot in (slot, _EVERY_LIST)

    def margins_for(self, slot: int) -> np.ndarray:
        """Return the stored log-odds for ``slot``, or zeros if none have been stored yet."""
        if not len(self.margins):
            return np.zeros(len(self.labels))
        return self.margins[slot if self.slot == _EVERY_LIST else 0]


@dataclass(frozen=True)
class BinnedLearner(Generic[Recipe]):
    """Base learner for non-null ``features``. A value's bin index is the number of ``cuts`` at or below it.

    A row with a ``slot`` applies only to the feature subset at that index.
    """

    recipe: Recipe
    features: tuple[str, ...]
    cuts: tuple[np.ndarray, ...]

    @classmethod
    def for_rows(cls, vectors: FeatureVectors, params: Recipe) -> Self:
        """Create a learner with bin edges midway between evenly spaced exact quantiles of a materialized table."""
        quantiles = vector_quantiles(vectors, np.arange(BINS) / (BINS - 1))
        # Interpolating between equal values can add rounding error, so deduplicate quantiles in single precision.
        distinct_quantiles = [
            np.unique(np.clip(row, -3e38, 3e38).astype(np.float32)).astype(np.float64)
            for row in quantiles
        ]
        return cls(
            params,
            vectors.features,
            tuple((values[:-1] + values[1:]) / 2 for values in distinct_quantiles),
        )

    def _places(self, subspaces: Sequence[Sequence[str]]) -> list[list[int]]:
        return [[self.features.index(name) for name in names] for names in subspaces]

    def _binned(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            values, labels = to_matrix(batch["vector"], len(self.features)).T, batch[
                LABEL
            ].to_numpy().astype(np.uint8)
            bins = np.column_stack(
                [
                    edges.searchsorted(column, "right")
                    for edges, column in zip(self.cuts, values)
                ]
            )
            has_slots = "slot" in batch.column_names
            slots = (
                batch["slot"].fill_null(_EVERY_LIST).to_numpy()
                if has_slots
                else np.full(len(batch), _EVERY_LIST)
            )
            for slot in np.unique(slots):
                yield Block(
                    slot,
                    labels[slots == slot],
                    bins[slots == slot].astype(np.uint8),
                    np.empty(0),
                )

    def _blocks(self, vectors: FeatureVectors, n_subspaces: int) -> DataFrame:
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(Block.as_row, self._binned(batches))

        return vectors.rows.mapInArrow(to_blocks, BLOCK_SCHEMA).where(
            f"slot < {n_subspaces}"
        )

    def _thresholds(self, names: Sequence[str]) -> np.ndarray:
        """Return the exclusive upper bin edges of the named features, indexed by feature and bin."""
        return np.array(
            [
                np.pad(self.cuts[index], (0, BINS))[:BINS]
                for index in self._places([names])[0]
            ]
        )


def count_training_tasks(spark: SparkSession, n_subspaces: int) -> int:
    return min(n_subspaces, compute_task_count(spark, n_subspaces, *_LISTS_PER_TASK))


def replicate_to_tasks(df: DataFrame, n_tasks: int) -> DataFrame:
    """Replicate each row to every ``task`` that needs it. Feature subsets are assigned to tasks round-robin."""
    task_ids_expr = (
        f"if(slot = {_EVERY_LIST}, sequence(0, {n_tasks - 1}), array(slot % {n_tasks}))"
    )
    return df.selectExpr("*", f"explode({task_ids_expr}) AS task")


def get_slot_data(
    blocks: Iterable[Block], slot: int, feature_indices: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features' bins and the labels for the rows that apply to ``slot``."""
    slot_blocks = [block for block in blocks if block.counts_for(slot)]
    bins = [
        np.empty((0, len(feature_indices)), np.uint8),
        *(block.bins.take(feature_indices, axis=1) for block in slot_blocks),
    ]
    return np.concatenate(bins), np.concatenate(
        [np.empty(0, np.uint8), *(block.labels for block in slot_blocks)]
    )
