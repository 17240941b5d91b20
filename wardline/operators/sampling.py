"""Patient-level train/validation splits and class rebalancing, with exact counts and deterministic seeding.

A rate is the minority-to-majority class ratio after a resampling step. The step is a no-op if its rate
is already met. Inputs are scanned more than once, so they should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from wardline.functions.draws import pick, uniform
from wardline.operators.neighbours import NeighbourSearch
from wardline.operators.ranking import number_at_random
from wardline.operators.vectors import FeatureVectors
from wardline.schema import LABEL

NEIGHBOURS = 5


@dataclass(frozen=True)
class ClassCounts:
    """The minority class label (1 on a tie) and the minority (``rare``) and majority (``common``) row counts."""

    rare_label: int
    rare: int
    common: int

    @classmethod
    def of(cls, patients_df: DataFrame) -> ClassCounts:
        n_negative, n_positive = patients_df.selectExpr(
            f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
        ).first()
        return (
            cls(0, n_negative, n_positive)
            if n_negative < n_positive
            else cls(1, n_positive, n_negative)
        )

    @property
    def total(self) -> int:
        return self.rare + self.common

    @property
    def is_rare(self) -> Column:
        return col(LABEL) == self.rare_label

    def rebalanced(
        self, over_rate: float | None, under_rate: float | None
    ) -> ClassCounts:
        """Return the class counts after oversampling and then undersampling. A rate of None skips that step."""
        if not self.rare:
            return self
        n_minority = (
            self.rare
            if over_rate is None
            else max(self.rare, math.floor(_to_fraction(over_rate) * self.common))
        )
        n_majority = (
            self.common
            if under_rate is None
            else min(self.common, math.floor(n_minority / _to_fraction(under_rate)))
        )
        return replace(self, rare=n_minority, common=n_majority)

    def interpolated(
        self, over_rate: float | None, under_rate: float | None
    ) -> ClassCounts:
        """Return the ``rebalanced`` counts for SMOTE, which needs at least two minority rows to oversample."""
        return self.rebalanced(over_rate if self.rare >= 2 else None, under_rate)


def _to_fraction(rate: float) -> Fraction:
    """Convert a rate to an exact fraction to avoid floating-point error, such as 0.29 * 100 < 29."""
    if not 0 < rate <= 1:
        raise ValueError(f"a rate must be above 0 and at most 1, not {rate}")
    return Fraction(str(rate))


def split_at_random(
    patients_df: DataFrame, key: str = "id", train_fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Add ``dataset``: 'train' for exactly ``floor(train_fraction * n)`` of the ``n`` rows, and 'val' for the rest."""
    ratio = _to_fraction(train_fraction)
    is_train = (
        f"(position + 1) * {ratio.denominator}BD <= group_size * {ratio.numerator}BD"
    )
    numbered_df = number_at_random(patients_df, key, seed, "split")
    return numbered_df.select(
        *patients_df.columns, expr(f"if({is_train}, 'train', 'val') AS dataset")
    )


def sample_copy_counts(
    patients_df: DataFrame,
    over_rate: float | None,
    under_rate: float | None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each patient appears after rebalancing.

    The minority class is oversampled with replacement, and the majority class is undersampled without it.
    """
    class_counts = ClassCounts.of(patients_df)
    target_counts = class_counts.rebalanced(over_rate, under_rate)
    extra_copies_df = (
        patients_df.sparkSession.range(target_counts.rare - class_counts.rare)
        .groupBy(
            lit(class_counts.rare_label).alias(LABEL),
            pick(class_counts.rare, seed, "copy", "id").alias("position"),
        )
        .agg(count("*").alias("extra"))
    )
    is_sampled = col("position") < target_counts.common
    copies = when(class_counts.is_rare, 1 + zeroifnull("extra")).otherwise(
        is_sampled.cast("int")
    )
    numbered_df = _number_within_class(patients_df, seed).join(
        extra_copies_df, [LABEL, "position"], "left"
    )
    return numbered_df.select(*patients_df.columns, copies.cast("int").alias("copies"))


def undersample_majority(
    patients_df: DataFrame, target_counts: ClassCounts, seed: int = 0
) -> DataFrame:
    """Return all minority rows and a random sample of ``target_counts.common`` majority rows."""
    numbered_df = _number_within_class(patients_df, seed)
    return numbered_df.where(
        target_counts.is_rare | (col("position") < target_counts.common)
    ).select(*patients_df.columns)


@dataclass(frozen=True)
class SmoteSampler:
    """Generates synthetic minority samples by interpolating between nearest neighbours (SMOTE; Chawla, 2002).

    ``draws`` holds each synthetic sample's base row, neighbour rank and interpolation fraction, which are
    independent of the features used to measure distance. Neighbour search is exact unless ``by_graph``
    is set, in which case it uses a ``NeighbourGraph``.
    """

    rare: FeatureVectors
    draws: DataFrame
    search: NeighbourSearch
    by_graph: bool = False

    @classmethod
    def draw(
        cls,
        patients: FeatureVectors,
        class_counts: ClassCounts,
        n_samples: int,
        k: int = NEIGHBOURS,
        seed: int = 0,
    ) -> SmoteSampler:
        minority = patients.map(
            lambda df: df.where(class_counts.is_rare).select("id", LABEL, "vector")
        )
        draws_df = minority.rows.sparkSession.range(1, n_samples + 1).select(
            col("id").alias("sample_no"),
            pick(class_counts.rare, seed, "base", "id").alias("position"),
            (1 + pick(min(k, class_counts.rare - 1), seed, "neighbour", "id")).alias(
                "neighbour_rank"
            ),
            uniform(seed, "fraction", "id").alias("fraction"),
        )
        base_df = _number_within_class(minority.rows, seed).select(
            "position", "id", LABEL, "vector"
        )
        return cls(
            minority,
            draws_df.join(base_df, "position"),
            NeighbourSearch(minority.without_nulls(), k + 1),
        )

    def rows(self, subspaces: Sequence[Sequence[str]]) -> FeatureVectors:
        """Generate synthetic samples for each subspace (a list of imputed features), with its index as ``slot``."""
        neighbours_df = self.rare.rows.selectExpr(
            "id AS neighbour_id", "vector AS towards"
        )
        synthetic_df = (
            self.draws.join(
                self.search.find_peers(subspaces, self.by_graph),
                ["id", "neighbour_rank"],
            )
            .join(neighbours_df, "neighbour_id")
            .selectExpr(
                "slot",
                "sample_no",
                LABEL,
                "id AS base_id",
                "neighbour_id",
                "fraction",
                "zip_with(vector, towards, (base, other) -> base + fraction * (other - base)) AS vector",
            )
        )
        return FeatureVectors(synthetic_df, self.rare.features)


def interpolate_minority(
    patients: FeatureVectors,
    class_counts: ClassCounts,
    n_samples: int,
    subspaces: Sequence[Sequence[str]],
    k: int = NEIGHBOURS,
    seed: int = 0,
) -> FeatureVectors:
    """Generate ``n_samples`` synthetic rows per subspace with ``SmoteSampler``. ``sample_no`` is one-based."""
    return SmoteSampler.draw(patients, class_counts, n_samples, k, seed).rows(subspaces)


def _number_within_class(patients_df: DataFrame, seed: int) -> DataFrame:
    return number_at_random(patients_df, "id", seed, "class", within=[LABEL])
