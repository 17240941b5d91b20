"""Mean and k-nearest-neighbour imputation of missing values, fitted on the training patients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, sort_array

from wardline.functions.columns import (
    double,
    aliased_columns,
    presence_mask,
    quoted,
    with_columns,
)
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.inverted_file import ProbeSettings
from wardline.operators.neighbours import NeighbourSearch
from wardline.operators.panel import truncate_at_onset
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors

Means = Mapping[str, float | None]


def fit_means(
    hourly_df: DataFrame, splits_df: DataFrame, columns: Sequence[str]
) -> Means:
    """Compute each column's mean over the training patients' panel rows, or None if it is entirely null.

    Rows are pre-aggregated per patient, so the join sees one row per stay regardless of its length.
    """
    sums = {
        f"sum_{index}": f"sum(double({quoted(name)}))"
        for index, name in enumerate(columns)
    }
    counts = {
        f"count_{index}": f"count({quoted(name)})" for index, name in enumerate(columns)
    }
    means = {
        name: f"try_divide(sum(sum_{index}), sum(count_{index}))"
        for index, name in enumerate(columns)
    }
    per_patient_df = (
        truncate_at_onset(hourly_df)
        .groupBy("id")
        .agg(*aliased_columns({**sums, **counts}))
    )
    return (
        per_patient_df.join(filter_by_dataset(splits_df, "train"), "id", "left_semi")
        .agg(*aliased_columns(means))
        .first()
        .asDict()
    )


def fill_with_means(df: DataFrame, means: Means) -> DataFrame:
    """Replace nulls with the column mean and record the number of imputed values per row in ``n_filled``."""
    missing_conditions = {
        name: f"{quoted(name)} IS NULL"
        for name, mean in means.items()
        if mean is not None
    }
    return with_columns(df, _fill_expressions(missing_conditions, means))


def fill_empty_columns(stays: Stays, means: Means) -> Stays:
    """Like ``fill_with_means``, but only fill columns that are entirely null for a stay. Supports up to 63 columns."""
    fillable_columns = [name for name, mean in means.items() if mean is not None]
    missing_conditions = {
        name: f"(_seen & {1 << bit}L) = 0" for bit, name in enumerate(fillable_columns)
    }
    with_mask = stays.with_totals(
        {"_seen": ("bit_or", presence_mask(fillable_columns))}
    )
    return with_mask.with_columns(_fill_expressions(missing_conditions, means)).drop(
        "_seen"
    )


def _fill_expressions(gaps: Mapping[str, str], means: Means) -> dict[str, str]:
    fill_exprs = {
        name: f"if({condition}, {double(means[name])}, {quoted(name)})"
        for name, condition in gaps.items()
    }
    return {
        **fill_exprs,
        "n_filled": " + ".join(f"int({condition})" for condition in gaps.values())
        or "0",
    }


@dataclass(frozen=True)
class NearestImputer:
    """Imputes each missing feature with its mean over the ``k`` nearest donors that have a value for it.

    The fitted state is just the donor table, which has a unique ``id``. The neighbour search is exact
    unless ``probing`` is set, in which case it uses a lazily built inverted file index.
    """

    donors: FeatureVectors
    k: int = 3
    probing: ProbeSettings | None = None

    def probed(self, probes: int, recall: float | None = None) -> NearestImputer:
        """Return a copy that searches ``probes`` inverted lists, or uses exact search if ``probes`` is 0."""
        return replace(self, probing=ProbeSettings(probes, recall) if probes else None)

    def save(self, path: str) -> None:
        self.donors.map(lambda df: df.select("id", "vector")).flat().write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, k: int = 3) -> NearestImputer:
        donors_df = spark.read.parquet(path)
        return cls(FeatureVectors.of(donors_df, donors_df.drop("id").columns), k)

    @cached_property
    def means(self) -> Means:
        values_df = self.donors.rows.select(
            posexplode("vector").alias("place", "value")
        )
        mean_by_index = dict(values_df.groupBy("place").avg("value").collect())
        return {
            name: mean_by_index.get(index)
            for index, name in enumerate(self.donors.features)
        }

    @cached_property
    def search(self) -> NeighbourSearch:
        return NeighbourSearch(self.donors, self.k, per_gap=True)

    def gap_fills(
        self,
        vectors: FeatureVectors,
        key: str = "id",
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the vector index (``slot``), ``donor_ids`` and ``filled`` value per row and missing ``feature``."""
        matches_df = self.search.find(vectors, key, self.probing, wanted)
        return matches_df.select(
            key,
            "slot",
            lit(list(self.donors.features))[col("slot")].alias("feature"),
            sort_array("neighbours.donor").alias("donor_ids"),
            expr(
                "aggregate(neighbours.value, 0D, (total, value) -> total + value) / size(neighbours) AS filled"
            ),
        )

    def fill(
        self,
        vectors: FeatureVectors,
        key: str = "id",
        wanted: Sequence[str] | None = None,
    ) -> FeatureVectors:
        """Impute missing values, falling back to the means for rows that share no feature with any donor.

        The input should be cheap to reread. If ``wanted`` is given, only those features are imputed and returned.
        """
        return self.search.fill(
            vectors, key, list(self.means.values()), self.probing, wanted
        )
