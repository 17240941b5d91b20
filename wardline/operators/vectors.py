"""A feature table with all features packed into one array column, as neighbor searches and models expect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardline.functions.columns import quoted, vector_sql, with_columns


@dataclass(frozen=True)
class FeatureVectors:
    """A DataFrame (``rows``) with a ``vector`` column of nullable doubles, and their names (``features``)."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> FeatureVectors:
        passthrough_cols = [quoted(name) for name in df.columns if name not in features]
        return cls(
            df.selectExpr(*passthrough_cols, f"{vector_sql(features)} AS vector"),
            tuple(features),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> FeatureVectors:
        return FeatureVectors(transform(self.rows), self.features)

    def pick(self, names: Sequence[str]) -> Column:
        """Return the named features as an array column, with null for any unknown name."""
        elements = [
            (
                f"get(vector, {self.features.index(name)})"
                if name in self.features
                else "NULL"
            )
            for name in names
        ]
        return expr(f"CAST(array({', '.join(elements)}) AS array<double>)")

    def only(self, names: Sequence[str]) -> FeatureVectors:
        if unknown := set(names) - set(self.features):
            raise ValueError(f"no such features: {sorted(unknown)}")
        if tuple(names) == self.features:
            return self
        return FeatureVectors(
            self.rows.withColumn("vector", self.pick(names)), tuple(names)
        )

    def without_nulls(self) -> FeatureVectors:
        """Replace nulls with 0.

        After imputation a feature is null in all rows or none, so an affected feature becomes constant
        and is effectively ignored.
        """
        return self.map(
            lambda df: df.withColumn(
                "vector", expr("transform(vector, x -> coalesce(x, 0D))")
            )
        )

    def flat(self) -> DataFrame:
        """Expand the vector into one double column per feature."""
        columns = {
            name: f"get(vector, {idx})" for idx, name in enumerate(self.features)
        }
        return with_columns(self.rows, columns).drop("vector")
