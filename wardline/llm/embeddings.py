"""Shared helpers for operators on tables with ``vec_id`` and ``embedding`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_max, array_min, col, size

from wardline.llm.staging import store


def deduplicate_by_vec_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``vec_id``, taking the maximum if there are several. Rows with a null id are dropped."""
    vectors = embeddings.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), "embedding"
    )
    if vectors.groupBy("vec_id").count().where("count > 1").isEmpty():
        return vectors
    return store(vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding")))


def all_finite(column: str, bound: float = float("inf")) -> Column:
    """Check that an array is non-empty, with no nulls and all magnitudes below ``bound``. NaN fails, as Spark sorts it last."""
    has_no_nulls = size(array_compact(column)) == size(column)
    return has_no_nulls & (array_min(column) > -bound) & (array_max(column) < bound)
