"""CSV readers and writers for exchanging tables with other tools.

Writers never overwrite: writing to an existing directory raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.columns import nan_to_null


def write_csv(
    rows: DataFrame, path: str, apart_by: Sequence[str] = (), header: bool = True
) -> None:
    """Write a DataFrame as CSV, partitioned by the ``apart_by`` columns into ``COLUMN=VALUE`` subdirectories."""
    rows.write.partitionBy(*apart_by).csv(path, header=header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with headers, converting empty fields and NaN to null.

    If a schema is given, a mismatched header or value raises an error. Otherwise, the schema is
    inferred, which requires an extra pass over the files.
    """
    if schema is None:
        return nan_to_null(spark.read.csv(path, header=True, inferSchema=True))
    return nan_to_null(
        spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    )


def write_predictions(
    scores: DataFrame, path: str, header: bool, apart_by: Sequence[str] = ()
) -> None:
    """Write each patient's predicted class in the submission format, sorted by ID within each file."""
    predictions = scores.selectExpr(*apart_by, "id AS ID", "predicted AS SepsisLabel")
    write_csv(predictions.sortWithinPartitions(*apart_by, "ID"), path, apart_by, header)
