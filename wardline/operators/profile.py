"""Column profiling: means, completeness, counts and quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile_approx

from wardline.functions.columns import (
    aggregate_features,
    unpivot_features,
    aliased_columns,
)
from wardline.operators.quantiles import QUARTILES, quartiles_of_columns
from wardline.operators.ranking import rank_features
from wardline.schema import LABEL


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count and mean per ``feature``, weighting all rows equally."""
    return aggregate_features(
        df, columns, {"n_values": "count({c})", "mean": "avg(double({c}))"}
    )


def completeness_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null percentage per ``feature`` and class, ranking features by completeness in class 0."""
    counts_df = aggregate_features(
        df, columns, {"filled": "count({c})", "total": "count(*)"}, by=[LABEL]
    )
    pct_exprs = {
        f"pct_label{label}": f"max(if({LABEL} = {label}, 100D * filled / total, NULL))"
        for label in (0, 1)
    }
    completeness_df = (
        pad_missing_features(counts_df, columns)
        .groupBy("feature")
        .agg(*aliased_columns(pct_exprs))
    )
    return rank_features(completeness_df, "pct_label0", "completeness_rank")


def pad_missing_features(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per feature, so that grouping by ``feature`` includes features with no data."""
    placeholders_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("feature")
    )
    return summary_df.unionByName(placeholders_df, allowMissingColumns=True)


def count_categories(patients_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count rows for each value of each integer attribute, overall and per class."""
    count_exprs = {
        "n_patients": "count(*)",
        **{f"n_label{label}": f"count_if({LABEL} = {label})" for label in (0, 1)},
    }
    values_df = unpivot_features(patients_df, attributes, keep=[LABEL])
    return values_df.groupBy(
        *aliased_columns({"attribute": "feature", "category": "int(value)"})
    ).agg(*aliased_columns(count_exprs))


def class_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and ``share`` of each ``value`` within each class, for low-cardinality columns."""
    counts_df = (
        unpivot_features(df, columns, keep=[LABEL])
        .groupBy("feature", LABEL, "value")
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("feature", LABEL))
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, std, min, max and exact quartiles per ``feature``. Scans ``df`` multiple times."""
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "lowest": "min(value)",
        "highest": "max(value)",
    }
    summary_df = quartiles_of_columns(df, columns, agg_exprs)
    return summary_df.select(
        "feature", "n", "mean", "std", "lowest", *QUARTILES, "highest"
    )


def sketch_quartiles(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.002
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max per ``feature`` and class, in a single pass.

    The rank error of each quartile is at most ``relative_error`` times the count.
    """
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return (
        unpivot_features(df, columns, keep=[LABEL])
        .groupBy("feature", LABEL)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("lowest"),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("highest"),
        )
    )
