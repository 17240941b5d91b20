"""Exact quantiles, including for groups too large to hold in memory or sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, struct, to_json

from wardline.functions.columns import (
    double,
    unpivot_features,
    aliased_columns,
    quoted,
    text,
)
from wardline.operators.stays import Stays
from wardline.schema import PanelSpec
from wardline.settings import COUNTED_VALUES
from wardline.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# ``{input_column: {output_name: probability}}``
Quantiles = Mapping[str, Mapping[str, float]]


def aggregate_with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    agg_exprs: Mapping[str, str],
    quantiles: Quantiles,
    n_values: int,
) -> DataFrame:
    """Compute aggregates and exact, linearly interpolated quantiles of the non-null values in each group.

    Spark's built-in ``percentile`` buffers all distinct values of a task's groups in memory, so it is used
    only if ``n_values``, an upper bound on the values buffered per task, is within ``COUNTED_VALUES``.
    """
    if not quantiles or n_values <= COUNTED_VALUES.of(df.sparkSession):
        return df.groupBy(*by).agg(
            *aliased_columns({**agg_exprs, **_percentile_expressions(quantiles)})
        )

    values_df = unpivot_features(
        df.withColumn("_group", struct(*by)), list(quantiles), keep=["_group"]
    )
    # Serialize the grouping columns to JSON to get a single null-safe join key.
    counts_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .withColumn("_group", to_json("_group"))
    )
    summary_df = df.groupBy(*by).agg(
        to_json(struct(*by)).alias("_group"), *aliased_columns(agg_exprs)
    )
    return summary_df.join(
        _quantiles_from_value_counts(counts_df, quantiles), "_group", "left"
    ).drop("_group")


def quartiles_of_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute aggregates and exact quartiles of the non-null ``value``, grouped by ``feature`` and ``by``."""
    values_df = unpivot_features(df, columns, keep=by)
    n_values = df.count() * len(columns)
    return aggregate_with_quantiles(
        values_df, ["feature", *by], agg_exprs, {"value": QUARTILES}, n_values
    )


def _percentile_expressions(quantiles: Quantiles) -> dict[str, str]:
    """Build one ``percentile`` call per column, so that its quantiles share an aggregation buffer."""
    expressions = {}
    for column, probabilities in quantiles.items():
        percentile_sql = f"percentile({quoted(column)}, array({', '.join(map(double, probabilities.values()))}))"
        expressions |= {
            name: f"get({percentile_sql}, {i})" for i, name in enumerate(probabilities)
        }
    return expressions


def _quantiles_from_value_counts(
    counts_df: DataFrame, quantiles: Quantiles
) -> DataFrame:
    """Compute quantiles from cumulative value counts, using ``Stays`` to distribute the running sum across tasks."""
    series_df = materialize(counts_df.withColumn("series", concat("_group", "feature")))
    ordered_series = Stays.of(series_df, PanelSpec("series", ("value",)))
    ranked = ordered_series.with_running({"through": ("sum", "count")}).with_totals(
        {"n": ("sum", "count")}
    )

    expressions = {}
    for column, probabilities in quantiles.items():
        feature_filter = f"feature = {text(column)}"
        for name, probability in probabilities.items():
            rank = f"{double(probability)} * (n - 1)"
            lower, upper = (
                f"min(value) FILTER (WHERE {feature_filter} AND through > {func}({rank}))"
                for func in ("floor", "ceil")
            )
            expressions[name] = (
                f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) FILTER (WHERE {feature_filter})"
            )
    return ranked.rows().groupBy("_group").agg(*aliased_columns(expressions))
