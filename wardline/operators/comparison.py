"""Statistical comparisons of the two classes: t-tests, mean trajectories and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.columns import (
    aggregate_features,
    double,
    unpivot_features,
    aliased_columns,
    quoted,
    text,
)
from wardline.functions.statistics import correlation, student_p_value, variance
from wardline.operators.profile import pad_missing_features
from wardline.schema import LABEL, OFFSET

_ALTERNATIVES = ("two-sided", "less", "greater")


def compare_means(
    df: DataFrame,
    columns: Sequence[str],
    alternatives: Mapping[str, str] | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Run Welch's unequal-variance t-test of class 1 against class 0 for each ``feature``.

    Tests are two-sided unless ``alternatives`` maps the feature to 'less' or 'greater'.
    ``significant`` means ``p < alpha``, with no correction for multiple comparisons.
    """
    alternatives = alternatives or {}
    if unknown := set(alternatives.values()) - set(_ALTERNATIVES):
        raise ValueError(
            f"alternatives must be among {_ALTERNATIVES}, not {sorted(unknown)}"
        )
    when_clauses = "".join(
        f"WHEN {text(name)} THEN {text(side)} " for name, side in alternatives.items()
    )
    alternative_expr = (
        f"CASE feature {when_clauses} ELSE 'two-sided' END"
        if when_clauses
        else "'two-sided'"
    )

    moments = {}
    for label in (1, 0):
        value = f"if({LABEL} = {label}, value, NULL)"
        moments[f"n{label}"] = f"count({value})"
        moments[f"mean{label}"] = f"avg({value})"
        moments[f"error{label}"] = f"try_divide({variance(value)}, count({value}))"
    dof_denominator = (
        "try_divide(pow(error1, 2), n1 - 1) + try_divide(pow(error0, 2), n0 - 1)"
    )

    return (
        pad_missing_features(unpivot_features(df, columns, keep=[LABEL]), columns)
        .groupBy("feature")
        .agg(*aliased_columns(moments))
        .selectExpr(
            "feature",
            "n1",
            "n0",
            "mean1",
            "mean0",
            "try_divide(mean1 - mean0, sqrt(error1 + error0)) AS t",
            f"try_divide(pow(error1 + error0, 2), {dof_denominator}) AS df",
            f"{alternative_expr} AS alternative",
        )
        .withColumn("p", expr(student_p_value("t", "df", "alternative")))
        .withColumn("p", expr("if(p < 1e-100, 0, p)"))
        .withColumn("significant", expr(f"coalesce(p < {double(alpha)}, false)"))
    )


def mean_trajectories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and mean per class, offset from the anchor and ``feature``."""
    return aggregate_features(
        df, columns, {"n_rows": "count(*)", "mean": "avg({c})"}, by=[LABEL, OFFSET]
    )


def label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r with the label per offset and ``feature``, ignoring null values."""
    long_df = unpivot_features(df, columns, keep=[OFFSET, LABEL])
    return long_df.groupBy(OFFSET, "feature").agg(
        *aliased_columns({"n_rows": "count(*)", "r": correlation("value", LABEL)})
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered column pair in a single pass, using pairwise-complete rows."""
    pair_structs = []
    for pair in product(columns, repeat=2):
        x, y = map(quoted, sorted(pair))
        name_fields = f"{text(pair[0])} AS feature_a, {text(pair[1])} AS feature_b"
        pair_structs.append(
            f"struct({name_fields}, count({x}, {y}) AS n_rows, {correlation(x, y)} AS r)"
        )
    return df.selectExpr(f"array({', '.join(pair_structs)}) AS entries").selectExpr(
        "inline(entries)"
    )
