"""Helpers for wide tables.

Long column lists are written as SQL text: Spark parses such a list in one call, whereas building
it from ``Column`` objects costs several calls into the JVM for every operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return SQL for a double constant with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one aliased column per entry of ``{name: SQL}``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns given as ``{name: SQL}``, all evaluated against the input columns."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def vector_sql(names: Iterable[str]) -> str:
    """Return SQL that combines the named columns into an array of doubles."""
    return f"CAST(array({', '.join(f'double({quoted(name)})' for name in names)}) AS array<double>)"


def presence_mask(names: Sequence[str]) -> str:
    """Return SQL for a bigint bitmask whose bit ``i`` is set when column ``i`` is not null."""
    if len(names) > 63:
        raise ValueError("at most 63 columns fit in one presence mask")
    return (
        " | ".join(
            f"if({quoted(name)} IS NULL, 0L, {1 << bit}L)"
            for bit, name in enumerate(names)
        )
        or "0L"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark treats NaN as non-null and greater than any number."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_columns}
    )


def select_features(
    df: DataFrame,
    names: Sequence[str] | None = None,
    contains: str = "",
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Select columns by an ordered list of names, by substring match, or by exclusion."""
    excluded = set(exclude)
    matched = [
        name for name in (df.columns if names is None else names) if contains in name
    ]
    return df.select(*(quoted(name) for name in matched if name not in excluded))


def unpivot_features(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into rows of ``(*keep, feature, value)``, dropping null values."""
    exploded_df = df.selectExpr(
        *keep, f"posexplode({vector_sql(names)}) AS (place, value)"
    )
    feature_sql = f"array({', '.join(map(text, names))})[place] AS feature"
    return exploded_df.where("value IS NOT NULL").selectExpr(
        *keep, feature_sql, "value"
    )


def aggregate_features(
    df: DataFrame,
    names: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for each named column, as rows of ``(*by, feature, *statistics)``.

    ``{c}`` in a statistic is a placeholder for the column. The table is aggregated in wide format and
    only the result is unpivoted, which avoids exploding the input rows.
    """
    fields = ", ".join(f"{sql} AS {statistic}" for statistic, sql in statistics.items())
    entries = ", ".join(
        f"struct({text(name)} AS feature, {fields.format(c=quoted(name))})"
        for name in names
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({entries}) AS entries"))
        .selectExpr(*by, "inline(entries)")
    )
