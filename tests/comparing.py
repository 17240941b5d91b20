"""Helpers for comparing Spark results with DuckDB query results or each other, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardline.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types, nulls and values match, comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = (rows.toArrow() if isinstance(rows, DataFrame) else rows).flatten()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    keys = table.select([field.name for field in sort_fields]).rename_columns(
        list(map(str, range(len(scalar_fields))))
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual, expected = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-11, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a random positive outscores a random negative, counting ties as half."""
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    """Read all part files of a CSV export into one pandas DataFrame, without using Spark."""
    parts = [
        pd.read_csv(part, **options)
        for part in sorted(folder.glob("*.csv"))
        if part.stat().st_size
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)
