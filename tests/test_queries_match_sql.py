"""Test that every query expressible in SQL returns the same rows as its DuckDB reference."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from tests.comparing import assert_same_rows, run_sql
from wardline import queries


def _collect_query_sql_pairs() -> dict[str, tuple]:
    """Pair each query function with the SQL statement of the same name in its companion ``_sql`` module."""
    pairs = {}
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            functions = vars(import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(import_module(module.name)).items():
                if isinstance(sql, str) and callable(functions.get(name.lower())):
                    pairs[name.lower()] = (functions[name.lower()], sql)
    return pairs


QUERY_SQL_PAIRS = _collect_query_sql_pairs()

# Together, these queries cover every code path that runs only when a size limit is exceeded.
SIZE_DEPENDENT = [
    "align_to_last_hour",
    "audit_stays",
    "backtest_hourly_alarms",
    "cut_strictly_at_onset",
    "describe_lab_counts",
    "drop_excluded_patients",
    "feature_box_stats",
    "features_by_lookback",
    "impute_empty_columns",
    "listed_patient_histories",
    "minority_neighbours",
    "packed_batches",
    "padded_batches",
    "refresh_patient_features",
    "score_at_earlier_hours",
    "sequence_features_with_windows",
    "store_ordered_stays",
    "summed_risk_score",
]


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_above_size_limits(spark, awkward_dir, low_limits, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    "name", ["impute_nearest_patients", "prepare_sequence_tables", "union_hour_sources"]
)
def test_matches_sql_on_supplied_tables(spark, data_root, name):
    query, sql = QUERY_SQL_PAIRS[name]
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
