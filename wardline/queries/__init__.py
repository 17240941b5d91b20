"""Predefined queries: functions of ``(spark, data_dir)`` that run against a directory of input tables.

Each ``*_sql`` module holds the DuckDB SQL equivalents of its sibling module's queries, for use in tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "files",
    "panel",
    "features",
    "exploration",
    "imputation",
    "sampling",
    "sequences",
    "scoring",
    "training",
    "incremental",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
