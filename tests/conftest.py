"""Fixtures for the Spark session, the supplied test data and a small edge-case dataset."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_edge_case_tables
from wardline import settings
from wardline.session import build_session

# Limits low enough that tables of a few thousand rows exercise the large-table code paths.
_LOW_LIMITS = {
    settings.GROUP_ROWS: 100,
    settings.CHUNK_STEPS: 10,
    settings.COUNTED_VALUES: 20,
    settings.MAX_BROADCAST_VALUES: 10,
    settings.SEARCH_BLOCK_ROWS: 24,
    settings.BOOSTED_VALUES: 1,
    settings.MAX_COLLECT_VALUES: 1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, models_from=data_root / "sf0.001")
    return str(data_dir)


@pytest.fixture
def low_limits(spark: SparkSession) -> Iterator[None]:
    for limit, value in _LOW_LIMITS.items():
        spark.conf.set(limit.key, str(value))
    yield
    for limit in _LOW_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture(params=["usual_limits", "low_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "low_limits":
        request.getfixturevalue("low_limits")
