"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wardline.llm.bloom import FILTER_WORDS
from wardline.llm.embedding_dedup import BLOCK_VECTORS
from wardline.llm.linking import BLOCK_SHINGLES
from wardline.llm.near_dedup import NODE_DOCUMENTS
from wardline.llm.repair import SLICE_TURNS
from wardline.llm.repeated_keys import BUCKET_KEYS
from wardline.settings import GROUP_ROWS

# Limits low enough that a few dozen documents exercise the code paths for very large groups and corpora.
_LOW_LIMITS = {
    FILTER_WORDS: 2,
    BLOCK_SHINGLES: 9_000,
    NODE_DOCUMENTS: 4,
    BUCKET_KEYS: 200,
    GROUP_ROWS: 8,
    SLICE_TURNS: 9,
    BLOCK_VECTORS: 30,
}


@pytest.fixture(params=["usual_limits", "low_limits"])
def corpus_limits(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    limits = _LOW_LIMITS if request.param == "low_limits" else {}
    for limit, value in limits.items():
        spark.conf.set(limit.key, str(value))
    yield
    for limit in limits:
        spark.conf.unset(limit.key)
