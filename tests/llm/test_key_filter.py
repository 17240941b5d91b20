from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from wardline.llm.key_filter import join_suspected


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("n_keys", [0, 60])
def test_prefiltered_join_matches_regular_join(spark, corpus_limits, how, n_keys):
    docs = spark.range(-5, 600).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id", "string(id) AS text"
    )
    keys = spark.range(n_keys).selectExpr(
        "nullif(id DIV 2 * 14, 28) AS doc_id", "id AS place"
    )

    assert_same_rows(
        join_suspected(docs, keys, "doc_id", how), docs.join(keys, "doc_id", how)
    )
