from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import arrow_udf, col, sha2, unhex

from tests.llm.made_up import (
    ODD_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    random_text,
)
from wardline.llm.bloom import FILTER_WORDS, build_duplicate_filter
from wardline.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from wardline.llm.queries import exact_copies
from wardline.llm.queries_sql import EXACT_COPIES


def test_dedup_normalizes_ascii_case_only(spark, corpus_limits):
    long_text = random_text("long", 200_000)
    texts = [
        *ODD_TEXTS,
        "Same",
        "sAME",
        "same ",
        "É",
        "é",
        long_text,
        long_text + ".",
        long_text.replace("a", "A"),
        *["hot"] * 40,
    ]
    texts = assign_doc_ids([*texts, *(random_text(seed, 5) for seed in range(60))])
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }

    result = collect_by_doc_id(mark_exact_copies(documents(spark, texts)))

    assert result.keys() == texts.keys()
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        assert result[doc_id][1:] == (
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text).hexdigest(),
        )
    deduped = collect_by_doc_id(drop_exact_duplicates(documents(spark, texts)))
    assert {doc_id: row.text for doc_id, row in deduped.items()} == {
        key: texts[key] for key in result if result[key].kept
    }


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (2, "c"),
        (2, "d"),
        (3, "C"),
        (0, "D"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    result = sorted((row[:4] for row in mark_exact_copies(docs).collect()), key=str)

    expected = [(1, 1, 3, True)] * 2 + [
        (None, 1, 3, False),
        (None, None, 1, True),
        (2, 3, 2, False),
        (2, 2, 2, True),
    ]
    assert result == sorted([*expected, (3, 3, 2, True), (0, 2, 2, False)], key=str)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == [
        (1, "a"),
        (2, "d"),
        (3, "C"),
        (None, "b"),
    ]


@pytest.fixture(params=[FILTER_WORDS.default, 500])
def filter_words(request, spark):
    """Set the Bloom filter size. With 100,000 digests, 500 words is about a third of a bit per digest."""
    spark.conf.set(FILTER_WORDS.key, str(request.param))
    yield
    spark.conf.unset(FILTER_WORDS.key)


def test_filter_flags_all_duplicates_with_few_false_positives(spark, filter_words):
    numbers = spark.range(100_000).union(spark.range(0, 100_000, 100))
    digests = numbers.select(
        "id", unhex(sha2(col("id").cast("string"), 256)).alias("digest")
    )

    candidates = digests.where(
        arrow_udf(build_duplicate_filter(digests), "boolean")("digest")
    )

    true_positives, false_positives = candidates.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 != 0)"
    ).first()
    assert true_positives == 2_000
    assert false_positives < 1_000


def test_filter_flags_distant_duplicates_within_one_partition(spark):
    # A third of the rows share one hot key, and the last 600 rows duplicate the first 600.
    numbers = spark.range(600_600, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id % 600000) AS number"
    )
    digests = numbers.select(
        "number", unhex(sha2(col("number").cast("string"), 256)).alias("digest")
    )

    candidates = digests.where(
        arrow_udf(build_duplicate_filter(digests), "boolean")("digest")
    )

    true_positives, false_positives = candidates.selectExpr(
        "count_if(number < 600)", "count_if(number >= 600)"
    ).first()
    assert true_positives == 200_200 + 2 * 400
    assert false_positives < 400


def test_query_matches_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")

    result = exact_copies(spark, str(sf_dir)).collect()

    assert sorted(map(tuple, result)) == sorted(
        connection.execute(EXACT_COPIES).fetchall()
    )
