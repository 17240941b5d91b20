from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import apply_random_edits, random_text
from tests.llm.test_odd_tables import odd_documents
from wardline.llm.queries import SENTENCEPIECE_FILE, tokenizer_file
from wardline.llm.unigram import UnigramModel

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 100) for doc_id in range(14)}
    texts |= {
        20: None,
        21: "12 34 !?",
        22: texts[0].replace("a", "A"),
        23: apply_random_edits(texts[1], 1, 0),
    }
    # After deduplication, source "a" has 5 of the 14 documents and a mixing target of 10.
    rows = [
        (doc_id, text, "xx", "b" if 5 <= doc_id < 14 else "a", 0)
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, _SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert Counter(row.doc_id for row in result if row.source == "a") == dict.fromkeys(
        [22, 1, 2, 3, 4], 2
    )
    assert (
        list(Counter(row.doc_id for row in result if row.source == "b").values())
        == [1] * 4
    )
    assert all(row.round_trip and row.n_tokens >= 100 for row in result)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [1, 1, 1, 2, None]),
        ("exact_dedup", [1, 2, 3, None]),
        ("near_dedup", [1, 3]),
        ("source_mixing", [1, 2]),
        ("sentencepiece", [1, 1, 1, 2, 3, None, None]),
    ],
)
def test_stages_handle_edge_case_and_empty_tables(spark, name, doc_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = odd_documents(spark)

    result_df = stage(spark, docs, "")

    assert sorted((row.doc_id for row in result_df.collect()), key=str) == doc_ids
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes
    assert stage(spark, spark.createDataFrame([], _SCHEMA), "").collect() == []


def test_language_id_keeps_unlabelled_documents_containing_words(spark):
    docs = spark.createDataFrame(
        [(1, "words", None, None, 5), (2, "42", None, None, 2)], _SCHEMA
    )

    assert [
        row.doc_id for row in corpus_pipeline.language_id(spark, docs, "").collect()
    ] == [1]


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path):
    long_text = random_text("long", 250_000)
    rows = [
        (doc_id, text, "xx", "a", 0)
        for doc_id, text in enumerate(
            [
                apply_random_edits(long_text, 9, 0),
                long_text,
                long_text,
                random_text(0, 50),
            ]
        )
    ]
    spark.createDataFrame(rows, _SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    decoded_df = result_df.select(
        "doc_id",
        UnigramModel.load(tokenizer_file(SENTENCEPIECE_FILE)).decode(result_df["ids"]),
    )
    assert sorted(decoded_df.collect()) == [rows[0][:2], rows[3][:2]]
