"""Test every document operator on an empty table and on one with null IDs, duplicate IDs and conflicting column names."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.made_up import random_text
from wardline.llm.exact_dedup import mark_exact_copies
from wardline.llm.language import fit_language_model
from wardline.llm.mixing import plan_mix
from wardline.llm.near_dedup import mark_near_copies
from wardline.llm.paragraph_dedup import remove_repeated_paragraphs
from wardline.llm.quality import apply_quality_rules
from wardline.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE, tokenizer_file
from wardline.llm.staging import deduplicate_by_id
from wardline.llm.suffix_dedup import remove_repeated_strings
from wardline.llm.token_store import write_token_store
from wardline.llm.unigram import UnigramModel
from wardline.sources.workspace import new_scratch_path

_SCHEMA = "doc_id long, text string, lang string, source string"
_CONFLICTING_COLUMNS = """count row item group size digest salt kept keep_id host base lines spans origin copies place
    lang_pred score ids n_tokens found task part start component""".split()
_UNIQUE_ID_ROWS = [
    (1, "b " + random_text(1, 80), "xx", "s"),
    (2, "b " + random_text(1, 80), None, None),
    (3, None, None, None),
]
_DUPLICATE_AND_NULL_ID_ROWS = [
    _UNIQUE_ID_ROWS[0],
    (1, "a " + random_text(2, 80), "xx", "s"),
    (None, random_text(3, 80), "yy", "t"),
    (None,) * 4,
]


def odd_documents(spark):
    docs = spark.createDataFrame(
        _UNIQUE_ID_ROWS + _DUPLICATE_AND_NULL_ID_ROWS, _SCHEMA
    ).coalesce(2)
    return docs.withColumns(
        {
            name: create_map(lit(name), lit(0))
            for name in [*_CONFLICTING_COLUMNS, "a.b c"]
        }
    )


def _stored_tokens(docs):
    store_path = new_scratch_path(docs.sparkSession, "tokens")
    token_store = write_token_store(
        docs, store_path, tokenizer_file(BYTE_BPE_FILE), 2, keep_repeats=False
    )
    return token_store.fetch(token_store.keys())


def _languages(docs):
    return fit_language_model(docs, steps=5).identify(docs)


def _sentence_pieces(docs):
    return UnigramModel.load(tokenizer_file(SENTENCEPIECE_FILE)).encode(docs)


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    docs = odd_documents(spark)

    assert deduplicate_by_id(docs).columns == docs.columns
    assert (
        sorted(row[:4] for row in deduplicate_by_id(docs).collect()) == _UNIQUE_ID_ROWS
    )


@pytest.mark.parametrize(
    "operator",
    [
        apply_quality_rules,
        mark_near_copies,
        remove_repeated_paragraphs,
        remove_repeated_strings,
        _stored_tokens,
        plan_mix,
    ],
)
def test_keyed_operators_drop_null_and_duplicate_ids_and_accept_empty_input(
    spark, operator
):
    expected_df = operator(spark.createDataFrame(_UNIQUE_ID_ROWS, _SCHEMA).coalesce(1))
    empty_df = operator(spark.createDataFrame([], _SCHEMA))

    assert sorted(operator(odd_documents(spark)).collect()) == sorted(
        expected_df.collect()
    )
    assert (empty_df.dtypes, empty_df.collect()) == (expected_df.dtypes, [])


@pytest.mark.parametrize("operator", [mark_exact_copies, _languages, _sentence_pieces])
def test_row_level_operators_preserve_all_rows_and_accept_empty_input(spark, operator):
    doc_ids = [row.doc_id for row in operator(odd_documents(spark)).collect()]

    assert sorted(doc_ids, key=str) == [1, 1, 1, 2, 3, None, None]
    assert operator(spark.createDataFrame([], _SCHEMA)).collect() == []
