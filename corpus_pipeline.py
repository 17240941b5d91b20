"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema. Nulls, duplicate rows and empty tables are handled
as documented by each stage's operator. Long texts are never truncated, and extra columns are passed
through regardless of name; only the last stage overwrites columns that collide with its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.exact_dedup import drop_exact_duplicates
from wardline.llm.language import fit_language_model
from wardline.llm.mixing import mix_sources
from wardline.llm.near_dedup import drop_near_duplicates
from wardline.llm.queries import SENTENCEPIECE_FILE, read_documents, tokenizer_file
from wardline.llm.staging import store
from wardline.llm.unigram import UnigramModel


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot identify.

    If there are no labels to train on, only texts that contain no letters are dropped.
    """
    model = fit_language_model(docs)
    return (
        model.keep_identified(docs)
        if model.languages
        else docs.where(docs["text"].rlike(r"\p{L}"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mix_sources(docs)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, checking that they decode to the original text."""
    return (
        UnigramModel.load(tokenizer_file(SENTENCEPIECE_FILE)).encode(docs).drop("text")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
