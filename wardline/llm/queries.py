"""Predefined corpus queries. Each takes a session and a data directory containing ``documents`` or ``embeddings``.

Tokenizer files are loaded from the given directory, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from wardline.llm.clustering import cluster_embeddings
from wardline.llm.embedding_dedup import mark_near_duplicate_embeddings
from wardline.llm.exact_dedup import mark_exact_copies
from wardline.llm.language import fit_language_model
from wardline.llm.mixing import plan_mix
from wardline.llm.near_dedup import mark_near_copies
from wardline.llm.paragraph_dedup import remove_repeated_paragraphs
from wardline.llm.quality import apply_quality_rules
from wardline.llm.suffix_dedup import remove_repeated_strings
from wardline.llm.token_store import write_token_store
from wardline.llm.unigram import UnigramModel
from wardline.sources.tables import table_path
from wardline.sources.workspace import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return mark_exact_copies(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of documents marked ``held_out`` is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = fit_language_model(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("clean_text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return mark_near_copies(read_documents(spark, data_dir))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier paragraphs and passages removed."""
    cleaned = remove_repeated_paragraphs(read_documents(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, "spans", "clean_text"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document matches 50 or more bytes of an earlier one, with a digest of the rest."""
    cleaned = remove_repeated_strings(read_documents(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read it back through its index to return each document's offset and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    token_store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return token_store.fetch(token_store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix with weights 5, 2 and 1."""
    return plan_mix(read_documents(spark, data_dir))


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = UnigramModel.load(tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir))
    return model.encode(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in the graph of pairs with cosine similarity >= 0.9."""
    return mark_near_duplicate_embeddings(read_embeddings(spark, data_dir))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of 40 clusters using five iterations of k-means."""
    return cluster_embeddings(read_embeddings(spark, data_dir)).per_vector()
