"""Two-pass exact deduplication using a Bloom filter.

Texts are compared by SHA-256 digest after ASCII lowercasing; null is treated as empty. The first
pass builds a filter of potentially duplicated digests. The second shuffles and compares only the
rows that match the filter, and passes all other rows through.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, lower, pmod, struct

from wardline.llm.bloom import build_duplicate_filter
from wardline.llm.staging import disable_broadcast, map_text, store
from wardline.settings import get_shuffle_partitions


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    The largest id in each duplicate group is kept. Duplicate rows each count towards ``group_size`` and
    get the same ``kept`` flag. Null ids sort first. Long texts are hashed without truncation. Other columns
    are ignored, and empty input returns an empty result.
    """
    digests = _materialize_digests(docs)
    is_candidate = arrow_udf(build_duplicate_filter(digests), "boolean")("digest")
    unique_rows = digests.where(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )

    # Salt the key to avoid skew from large groups. Only the per-salt aggregates are combined in one task.
    salt = pmod(F.hash("doc_id"), get_shuffle_partitions(docs.sparkSession))
    salted = digests.where(is_candidate).withColumn("salt", salt)
    digest_window = Window.partitionBy("digest")
    group_stats = (
        salted.groupBy("digest", "salt")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .withColumns(
            {
                "keep_id": F.max("keep_id").over(digest_window),
                "group_size": F.sum("group_size").over(digest_window),
            }
        )
    )
    return unique_rows.unionByName(
        salted.join(group_stats, ["digest", "salt"]).drop("salt")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, from the rows ``mark_exact_copies`` keeps."""
    digests = _materialize_digests(docs)
    may_be_duplicate = build_duplicate_filter(digests)
    candidates = digests.where(arrow_udf(may_be_duplicate, "boolean")("digest"))
    keep_ids = store(
        candidates.groupBy("digest").agg(F.max("doc_id")).toDF("keep_digest", "keep_id")
    )

    def compute_candidate_digests(texts: pa.Array) -> pa.Array:
        # Hash and probe the filter in one UDF so each task needs one Python worker instead of two.
        batch_digests = _hash_texts(texts)
        return pc.if_else(may_be_duplicate(batch_digests), batch_digests, None)

    rows = docs.select(
        struct("*").alias("row"),
        map_text(compute_candidate_digests, "binary").alias("digest"),
    )
    join_condition = expr("digest = keep_digest AND row.doc_id <=> keep_id")
    deduplicated = (
        rows.where("digest IS NOT NULL")
        .join(disable_broadcast(keep_ids), join_condition, "left_semi")
        .dropDuplicates(["digest"])
    )
    return rows.where("digest IS NULL").union(deduplicated).select("row.*")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return store(docs.select("doc_id", map_text(_hash_texts, "binary").alias("digest")))


def _hash_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.lower()).digest() for text in texts.to_pylist()],
        pa.binary(),
    )
