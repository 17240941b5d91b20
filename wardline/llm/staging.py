"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    transform,
)

from wardline.functions.columns import quoted
from wardline.llm.batches import slice_by_bytes, rebatch_by_key
from wardline.sources.workspace import write_and_read

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_WRITERS_LOCK = Lock()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it, by default to the shared directory, and reading it back.

    Downstream stages then survive executor loss and are planned using the table's actual size.
    The upstream shuffle files are no longer needed, so shuffle cleanup is enabled for the write.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return write_and_read(rows, path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The last concurrent writer to exit restores the original setting."""
    with _WRITERS_LOCK:
        n_writers, original_setting = _WRITERS.get(spark) or (
            0,
            spark.conf.get(_FREE_SHUFFLES),
        )
        spark.conf.set(_FREE_SHUFFLES, "true")
        _WRITERS[spark] = n_writers + 1, original_setting
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            if n_writers := _WRITERS.pop(spark)[0] - 1:
                _WRITERS[spark] = n_writers, original_setting
            else:
                spark.conf.set(_FREE_SHUFFLES, original_setting)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows sharing an id, the one whose text sorts last is
    kept, with the other columns breaking ties. Only rows with duplicate ids are shuffled in full.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = store(duplicate_ids)
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    deduplicated_docs = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    return unique_docs.unionByName(deduplicated_docs.select("row.*")).select(
        *map(quoted, docs.columns)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the texts and a narrow table that grows with the corpus.

    The table is never broadcast, so a run on a sample has the same plan and per-row cost as the full job.
    Each task builds a hash table from its partition, and the texts are streamed without being sorted.
    """
    return rows.hint("shuffle_hash")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _text_as_binary() -> Column:
    """Return ``text`` cast to binary, treating null as empty.

    Spark sends 64 MB Arrow batches by default, and both the JVM and the worker hold several of them
    off-heap. This sets an 8 MB limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "8m")
    return text_or_empty().cast("binary")


def text_bytes(docs: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes, treating null text as empty.

    Applies ``deduplicate_by_id`` unless ``keep_repeats`` is set. Rows with a null id are always dropped.
    """
    docs = docs.select("doc_id", "text")
    docs = docs.where("doc_id IS NOT NULL") if keep_repeats else deduplicate_by_id(docs)
    return docs.select(col("doc_id").cast("long"), _text_as_binary().alias("text"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_text(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to the bytes of ``text`` in slices of about 1 MB, treating null as empty."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(texts[rows]) for texts in arrays for rows in slice_by_bytes(texts))

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(_text_as_binary())


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, which is much cheaper than one call per small group.

    The caller must bound the group size.
    """
    sorted_rows = rows.repartition(key).sortWithinPartitions(key)
    return sorted_rows.mapInArrow(
        lambda batches: map(func, rebatch_by_key(batches, key, batch_rows)), schema
    )
