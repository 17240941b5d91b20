"""Ingest and score patient files as they arrive in a landing directory; see ``stream_folder``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from wardline.models.trees import SavedTrees
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.plans.loading import labelled_panel
from wardline.plans.scoring import file_features, file_stays
from wardline.sources.patient_files import (
    bad_lines,
    file_verdicts,
    parse_by_file,
    rejected_files,
)
from wardline.sources.stored import CommitLog
from wardline.streaming.sink import IncrementalTable, start_foreach_batch


def start_ingest(
    files: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each labelled file's panel to a table and quarantines invalid input.

    A batch's panel and quarantine tables are committed atomically, so each file is ingested exactly once.
    Batches are compacted as in ``KeyedTable``, so readers list few directories even for a long-running stream.
    """

    def ingest_batch(batch: DataFrame, prev_folders: list[str], folder: str) -> None:
        spark = batch.sparkSession

        def write_table(name: str, df: DataFrame) -> None:
            if prev_folders:
                df = df.union(
                    spark.read.schema(df.schema).parquet(
                        *(f"{prev}/{name}" for prev in prev_folders)
                    )
                )
            df.write.parquet(f"{folder}/{name}")

        parsed_df = (
            parse_by_file(batch)
            .withColumn("line", expr("if(good, NULL, line)"))
            .persist()
        )
        try:
            write_table("panel", labelled_panel(parsed_df).rows())
            write_table("rejected_files", rejected_files(file_verdicts(parsed_df)))
            write_table("bad_lines", bad_lines(parsed_df))
        finally:
            parsed_df.unpersist()

    def process_batch(number: int, batch: DataFrame) -> None:
        commits = CommitLog(batch.sparkSession, path)
        commits.commit(
            number, partial(ingest_batch, batch, commits.absorbed_by(number))
        )

    return start_foreach_batch(files, path, process_batch, every)


def read_ingested(
    spark: SparkSession,
    path: str,
    table: Literal["panel", "rejected_files", "bad_lines"] = "panel",
) -> DataFrame:
    """Read the current snapshot of a table written by ``start_ingest``."""
    return spark.read.parquet(
        *(f"{folder}/{table}" for folder in CommitLog(spark, path).live_folders())
    )


def build_latest_predictions_table(
    model: SavedTrees, featurize: Callable[[Stays], FeatureVectors] = file_features
) -> IncrementalTable:
    """Build a table of each patient's scored file count and the prediction from their last received file.

    By default, ``featurize`` computes the standard features without imputation; see
    ``BundledTrees.file_inputs`` for an alternative.
    """
    prediction_cols = ("received_at", "file_path", "probability", "predicted")

    def score_files(files: DataFrame) -> DataFrame:
        return model.score(featurize(file_stays(files))).selectExpr(
            "id", *prediction_cols, "1L AS n_files"
        )

    def merge_scores(scores: DataFrame) -> DataFrame:
        latest = F.max(struct(*prediction_cols)).alias("newest")
        return (
            scores.groupBy("id")
            .agg(latest, F.sum("n_files").alias("n_files"))
            .select("id", "newest.*", "n_files")
        )

    def select_output_columns(scores: DataFrame) -> DataFrame:
        return scores.select("id", "file_path", "n_files", "probability", "predicted")

    return IncrementalTable(score_files, merge_scores, select_output_columns)
