"""Incrementally update the feature and score tables from the hourly feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.models.trees import SavedTrees
from wardline.operators.features import FEATURES
from wardline.operators.vectors import FeatureVectors
from wardline.plans.refresh import FeatureStore, latest_delivery
from wardline.schema import ANCHOR, LABEL
from wardline.sources.history import HistoryTable
from wardline.sources.stored import CommitLog, KeyedTable
from wardline.streaming.sink import start_foreach_batch


def start_features(
    hours: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that recomputes features only for the patients in each micro-batch.

    A late row can shift an onset and bring arbitrarily old hours into the lookback window, so all rows
    are retained in ``history``. History is committed after the features, so it never includes the batch
    whose features are being computed.
    """
    return start_foreach_batch(hours, path, partial(_update_features, path), every)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table as of the last committed batch."""
    return FeatureStore(spark, f"{path}/features").read().drop("change")


def start_scores(
    hours: DataFrame, path: str, model: SavedTrees, every: str | None = None
) -> StreamingQuery:
    """Start a query like ``start_features`` that also updates ``scores``, without imputation.

    Only the patients affected by each batch are rescored.
    """

    def process_batch(number: int, batch: DataFrame) -> None:
        changed_df = (
            _update_features(path, number, batch).changed_by(number).drop("change")
        )
        scores = model.score(
            FeatureVectors.of(
                changed_df.withColumn("anchor", changed_df[ANCHOR]), FEATURES
            )
        )
        _scores(batch.sparkSession, path).upsert(
            number, scores.withColumnRenamed("anchor", ANCHOR)
        )

    return start_foreach_batch(hours, path, process_batch, every)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores of all patients with features, as of the last committed batch."""
    scores = _scores(spark, path).read().where(f"{LABEL} IS NOT NULL")
    return scores.select("id", LABEL, ANCHOR, "probability", "predicted")


def _update_features(path: str, number: int, batch: DataFrame) -> FeatureStore:
    spark = batch.sparkSession
    store = FeatureStore(spark, f"{path}/features")
    history = HistoryTable(CommitLog(spark, f"{path}/history"))
    store.apply(
        number, batch, history.covering(batch.select("id")) if number > 1 else None
    )
    history.append(number, batch)
    return store


def _scores(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(CommitLog(spark, f"{path}/scores"), latest_delivery)
