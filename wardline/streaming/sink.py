"""Incrementally aggregate a stream into a stored table with exactly-once semantics.

Each job reduces a micro-batch to one partial aggregate per key, and these can be merged in any
order. As a result, there is no watermark to drop late rows, hot keys are pre-aggregated before the
shuffle, and state is kept in the table itself instead of being duplicated in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.sources.stored import CommitLog, KeyedTable

DataFrameTransform = Callable[[DataFrame], DataFrame]


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[int, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's 1-based number and DataFrame.

    An unfinished batch is replayed on restart. ``every`` is the trigger interval, such as '1 minute';
    if None, the query processes all available input and stops.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch_id + 1, batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{path}/_stream").start()


@dataclass(frozen=True)
class IncrementalTable:
    """A table maintained incrementally from a stream.

    ``prepare`` maps input rows to state rows, ``merge`` aggregates them by key, and ``present``
    converts the merged state to the output.
    """

    prepare: DataFrameTransform
    merge: DataFrameTransform
    present: DataFrameTransform

    def start(
        self, stream: DataFrame, path: str, every: str | None = None
    ) -> StreamingQuery:
        def process_batch(number: int, batch: DataFrame) -> None:
            self._stored(batch.sparkSession, path).upsert(number, self.prepare(batch))

        return start_foreach_batch(stream, path, process_batch, every)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream is running."""
        return self.present(self._stored(spark, path).read())

    def catch_up(self, stream: DataFrame, path: str) -> DataFrame:
        """Process all input received since the last run and return the updated table."""
        self.start(stream, path).awaitTermination()
        return self.read(stream.sparkSession, path)

    def _stored(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(CommitLog(spark, path), self.merge)
