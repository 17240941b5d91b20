"""Full history of the hourly feed, with file-level id ranges to look up patients without a full scan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.schema import FEED_SPEC
from wardline.settings import HISTORY_FILE_ROWS
from wardline.sources.stored import CommitLog


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table of numbered batches, compacted as in ``KeyedTable``.

    ``ranges`` stores the min and max id of each file in ``rows`` for data skipping.
    """

    commits: CommitLog

    def append(self, number: int, batch: DataFrame) -> None:
        """Append batch ``number`` idempotently. A very long stay is split across several files and tasks."""
        reader = self.commits.spark.read.schema(batch.schema)
        sort_cols = [FEED_SPEC.key, *FEED_SPEC.order]

        def write_commit(folder: str) -> None:
            paths_to_compact = [
                f"{prev_folder}/rows"
                for prev_folder in self.commits.absorbed_by(number)
            ]
            df = (
                batch.union(reader.parquet(*paths_to_compact))
                if paths_to_compact
                else batch
            )
            writer = (
                df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write
            )
            writer.option(
                "maxRecordsPerFile", HISTORY_FILE_ROWS.of(batch.sparkSession)
            ).parquet(f"{folder}/rows")
            by_file = reader.parquet(f"{folder}/rows").groupBy("_metadata.file_name")
            by_file.agg(
                F.min(FEED_SPEC.key).alias("low"), F.max(FEED_SPEC.key).alias("high")
            ).write.parquet(f"{folder}/ranges")

        self.commits.commit(number, write_commit)

    def covering(self, patients: DataFrame) -> DataFrame:
        """Return all rows of the files whose id range includes any of the given patients.

        Only per-file metadata is collected to the driver.
        """
        spark = self.commits.spark
        folders = self.commits.live_folders()
        files = [
            (folder, row)
            for folder in folders
            for row in spark.read.parquet(f"{folder}/ranges").collect()
        ]
        min_ids, max_ids = (
            np.array([row[bound] for _, row in files], np.int64)
            for bound in ("low", "high")
        )

        def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            has_match = np.zeros(len(min_ids), bool)
            for batch in batches:
                ids = np.sort(batch[FEED_SPEC.key].to_numpy())
                has_match |= ids.searchsorted(min_ids) < ids.searchsorted(
                    max_ids, "right"
                )
            yield pa.record_batch({"file_no": np.flatnonzero(has_match)})

        matched_files = [
            files[idx]
            for (idx,) in patients.mapInArrow(match_files, "file_no long")
            .distinct()
            .collect()
        ]
        schema = spark.read.parquet(f"{folders[0]}/rows").schema
        return spark.read.schema(schema).parquet(
            *(f"{folder}/rows/{row.file_name}" for folder, row in matched_files)
        )
