"""A persistent log of files arriving in a landing directory, and a streaming source that reads from it.

New files are discovered by a Spark job that anti-joins the directory listing with the log. A stream then only
needs the latest entry number as its offset, and no process has to hold every file name in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from wardline.sources import filesystem
from wardline.sources.listing import (
    READ_SCHEMA,
    as_deliveries,
    list_files,
    read_files,
    share_out,
)
from wardline.sources.stored import CommitLog, find_committed_folder
from wardline.sources.workspace import write_and_read


@dataclass(frozen=True)
class ArrivalLog:
    """A log at ``path`` in which each entry lists the files that ``arrived`` in ``folder`` since the previous entry.

    Each file is identified by its path and appears in exactly one entry. Entries also compact the ``known`` paths
    as ``KeyedTable`` does, so each poll reads only a few entries. The log supports one writer at a time.
    """

    spark: SparkSession
    folder: str
    path: str

    def record(self) -> int:
        """Commit an entry if there are new files or the log is empty, and return the number of entries."""
        commit_log = CommitLog(self.spark, self.path)
        new_files, n_entries = (
            list_files(self.spark, filesystem.qualify_path(self.spark, self.folder)),
            commit_log.count(),
        )
        if n_entries:
            new_files = write_and_read(
                new_files.join(
                    self._known(commit_log.live_folders()), "file_path", "left_anti"
                )
            )
            if new_files.isEmpty():
                return n_entries

        def write_entry(entry_dir: str) -> None:
            share_out(new_files).write.parquet(f"{entry_dir}/arrived")
            dirs_to_compact = commit_log.absorbed_by(n_entries + 1)
            (
                new_files.union(self._known(dirs_to_compact))
                if dirs_to_compact
                else new_files
            ).hint("rebalance").write.parquet(f"{entry_dir}/known")

        commit_log.commit(n_entries + 1, write_entry)
        return n_entries + 1

    def keep_recording(self, interval: str) -> StreamingQuery:
        """Poll the directory for new files every ``interval``, such as '1 minute', until the query is stopped."""
        stream_writer = (
            self.spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .writeStream
        )
        return (
            stream_writer.foreachBatch(lambda *_: self.record())
            .trigger(processingTime=interval)
            .start()
        )

    def stream(self) -> DataFrame:
        """Stream the files of all existing and future entries as rows of ``file_path, body, received_at``."""
        self.spark.dataSource.register(_ArrivalLogDataSource)
        paths = {
            name: filesystem.qualify_path(self.spark, getattr(self, name))
            for name in ("folder", "path")
        }
        return as_deliveries(
            self.spark.readStream.format(_ArrivalLogDataSource.name())
            .options(**paths)
            .load()
        )

    def _known(self, entry_dirs: list[str]) -> DataFrame:
        return self.spark.read.schema("file_path string").parquet(
            *(f"{entry_dir}/known" for entry_dir in entry_dirs)
        )


class _ArrivalLogDataSource(DataSource):
    def schema(self) -> str:
        return READ_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ArrivalLogStreamReader(self.options["folder"], self.options["path"])


class _ArrivalLogStreamReader(DataSourceStreamReader):
    """Stream reader in which each task reads the files listed in one Parquet part of an entry's manifest."""

    def __init__(self, folder: str, log_path: str) -> None:
        self._folder = folder
        self._log = log_path
        self._latest = 0

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        while self._entry(self._latest + 1):
            self._latest += 1
        return {"entry": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        manifest_dirs = [
            f"{self._entry(entry_no + 1)}/arrived"
            for entry_no in range(start["entry"], end["entry"])
        ]
        part_files = [
            f"{manifest_dir}/{name}"
            for manifest_dir in manifest_dirs
            for name in filesystem.arrow_names(manifest_dir)
            if name.endswith(".parquet")
        ]
        return list(map(InputPartition, part_files or [None]))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            fs, path = filesystem.resolve_arrow_path(partition.value)
            with pq.ParquetFile(path, filesystem=fs) as manifest:
                yield from read_files(self._folder, manifest.iter_batches())

    def _entry(self, entry_no: int) -> str | None:
        return find_committed_folder(self._log, entry_no, filesystem.arrow_names)
