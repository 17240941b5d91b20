"""Parquet tables with atomic replace, append and upsert.

Each write goes to a new directory and becomes visible only once its commit marker exists. An
interrupted job leaves an uncommitted directory that readers ignore, and a rerun skips completed
commits. Nothing is deleted, so concurrent reads are safe. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import filesystem

_COMMIT_MARKER = ".done"


def find_committed_folder(
    path: str, number: int, list_names: Callable[[str], list[str]]
) -> str | None:
    """Return the data directory of commit ``number``, or None if it hasn't been committed."""
    attempts_dir = f"{path}/{number:08d}"
    markers = [
        name for name in list_names(attempts_dir) if name.endswith(_COMMIT_MARKER)
    ]
    return (
        f"{attempts_dir}/{markers[0].removesuffix(_COMMIT_MARKER)}" if markers else None
    )


@dataclass(frozen=True)
class CommitLog:
    """A log of immutable commit directories under ``path``, numbered consecutively from 1."""

    spark: SparkSession
    path: str

    def folder(self, number: int) -> str | None:
        return find_committed_folder(
            self.path, number, partial(filesystem.list_names, self.spark)
        )

    def count(self) -> int:
        """Count commits by binary search, since a long-running stream has too many to list."""
        upper_bound = 1
        while self.folder(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: self.folder(number) is None
        )

    def latest(self) -> int:
        if not (count := self.count()):
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return count

    def absorbed_by(self, number: int) -> list[str]:
        """Return the earlier commit directories to compact into commit ``number``; see ``KeyedTable``."""
        return [
            self.folder(prev)
            for prev in sorted(
                set(_get_covering_commits(number - 1))
                - set(_get_covering_commits(number))
            )
        ]

    def live_folders(self) -> list[str]:
        """Return the directories in the current snapshot of a compacted table.

        Other data directories may be deleted, but all commit markers must be kept.
        """
        return [self.folder(number) for number in _get_covering_commits(self.latest())]

    def commit(self, number: int, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a new directory and commit it. No-op if ``number`` is already committed."""
        if self.folder(number):
            return
        if number != 1 and not self.folder(number - 1):
            raise ValueError(
                f"batch {number} can't be stored before batch {number - 1}"
            )
        folder = f"{self.path}/{number:08d}/{uuid.uuid4().hex[:12]}"
        write_fn(folder)
        filesystem.write_bytes(self.spark, folder + _COMMIT_MARKER, b"")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table version and return a DataFrame that reads that version."""
    commits = CommitLog(df.sparkSession, path)
    version = commits.count() + 1
    commits.commit(version, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(commits.folder(version))


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``replace_table``."""
    commits = CommitLog(spark, path)
    return spark.read.parquet(commits.folder(commits.latest()))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserting numbered batches.

    ``merge`` must reduce each key's rows to one row with the same schema, and be commutative and
    associative. To avoid a full table rewrite per batch, batch ``n`` is compacted with just enough
    earlier commits to cover the last ``2**k`` batches, where ``2**k`` is the largest power of two
    that divides ``n``. Each row is therefore rewritten at most ``log2(n)`` times, and a reader
    merges at most that many directories.
    """

    commits: CommitLog
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, number: int, changes: DataFrame) -> None:
        """Upsert ``changes`` as batch ``number``. Replaying a committed batch is a no-op."""

        def write_commit(folder: str) -> None:
            df = changes
            if folders_to_compact := self.commits.absorbed_by(number):
                df = df.unionByName(
                    self.commits.spark.read.schema(df.schema).parquet(
                        *folders_to_compact
                    )
                )
            self.merge(df).write.parquet(folder)

        self.commits.commit(number, write_commit)

    def live_folders(self) -> list[str]:
        return self.commits.live_folders()

    def read(self) -> DataFrame:
        folders = self.live_folders()
        df = self.commits.spark.read.parquet(*folders)
        return df if len(folders) == 1 else self.merge(df)


def _get_covering_commits(number: int) -> list[int]:
    """Return the commits that together contain batches 1 to ``number``, e.g. [13, 12, 8] for 13."""
    return [number, *_get_covering_commits(number & (number - 1))] if number else []
