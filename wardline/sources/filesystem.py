"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can write to."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Limit the chunk size: bytes are sent to the JVM as text, which takes several times the space.
_BYTES_PER_CALL = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a path from ``qualify_path`` to a PyArrow filesystem and path.

    Intended for tasks, which have no Hadoop client. Supports local, HDFS, S3, GCS and Azure paths.
    """
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def arrow_names(folder: str) -> list[str]:
    """List a fully qualified directory like ``list_names``, but without a SparkSession."""
    fs, path = resolve_arrow_path(folder)
    return sorted(
        info.base_name
        for info in fs.get_file_info(FileSelector(path, allow_not_found=True))
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class _HadoopStreamWriter(io.RawIOBase):
    def __init__(self, stream) -> None:
        self._stream = stream

    def writable(self) -> bool:
        return True

    def write(self, content: bytes) -> int:
        for offset in range(0, len(content), _BYTES_PER_CALL):
            self._stream.write(bytes(content[offset : offset + _BYTES_PER_CALL]))
        return len(content)


@contextmanager
def create(spark: SparkSession, path: str) -> Iterator[io.RawIOBase]:
    """Create a file and yield a writable binary stream. Never overwrites an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        yield _HadoopStreamWriter(stream)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Never overwrites an existing file."""
    with create(spark, path) as file:
        file.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents. Local or mounted files bypass the JVM, which transfers only a few MB/s."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        return Path(fs.makeQualified(hadoop_path).toUri().getPath()).read_bytes()
    with closing(fs.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b""))
