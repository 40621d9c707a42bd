"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VERSION_DIR_PATTERN = re.compile(r"v([0-9]+)")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a directory."""
    # With the default attempt ID, the commit would also publish leftover output from a killed run.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.parquet(path, "append")


@dataclass(frozen=True)
class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate(self.path)
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._locate(self.path)
        return file_system.exists(path)

    def matches(self) -> list[str]:
        """Return the fully qualified paths that match this path or glob pattern."""
        file_system, path = self._locate(self.path)
        statuses = file_system.globStatus(file_system.makeQualified(path)) or ()
        return [status.getPath().toString() for status in statuses]

    def size_bytes(self) -> int:
        """Return the total size of all files at or under this path."""
        file_system, path = self._locate(self.path)
        return file_system.getContentSummary(path).getLength()

    def _locate(self, path_str: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path_str)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete it on exit."""
    temp_dir = Folder(spark, f"{parent.rstrip('/')}/run-{uuid.uuid4().hex}")
    file_system, path = temp_dir._locate(temp_dir.path)
    file_system.mkdirs(path)
    try:
        yield temp_dir.path
    finally:
        file_system.delete(path, True)


class ProgressLog(Folder):
    """A persistent log of a job's completed steps.

    Each step is an empty marker file, so recording it is atomic.
    """

    def finished(self) -> set[str]:
        """Return the completed steps."""
        return {unquote(name) for name in self.names()}

    def __contains__(self, step: str) -> bool:
        file_system, marker = self._marker(step)
        return file_system.exists(marker)

    def record(self, step: str) -> None:
        """Mark a step as completed. This operation is idempotent."""
        file_system, marker = self._marker(step)
        file_system.createNewFile(marker)

    def _marker(self, step: str):
        return self._locate(f"{self.path}/{quote(step, safe='')}")


class VersionedDirectory(Folder):
    """An output directory where each overwrite creates a version: ``v00001``, ``v00002``, etc.

    The current version is the latest with a marker in its ``_complete`` directory, so an
    interrupted write leaves the previous version active. Cleanup of superseded versions is left to
    the storage retention policy. Concurrent writers are not supported.
    """

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(
            (
                version_path
                for version_path in self.copies()
                if self.marks(version_path)
            ),
            None,
        )

    def copies(self) -> list[str]:
        """Return the paths of all versions, including uncommitted ones, newest first."""
        return list(map(self._copy, self._numbers()))

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, newest first."""
        version_paths = self.copies()
        current_path = self.current()
        return (
            version_paths[version_paths.index(current_path) + 1 :]
            if current_path
            else []
        )

    def marks(self, version_path: str) -> set[str]:
        """Return a version's commit markers, or an empty set if it is uncommitted."""
        return self._completion(version_path).finished()

    def mark(self, version_path: str, marker: str) -> None:
        """Add a commit marker to a fully written version."""
        self._completion(version_path).record(marker)

    @contextmanager
    def next_copy(self, marker: str = "full") -> Iterator[str]:
        """Yield a new version path and commit it if the block exits without an error."""
        version_path = self._copy(max(self._numbers(), default=0) + 1)
        yield version_path
        self.mark(version_path, marker)

    @contextmanager
    def safeguard(self, write_fn: Callable[[str], None]) -> Iterator[str]:
        """Write a recovery version with ``write_fn`` and keep it only if the block raises."""
        with self.next_copy() as version_path:
            write_fn(version_path)
        yield version_path
        # Delete the markers first so a partially deleted version is never treated as current.
        for directory in (self._completion(version_path).path, version_path):
            file_system, path = self._locate(directory)
            file_system.delete(path, True)

    def _numbers(self) -> list[int]:
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, self.names()))
        return sorted((int(match[1]) for match in matches), reverse=True)

    def _copy(self, version: int) -> str:
        return f"{self.path}/v{version:05d}"

    def _completion(self, version_path: str) -> ProgressLog:
        return ProgressLog(self.spark, f"{version_path}/_complete")
