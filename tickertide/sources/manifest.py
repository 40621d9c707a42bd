"""A manifest of ingested files, so incremental loads never reread a loaded file."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickertide.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources import landed
from tickertide.sources.files import ProgressLog
from tickertide.sources.stored import StoredTable


class FileManifest(StoredTable):
    """A table with one row per landed file and its batch number (``delivery``).

    A file that lands again with a different size or modification time is treated as new. Files
    must land atomically, e.g. via a rename. Names starting with a dot or underscore are ignored.
    """

    schema = build_schema(
        kind=STRING, path=STRING, length=LONG, modified_at=TIMESTAMP, delivery=INT
    )
    key = ("kind", "path", "length", "modified_at")

    def deliveries(self, **landing_dirs: str) -> Iterator[FileBatch]:
        """Yield any pending batch from an interrupted run, then a batch of all new files.

        ``landing_dirs`` maps each file kind to its landing directory. A batch is marked as loaded
        when the iterator advances. Its file list is persisted first, so a retry gets the same files.
        """
        listed_log = self.notes("listed")
        loaded_log = self.notes("loaded")
        batch_number = len(loaded_log.names()) + 1
        if str(batch_number) in listed_log:
            yield self._delivery(batch_number, is_retry=True)
            loaded_log.record(str(batch_number))
            batch_number += 1
        listings = (
            landed.list_files(self.spark, directory).withColumn("kind", lit(kind))
            for kind, directory in landing_dirs.items()
        )
        new_files_df = self._missing_from(
            self.read(), reduce(DataFrame.union, listings)
        )
        self.append(
            new_files_df.withColumn("delivery", lit(batch_number)).hint("rebalance")
        )
        listed_log.record(str(batch_number))
        yield self._delivery(batch_number, is_retry=False)
        loaded_log.record(str(batch_number))

    def notes(self, log_name: str) -> ProgressLog:
        """Return the named progress log for this manifest."""
        return ProgressLog(self.spark, f"{self.path}/_notes/{log_name}")

    def _delivery(self, batch_number: int, is_retry: bool) -> FileBatch:
        batch_df = self.read().filter(col("delivery") == batch_number)
        return FileBatch(
            self,
            batch_number,
            dict(batch_df.groupBy("kind").count().collect()),
            is_retry,
        )


@dataclass(frozen=True)
class FileBatch:
    """The new files discovered in one run. ``counts`` maps each kind present to its file count."""

    manifest: FileManifest
    number: int
    counts: dict[str, int]
    is_retry: bool

    @property
    def load_id(self) -> str:
        """The idempotency key that tables use to detect a retry of this batch."""
        return f"delivery-{self.number}"

    def notes(self, log_name: str) -> ProgressLog:
        """Return the named progress log for this batch, which persists across retries."""
        return self.manifest.notes(f"{self.load_id}/{log_name}")

    def files(self, kind: str) -> DataFrame:
        """Return ``path``, ``length`` and ``modified_at`` for this batch's files of one kind."""
        condition = (col("delivery") == self.number) & (col("kind") == kind)
        return self.manifest.read().filter(condition).drop("kind", "delivery")

    def paths(self, kind: str) -> list[str]:
        """Collect the file paths of one kind. Intended for kinds with a few large files."""
        return (
            landed.collect_escaped_paths(self.files(kind))
            if kind in self.counts
            else []
        )

    def feed_lines(self) -> DataFrame:
        """Read the ``feed`` files, continuing the line ID sequence from earlier batches."""
        last_id_log = self.manifest.notes("last_line_ids")
        entries = (map(int, entry.split()) for entry in last_id_log.finished())
        previous_max_id = max(
            (
                last_id
                for batch_number, last_id in entries
                if batch_number < self.number
            ),
            default=0,
        )
        paths = self.paths("feed")
        lines_df, line_count = landed.read_feed_files(
            self.manifest.spark, paths, previous_max_id + 1
        )
        if line_count:
            last_id_log.record(f"{self.number} {previous_max_id + line_count}")
        return lines_df
