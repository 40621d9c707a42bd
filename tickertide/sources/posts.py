"""Persistent post tables. Merging new versions writes only to the affected date partitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    shiftright,
)

from tickertide import schemas
from tickertide.functions.dates import start_of_day
from tickertide.operators import feed, revisions
from tickertide.operators.lookup import Lookup
from tickertide.operators.posts import with_post_date
from tickertide.schemas import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from tickertide.sources.files import ProgressLog
from tickertide.sources.selection import SELECT_ALL, Selection
from tickertide.sources.stored import StoredTable
from tickertide.workspace import materialize

_ID_BLOCK_BITS = 16


class _IdRangeIndex(StoredTable):
    """Min/max post ID ranges by ID block and date. A block and date can have several ranges."""

    schema = build_schema(block=LONG, post_date=DATE, first_id=LONG, last_id=LONG)


class _SeenLineTable(StoredTable):
    """The feed lines that have been a post's latest version, whether or not they changed it."""

    schema = build_schema(
        post_id=LONG, landed_at=TIMESTAMP, line_id=LONG, post_date=DATE
    )
    folders_by = "post_date"


def _id_block() -> Column:
    return shiftright("post_id", _ID_BLOCK_BITS).alias("block")


def _is_update() -> Column:
    return col("last_change") == "updated"


def _id_range_aggregates() -> list[Column]:
    return [F.min("post_id").alias("first_id"), F.max("post_id").alias("last_id")]


def _compute_id_ranges(posts: DataFrame) -> DataFrame:
    return posts.groupBy(_id_block(), "post_date").agg(*_id_range_aggregates())


def _compute_changed_ranges(changes: DataFrame) -> DataFrame:
    update_count = count_if(_is_update()).alias("edits")
    return changes.groupBy(_id_block(), "post_date", "old_date").agg(
        *_id_range_aggregates(), update_count
    )


def _count_updates_per_day(ranges: DataFrame) -> dict[date, int]:
    """Count updated posts per changed date. A post whose date changes counts toward both dates."""
    days = array_distinct(array("post_date", coalesce("old_date", "post_date")))
    return dict(
        ranges.withColumn("day", explode(days)).groupBy("day").sum("edits").collect()
    )


class _IndexedPostTable(StoredTable):
    """Posts partitioned by creation date, with an index for lookups by post ID.

    An update can move a post to another partition, so the stored row must be found by ID alone.
    The index maps each ID block to its partitions: one or two when IDs increase over time, and an
    outlier ID adds only one partition to one block. The index is append-only and written before
    the data, so it never misses a post.
    """

    folders_by = day_column = "post_date"

    def days_holding(self, posts: DataFrame) -> list[date]:
        """Return the date partitions that may contain any ``post_id`` in ``posts``."""
        index = self._index()
        ranges = index.read()
        ids = posts.select("post_id", _id_block())
        is_in_range = ids["post_id"].between(ranges["first_id"], ranges["last_id"])
        join_condition = (ranges["block"] == ids["block"]) & is_in_range
        return index.distinct_values(
            ranges.join(ids, join_condition, "left_semi"), col("post_date")
        )

    def _index(self) -> _IdRangeIndex:
        """Return the index stored in the current table version, building it if missing."""
        index = _IdRangeIndex(self.spark, f"{self._writable_copy()}/_id_ranges")
        if index.current_path() is None:
            index.replace(_compute_id_ranges(self.read()))
        return index


class PostTable(_IndexedPostTable):
    """The latest version of each post, populated by ``start`` and ``merge``.

    ``retrieved_at`` is when the post first arrived, and ``last_change`` is ``unchanged`` until a
    merge inserts or updates it.
    """

    schema = extend_schema(schemas.SUBMISSIONS, last_change=STRING, post_date=DATE)
    key = ("post_id",)
    file_rows = 50_000

    def start(self, submissions: DataFrame) -> None:
        """Overwrite the table with the deduplicated posts of an archive."""
        posts = feed.archive_versions(submissions).drop(*feed.VERSION_ORDER).distinct()
        self.replace(with_post_date(posts).withColumn("last_change", lit("unchanged")))
        self._index()

    def merge(
        self, versions: DataFrame, changed_days: ProgressLog | None = None
    ) -> list[date]:
        """Upsert ``feed_versions`` or ``archive_versions`` and return the changed dates.

        The latest feed line takes precedence, and any feed line supersedes the archive, regardless
        of merge order. Dates are logged to ``changed_days`` before the write, so the log is
        complete even if the retry of an interrupted merge is a no-op.
        """
        incoming = materialize(feed.get_latest_with_first_arrival(versions))
        self.repair()
        seen_line_table, days = self._seen_lines(), self.days_holding(incoming)
        ids = Lookup.counted(
            incoming.select("post_id"), incoming.count() if days else 0
        )
        existing, seen = (
            ids.candidates(t.read_days(days), "post_id")
            for t in (self, seen_line_table)
        )
        latest = with_post_date(
            feed.classify_post_changes(
                existing, feed.drop_superseded_versions(incoming, seen)
            )
        )
        if days:
            latest = materialize(latest)
        changes = latest.dropna(subset="last_change")
        ranges = materialize(_compute_changed_ranges(changes))
        update_counts = _count_updates_per_day(ranges)
        days = list(filter(None, update_counts))
        for day in days if changed_days else ():
            changed_days.record(day.isoformat())
        if update_counts:
            self._index().append(ranges)
        seen_line_table.append(latest.filter("is_new_line"))
        self._apply(changes.select(*self.schema.names), update_counts)
        return days

    def _apply(self, changes: DataFrame, update_counts: dict[date, int]) -> None:
        """Rewrite partitions that have updates and append to those that have only inserts."""
        updated_days = [day for day, count in update_counts.items() if count]
        needs_rewrite = self.on_days(updated_days)
        if len(updated_days) < len(update_counts):
            self.append(changes.filter(~needs_rewrite))
        updated_ids = Lookup.counted(
            changes.filter(_is_update()).select("post_id"), sum(update_counts.values())
        )
        unchanged = updated_ids.unmatched(self.read_days(updated_days), "post_id")
        self.replace_days(
            unchanged.unionByName(changes.filter(needs_rewrite)), updated_days
        )

    def _seen_lines(self) -> _SeenLineTable:
        return _SeenLineTable(self.spark, f"{self._writable_copy()}/_seen_lines")


class PostHistory(_IndexedPostTable):
    """Every post version with its validity interval (SCD Type 2), populated by ``add``.

    Intervals are computed at write time, so a point-in-time read scans only the requested
    partitions and needs no shuffle, even if an update moved a post to another partition.
    """

    schema = extend_schema(
        schemas.SUBMISSIONS,
        line_id=LONG,
        landed_at=TIMESTAMP,
        known_from=TIMESTAMP,
        known_until=TIMESTAMP,
        post_date=DATE,
    )
    key = ("post_id", "landed_at")

    def add(self, versions: DataFrame) -> list[date]:
        """Add ``feed_versions`` or ``archive_versions`` and return the rewritten dates.

        Loads are idempotent, and the result does not depend on how versions are batched or ordered.
        """
        incoming = materialize(revisions.with_known_from(versions))
        self.repair()
        ids = Lookup.counted(incoming.select("post_id").distinct(), incoming.count())
        existing = self.read_days(self.days_holding(ids.rows)).join(
            ids.hinted(), "post_id", "semi"
        )
        existing = materialize(existing)
        history = revisions.with_validity_intervals(
            incoming.unionByName(existing.select(*incoming.columns))
        )
        if retention_cutoff := self.horizon():
            history = history.filter(revisions.is_valid_until(retention_cutoff))
        history = materialize(self._conformed(with_post_date(history)))
        diff = (
            history.unionByName(existing)
            .groupBy(*self.schema.names)
            .count()
            .filter("count = 1")
        )
        if days := self.days_of(diff):
            changed = history.filter(self.on_days(days))
            self._index().append(_compute_id_ranges(changed))
            unchanged = self.read_days(days).join(ids.hinted(), "post_id", "anti")
            self.replace_days(unchanged.unionByName(changed), days)
        return days

    def posts(
        self, selection: Selection = SELECT_ALL, before: datetime | None = None
    ) -> DataFrame:
        """Return the selected posts as of ``before`` (exclusive), or their latest versions.

        Raises ``ValueError`` if ``before`` is earlier than the retention cutoff.
        """
        if (
            before
            and (retention_cutoff := self.horizon())
            and before < retention_cutoff
        ):
            raise ValueError(
                f"{self.path} has forgotten what was known before {retention_cutoff.date()}"
            )
        versions = revisions.get_versions_as_of(self.read(selection), before)
        return versions.select(*schemas.SUBMISSIONS.names, "line_id")

    def spans(self) -> DataFrame:
        """Return all versions, with ``known_from`` clamped to the start of the retained history."""
        if retention_cutoff := self.horizon():
            return self.read().withColumn(
                "known_from", greatest("known_from", lit(retention_cutoff))
            )
        return self.read()

    def forget_before(self, day: date) -> list[date]:
        """Permanently delete versions superseded before ``day`` and return the rewritten dates.

        The retention cutoff is recorded first, so readers never see partially purged history.
        """
        self._horizons().record(day.isoformat())
        self.repair()
        is_retained = revisions.is_valid_until(self.horizon())
        days = self.days_of(self.read().filter(~is_retained))
        self.replace_days(self.read_days(days).filter(is_retained), days)
        return days

    def horizon(self) -> datetime | None:
        """Return the retention cutoff (the earliest readable time), or None if never purged."""
        days = self._horizons().finished()
        return start_of_day(date.fromisoformat(max(days))) if days else None

    def _horizons(self) -> ProgressLog:
        return ProgressLog(self.spark, f"{self.path}/_horizons")
