"""Mention counts on a stream of posts."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from tickertide import schemas
from tickertide.functions.dates import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    time_bucket,
    utc_day,
    expand_days,
)
from tickertide.operators.mentions import (
    SymbolMatcher,
    as_daily_mentions,
    total_mentions,
)
from tickertide.operators.posts import LATE_AFTER_SECONDS, is_late, with_post_date
from tickertide.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources.files import ProgressLog
from tickertide.sources.selection import SELECT_ALL, SELECT_NONE, Selection
from tickertide.sources.stored import MentionTable, StoredTable, UpsertTable
from tickertide.streaming.base import StreamJob, with_cached_batch
from tickertide.workspace import materialize

TRENDING_WINDOW_SECONDS = SECONDS_PER_HOUR
TRENDING_SLIDE_SECONDS = 15 * SECONDS_PER_MINUTE
MIN_TRENDING_POSTS = 3


def _count_daily_mentions(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    return matcher.mentions(
        posts.withColumn("run_date", utc_day(col("created_at"))), "run_date"
    )


class _CountedPostTable(StoredTable):
    schema = build_schema(post_id=LONG, run_date=DATE)
    key = ("post_id",)
    folders_by = "run_date"


class IncrementalMentionJob(StreamJob):
    """Appends mention counts for new posts to a mention table, counting each post exactly once.

    Duplicates can arrive at any time, so the IDs of counted posts are retained indefinitely for
    deduplication. Each micro-batch reads only the date partitions that it touches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.increments = MentionTable(spark, f"{folder}/mentions")
        self.counted = _CountedPostTable(spark, f"{folder}/counted_posts")

    def run(self, posts: DataFrame, matcher: SymbolMatcher, assets: DataFrame) -> None:
        """Count mentions in the posts that arrived since the last run."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            mentions = materialize(_count_daily_mentions(batch_df, matcher))
            counted_posts = self.counted.read_without(
                load_id, self.counted.days_of(mentions)
            )
            new_mentions = materialize(
                mentions.join(counted_posts, "post_id", "left_anti")
            )
            counts = new_mentions.groupBy("symbol", "run_date").agg(total_mentions())
            self.increments.append_once(as_daily_mentions(counts, assets), load_id)
            self.counted.append_once(
                new_mentions.select("post_id", "run_date").distinct(), load_id
            )

        self._drain(
            "counts", posts.select("post_id", "created_at", "title"), process_batch
        )

    def read(self) -> DataFrame:
        """Return the mention counts per listing and day, summed over all runs."""
        totals = self.increments.read().groupBy(*MentionTable.key).agg(total_mentions())
        return totals.select(*schemas.DAILY_MENTIONS.names)


class _ClosedDayTable(StoredTable):
    schema = build_schema(symbol=STRING, run_date=DATE, mention_count=LONG)
    key = ("symbol", "run_date")
    folders_by = day_column = "run_date"
    symbol_column = "symbol"


class _OpenMentionTable(StoredTable):
    """Mentions that each micro-batch appended to open days, deduplicated when the day closes."""

    schema = build_schema(
        post_id=LONG, symbol=STRING, run_date=DATE, mention_count=LONG
    )
    key = ("post_id", "symbol")
    folders_by = day_column = "run_date"


class _Watermarks(NamedTuple):
    """The earliest open days according to the latest creation time and latest retrieval time."""

    by_creation: date = date.min
    by_retrieval: date = date.min

    def has_closed(self, day: Column) -> Column:
        return day < min(self).isoformat()


class _WatermarkLog(ProgressLog):
    """Records one entry per load that advanced the watermarks, about two per day."""

    def latest(self) -> _Watermarks:
        entries = (
            map(date.fromisoformat, entry.split()[1:]) for entry in self.finished()
        )
        return max((_Watermarks(*days) for days in entries), default=_Watermarks())

    def was_moved_by(self, load_id: str) -> bool:
        return any(entry.split()[0] == load_id for entry in self.finished())

    def move(self, watermarks: _Watermarks, load_id: str) -> None:
        self.record(f"{load_id} {watermarks.by_creation} {watermarks.by_retrieval}")


class _LatePostTable(UpsertTable):
    schema = schemas.extend_schema(schemas.SUBMISSIONS, retrieval_month=DATE)
    key = ("post_id",)
    precedence = ("retrieved_at",)
    folders_by = "retrieval_month"

    def read(self, read_filter: Selection = SELECT_ALL) -> DataFrame:
        return super().read(read_filter).drop(self.folders_by)

    def upsert(self, df: DataFrame) -> None:
        month = trunc(utc_day(col("retrieved_at")), "month")
        super().upsert(df.withColumn(self.folders_by, month))


def _first_open_day(timestamp_column: str) -> Column:
    return utc_day(
        timestamp_seconds(unix_seconds(timestamp_column) - LATE_AFTER_SECONDS)
    )


class DailyMentionJob(StreamJob):
    """Emits each day's counts once, when on-time posts' event time is an hour past the day's end.

    A single post dated after its retrieval time could close days that are still receiving data.
    So a day also stays open until retrieval time is an hour past its end, or ``finish`` is called.

    Each micro-batch appends its mentions to the open days without reading them. A day's mentions
    are read once, when it closes. Its partition is then marked as expired and listed by
    ``open_mentions.expired_paths()`` for storage cleanup.

    Late posts go to ``late_posts`` for a batch recount. So do on-time posts that arrive after their
    day was emitted, which happens only if files arrive out of retrieval order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.closed_days = _ClosedDayTable(spark, f"{folder}/closed_days")
        self.open_mentions = _OpenMentionTable(spark, f"{folder}/open_mentions")
        self.late_posts = _LatePostTable(spark, f"{folder}/late_posts")
        self.clocks = _WatermarkLog(spark, f"{folder}/clocks")

    def run(self, posts: DataFrame, matcher: SymbolMatcher) -> None:
        """Process posts that arrived since the last run and write counts for newly closed days."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            if self.clocks.was_moved_by(load_id):
                return
            previous = self.clocks.latest()
            batch_watermarks = batch_df.agg(
                F.max(when(~is_late(), _first_open_day("created_at"))),
                F.max(_first_open_day("retrieved_at")),
            ).first()
            updated = _Watermarks(
                *map(max, previous, (d or date.min for d in batch_watermarks))
            )
            needs_recount = is_late() | previous.has_closed(utc_day(col("created_at")))
            self.late_posts.upsert(batch_df.filter(needs_recount))
            mentions = _count_daily_mentions(batch_df.filter(~needs_recount), matcher)
            if min(updated) > min(previous):
                mentions = materialize(mentions)
                self._close_days(mentions, updated, load_id)
            self.open_mentions.append(
                mentions.filter(~updated.has_closed(col("run_date")))
            )
            # Advance the watermarks last so that a retried load classifies its posts the same way.
            if updated != previous:
                self.clocks.move(updated, load_id)

        self._drain("counts", posts, with_cached_batch(process_batch))

    def finish(self) -> None:
        """Flush the days waiting only on the retrieval watermark, once no more posts will arrive."""
        by_creation, by_retrieval = self.clocks.latest()
        if by_creation > by_retrieval:
            watermarks = _Watermarks(by_creation, by_creation)
            load_id = f"finish-{by_creation}"
            self._close_days(self.open_mentions.read(SELECT_NONE), watermarks, load_id)
            self.clocks.move(watermarks, load_id)

    def read(self, read_filter: Selection = SELECT_ALL) -> DataFrame:
        """Return the mention counts per symbol and closed day."""
        return self.closed_days.read(read_filter)

    def _close_days(
        self, new_mentions: DataFrame, watermarks: _Watermarks, load_id: str
    ) -> None:
        """Write final counts, then expire the days' open partitions, so a retry adds no rows."""
        days = [
            day
            for day in self.open_mentions.days()
            if day < min(watermarks).isoformat()
        ]
        closed_day_mentions = new_mentions.filter(
            watermarks.has_closed(col("run_date"))
        )
        mentions = (
            self.open_mentions.read_days(days)
            .unionByName(closed_day_mentions)
            .distinct()
        )
        counts = mentions.groupBy(*_ClosedDayTable.key).agg(total_mentions())
        self.closed_days.append_once(counts, load_id)
        self.open_mentions.retire_days(days)


class OnTimeMentionTable(StoredTable):
    """One row per on-time post and symbol, used to recompute the results affected by new posts."""

    schema = build_schema(
        post_id=LONG,
        symbol=STRING,
        created_at=TIMESTAMP,
        mention_count=LONG,
        post_date=DATE,
    )
    key = ("post_id", "symbol")
    folders_by = "post_date"

    def take_in(self, posts: DataFrame, matcher: SymbolMatcher) -> list[date]:
        """Append mentions from previously unseen posts and return the days that have mentions."""
        mentions = matcher.mentions(posts.filter(~is_late()), "created_at")
        return self.append_new(materialize(with_post_date(mentions)))


class _WindowCountTable(StoredTable):
    schema = build_schema(
        window_start=TIMESTAMP,
        symbol=STRING,
        post_count=LONG,
        mention_count=LONG,
        day=DATE,
    )
    key = ("window_start", "symbol")
    folders_by = "day"


class TrendingSymbolJob(StreamJob):
    """Maintains one-hour sliding window counts for symbols mentioned in several on-time posts.

    Posts may arrive out of order: each micro-batch recomputes the windows of the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.mentions = OnTimeMentionTable(spark, f"{folder}/mentions")
        self.windows = _WindowCountTable(spark, f"{folder}/windows")

    def run(self, posts: DataFrame, matcher: SymbolMatcher) -> None:
        """Update the windows that contain newly arrived posts."""

        def process_batch(batch_df: DataFrame, _load_id: str) -> None:
            # A window that starts before midnight can include posts from the next day.
            days = expand_days(self.mentions.take_in(batch_df, matcher), -1)
            windows = _compute_window_counts(
                self.mentions.read_days(expand_days(days, 1))
            )
            self.windows.replace_days(windows.filter(self.windows.on_days(days)), days)

        self._drain(
            "counts",
            posts.select("post_id", "created_at", "retrieved_at", "title"),
            process_batch,
        )

    def read(self) -> DataFrame:
        """Return the trending symbols for every window, including open windows."""
        return self.windows.read().drop("day")


def _compute_window_counts(mentions: DataFrame) -> DataFrame:
    """Compute window counts, pre-aggregating per slide so that only partial sums are exploded."""
    slide = time_bucket(col("created_at"), TRENDING_SLIDE_SECONDS).alias("slide")
    earlier_slides = TRENDING_WINDOW_SECONDS // TRENDING_SLIDE_SECONDS - 1
    window_start = timestamp_seconds(col("first_slide") * TRENDING_SLIDE_SECONDS)
    return (
        mentions.groupBy("symbol", slide)
        .agg(count("*").alias("post_count"), total_mentions())
        .withColumn(
            "first_slide", explode(sequence(col("slide") - earlier_slides, "slide"))
        )
        .groupBy(window_start.alias("window_start"), "symbol")
        .agg(F.sum("post_count").alias("post_count"), total_mentions())
        .filter(col("post_count") >= MIN_TRENDING_POSTS)
        .withColumn("day", utc_day(col("window_start")))
    )
