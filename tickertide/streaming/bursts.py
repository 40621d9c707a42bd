"""Detect bursts of stock mentions in a stream of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from tickertide.functions.dates import SECONDS_PER_DAY
from tickertide.operators.bursts import (
    MAX_GAP_SECONDS,
    MIN_BURST_POSTS,
    build_burst_fragments,
    merge_bursts,
)
from tickertide.operators.mentions import SymbolMatcher
from tickertide.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources.stored import StoredTable
from tickertide.streaming.base import StreamJob
from tickertide.streaming.mentions import OnTimeMentionTable


class _DailyBurstTable(StoredTable):
    schema = build_schema(
        symbol=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        post_count=LONG,
        mention_count=LONG,
        post_date=DATE,
    )
    key = ("symbol", "first_at")
    folders_by = "post_date"


def _has_min_burst_posts() -> Column:
    return col("post_count") >= MIN_BURST_POSTS


def _is_near_midnight() -> Column:
    start, end = (
        pmod(unix_seconds(c), lit(SECONDS_PER_DAY)) for c in ("first_at", "last_at")
    )
    return (start <= MAX_GAP_SECONDS) | (end >= SECONDS_PER_DAY - MAX_GAP_SECONDS)


class MentionBurstJob(StreamJob):
    """Sessionizes each stock's on-time posts into bursts separated by inactivity gaps.

    Posts may arrive out of order. Stored bursts are split at midnight and merged on read, so a
    micro-batch rewrites only its own date partitions, however long a burst lasts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.mentions = OnTimeMentionTable(spark, f"{folder}/mentions")
        self.bursts = _DailyBurstTable(spark, f"{folder}/bursts")

    def run(self, posts: DataFrame, matcher: SymbolMatcher) -> None:
        """Create, extend and merge bursts using the posts that arrived since the last run."""

        def write_batch(batch_df: DataFrame, _load_id: str) -> None:
            days = self.mentions.take_in(batch_df, matcher)
            fragments = build_burst_fragments(
                self.mentions.read_days(days), "post_date"
            )
            bursts = merge_bursts(fragments, "post_date")
            self.bursts.replace_days(
                bursts.filter(_has_min_burst_posts() | _is_near_midnight()), days
            )

        self._drain(
            "bursts",
            posts.select("post_id", "created_at", "retrieved_at", "title"),
            write_batch,
        )

    def read(self) -> DataFrame:
        """Return all bursts with at least ``MIN_BURST_POSTS`` posts, including ongoing ones."""
        daily_bursts = self.bursts.read().drop("post_date")
        merged = merge_bursts(daily_bursts.filter(_is_near_midnight())).filter(
            _has_min_burst_posts()
        )
        return daily_bursts.filter(~_is_near_midnight()).unionByName(merged)
