"""Entry points that run each streaming job once over the Parquet files in a landing directory.

``folder`` holds the job's checkpoint and output tables and must be the same for every run. The
catalog and word lists come from ``inputs`` and are reloaded on each run. Set
``files_per_increment`` to process a large backlog in several micro-batches instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickertide.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertide.sources.tables import InputTables
from tickertide.streaming.base import read_input_stream
from tickertide.streaming.bursts import MentionBurstJob
from tickertide.streaming.leaderboard import FeedLeaderboardJob
from tickertide.streaming.mentions import (
    DailyMentionJob,
    IncrementalMentionJob,
    TrendingSymbolJob,
)
from tickertide.streaming.reaction import PostsAfterNewsJob
from tickertide.streaming.sentiment import PageSentimentJob


def _read_landed_posts(
    inputs: InputTables, posts: str, community: str, max_files: int
) -> DataFrame:
    return filter_by_community(
        read_input_stream(inputs.spark, posts, "submissions", max_files), community
    )


def stream_incremental_mentions(
    inputs: InputTables,
    posts: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
) -> None:
    """Add the mention counts from new posts to the stored counts."""
    posts_df = _read_landed_posts(inputs, posts, community, files_per_increment)
    IncrementalMentionJob(inputs.spark, folder).run(
        posts_df, inputs.matcher(), inputs["assets"]
    )


def stream_daily_mentions(
    inputs: InputTables,
    posts: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
    last_run: bool = False,
) -> None:
    """Write mention counts for the daily windows closed by new posts, separating out late posts.

    With ``last_run``, also write the windows closed only by a future-dated post (one whose
    timestamp is later than its retrieval time).
    """
    job = DailyMentionJob(inputs.spark, folder)
    job.run(
        _read_landed_posts(inputs, posts, community, files_per_increment),
        inputs.matcher(),
    )
    if last_run:
        job.finish()
    job.compact()


def stream_trending_symbols(
    inputs: InputTables,
    posts: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
) -> None:
    """Update the one-hour sliding window counts with new posts."""
    posts_df = _read_landed_posts(inputs, posts, community, files_per_increment)
    TrendingSymbolJob(inputs.spark, folder).run(posts_df, inputs.matcher())


def stream_mention_bursts(
    inputs: InputTables,
    posts: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
) -> None:
    """Update each stock's mention bursts with new posts."""
    posts_df = _read_landed_posts(inputs, posts, community, files_per_increment)
    MentionBurstJob(inputs.spark, folder).run(posts_df, inputs.matcher())


def stream_posts_after_news(
    inputs: InputTables,
    posts: str,
    headlines: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
) -> None:
    """Join mentions to headlines from the preceding hour, regardless of arrival order."""
    news_df = read_input_stream(
        inputs.spark, headlines, "headlines", files_per_increment
    )
    job = PostsAfterNewsJob(inputs.spark, folder)
    job.run(
        _read_landed_posts(inputs, posts, community, files_per_increment),
        news_df,
        inputs.matcher(),
    )
    job.compact()


def stream_feed_leaderboard(
    inputs: InputTables,
    lines: str,
    folder: str,
    community: str = DEFAULT_COMMUNITY,
    files_per_increment: int = 0,
) -> None:
    """Update the live leaderboard with new feed lines."""
    feed_df = read_input_stream(inputs.spark, lines, "post_feed", files_per_increment)
    job = FeedLeaderboardJob(inputs.spark, folder)
    job.run(feed_df, inputs.matcher(), community)
    job.compact()


def stream_page_sentiment(
    inputs: InputTables, pages: str, folder: str, files_per_increment: int = 0
) -> None:
    """Update the daily sentiment with new quote pages."""
    job = PageSentimentJob(inputs.spark, folder)
    job.run(
        read_input_stream(inputs.spark, pages, "quote_pages", files_per_increment),
        inputs.scorer(),
    )
    job.compact()
