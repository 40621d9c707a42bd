"""Queries over the raw post feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertide.functions.dates import end_of_day
from tickertide.jobs.ingest import load_post_feed, record_post_history, validate_feed
from tickertide.operators import feed, revisions
from tickertide.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertide.sources.posts import PostHistory
from tickertide.sources.stored import FeedPostTable, InvalidLineTable
from tickertide.sources.tables import InputSource, resolve_input_tables
from tickertide.workspace import new_scratch_path

DEFAULT_SNAPSHOT_DATE = date(2021, 10, 2)


def ingest_post_feed(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Load the feed into a typed post table and return the latest version of each post."""
    output = output or new_scratch_path(spark, "feed")
    target = FeedPostTable(spark, f"{output}/posts")
    quarantine = InvalidLineTable(spark, f"{output}/quarantine")
    load_post_feed(resolve_input_tables(spark, folder), target, quarantine)
    return target.read().drop("post_date")


def post_feed_quarantine(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Quarantine invalid feed lines and return them with their source file and rejection reason."""
    quarantine = InvalidLineTable(
        spark, output or new_scratch_path(spark, "quarantine")
    )
    validate_feed(resolve_input_tables(spark, folder), quarantine)
    return quarantine.read()


def point_in_time_posts(
    spark: SparkSession,
    folder: InputSource,
    as_of: date = DEFAULT_SNAPSHOT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load the archive and feed into a post history table and return a point-in-time snapshot.

    Returns one row per post that had arrived by the end of ``as_of``, with its first arrival time
    and its most recent source feed line, if any.
    """
    output = output or new_scratch_path(spark, "history")
    history = PostHistory(spark, f"{output}/posts")
    quarantine = InvalidLineTable(spark, f"{output}/quarantine")
    record_post_history(resolve_input_tables(spark, folder), history, quarantine)
    return history.posts(before=end_of_day(as_of))


def mention_vintages(
    spark: SparkSession, folder: InputSource, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Return initial daily mention counts and their revisions from late posts, edits and deletions.

    Versions are read from the post history if provided, otherwise from the archive and feed.
    """
    inputs = resolve_input_tables(spark, folder)
    if history := inputs.post_history:
        intervals = history.spans()
    else:
        feed_versions = feed.feed_versions(
            feed.decode_lines(inputs.spread("post_feed"))
        )
        versions = feed.archive_versions(inputs["submissions"]).unionByName(
            feed_versions
        )
        intervals = revisions.with_validity_intervals(
            revisions.with_known_from(versions)
        )
    if inputs.cut_off:
        intervals = revisions.get_intervals_as_of(intervals, inputs.cut_off)
    return revisions.build_mention_count_history(
        filter_by_community(intervals, community), inputs.matcher()
    )
